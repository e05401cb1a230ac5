"""Split texts into paragraphs and compute signatures for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from geoloom.llm.minhash import LshBanding
from geoloom.llm.words import (
    HASH_MULTIPLIER,
    Words,
    letters,
    mix64,
    concat_ranges,
    shingles,
    split_words,
)
from geoloom.llm.workers import lists, make_struct_array

PART_WORDS = 1024
SIGNATURES_TYPE = (
    "array<struct<start: int, end: int, digest: bigint, bands: array<bigint>>>"
)


@dataclass(frozen=True)
class ParagraphConfig:
    """Settings for paragraph segmentation and matching. Case, punctuation and whitespace are ignored.

    A line with at least ``min(min_line_words, min_words)`` words is a paragraph. Two paragraphs match if the Jaccard
    similarity of their shingles is at least ``similarity``. LSH bands are tuned to reach ``recall`` at that threshold.
    Lines of any length are compared whole. Long lines are also split into *parts* of at least PART_WORDS words, which
    count as paragraphs too. Their boundaries are content-defined, so a partial copy of a line has the same parts.

    A passage pasted into the middle of a line is not delimited by line breaks. To detect it, texts are also covered
    by *floating* paragraphs of ``min_words`` words, at content-defined positions such that all copies of a passage of
    ``passage_words`` words have one in common. Floating paragraphs match only if their words are identical.
    """

    min_words: int = 36
    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    min_line_words: int = 20

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words <= self.passage_words:
            raise ValueError("min_words must be from shingle_words to passage_words")
        if self.min_line_words < self.shingle_words:
            raise ValueError("min_line_words must be at least shingle_words")

    @cached_property
    def banding(self) -> LshBanding:
        return LshBanding.tuned(self.similarity, self.recall)

    def sign(self, texts: list[str]) -> pa.Array:
        """Return each text's paragraph signatures as SIGNATURES_TYPE.

        A signature holds code-point offsets, a 64-bit digest of the words and, for lines and their parts, band keys.
        """
        words = split_words(texts, letters())
        shingle_hashes = shingles(words.hashes, self.shingle_words)
        line_starts, line_stops = self._lines(words, shingle_hashes)
        counts = line_stops - line_starts - self.shingle_words + 1
        band_keys = self.banding.keys(
            shingle_hashes[concat_ranges(line_starts, counts)],
            np.cumsum(counts) - counts,
        )

        floating_starts = self._floating(words, shingle_hashes)
        word_starts = np.append(line_starts, floating_starts)
        word_stops = np.append(line_stops, floating_starts + self.min_words)
        order = np.argsort(word_starts, kind="stable")
        word_starts = word_starts[order]
        word_stops = word_stops[order]
        char_starts, char_ends = words.span(word_starts, word_stops)
        band_paragraph_ids = np.repeat(
            np.flatnonzero(order < len(line_starts)), self.banding.bands
        )
        paragraphs = make_struct_array(
            start=char_starts.astype(np.int32),
            end=char_ends.astype(np.int32),
            digest=_hash_spans(words.hashes, word_starts, word_stops).view(np.int64),
            bands=lists(
                band_paragraph_ids,
                len(word_starts),
                pa.array(band_keys.ravel().view(np.int64)),
            ),
        )
        return lists(words.owners[word_starts], len(texts), paragraphs)

    def shingle_sets(self, paragraphs: list[str]) -> list[bytes]:
        """Return the distinct 64-bit shingle hashes of each paragraph."""
        words = split_words(paragraphs, letters())
        shingle_hashes = shingles(words.hashes, self.shingle_words)
        per_paragraph = (
            shingle_hashes[start : stop - self.shingle_words + 1]
            for start, stop in pairwise(words.bounds)
        )
        return [np.unique(hashes).tobytes() for hashes in per_paragraph]

    def _lines(
        self, words: Words, shingle_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive stop word indices of line paragraphs and their parts, sorted by start.

        Long lines are split at shingles that are the minimum within ``radius`` positions on both sides.
        """
        breaks = np.searchsorted(words.starts, np.flatnonzero(words.codes == ord("\n")))
        long_enough = np.diff(breaks) >= min(self.min_line_words, self.min_words)
        starts = [breaks[:-1][long_enough]]
        stops = [breaks[1:][long_enough]]
        radius = max(PART_WORDS, self.min_words)
        for line in np.flatnonzero(np.diff(breaks) >= 2 * radius + self.shingle_words):
            start, stop = breaks[line : line + 2]
            minimizers = _minimizer_positions(
                shingle_hashes[start : stop - self.shingle_words + 1], 2 * radius + 1
            )
            if len(
                split_points := start
                + minimizers[minimizers == np.arange(len(minimizers)) + radius]
            ):
                starts.append(np.append(start, split_points))
                stops.append(np.append(split_points, stop))
        starts = np.concatenate(starts)
        stops = np.concatenate(stops)
        order = np.argsort(starts, kind="stable")
        return starts[order], stops[order]

    def _floating(self, words: Words, shingle_hashes: np.ndarray) -> np.ndarray:
        """Select start word indices of floating paragraphs using mod-minimizers (Groot Koerkamp and Pibiri 2024).

        Each window of ``passage_words`` has ``stride`` candidate positions. The selected one is a multiple of
        ``stride`` before the window's minimum shingle, so adjacent windows usually select the same position.
        """
        stride = self.passage_words - self.min_words + 1
        window_size = (self.passage_words - self.shingle_words + 1) // stride * stride
        num_windows = max(len(words.hashes) - self.passage_words + 1, 0)
        windows = np.flatnonzero(
            words.owners[:num_windows] == words.owners[self.passage_words - 1 :]
        )
        is_start = np.zeros(len(words.hashes), bool)
        is_start[
            windows
            + (_minimizer_positions(shingle_hashes, window_size)[windows] - windows)
            % stride
        ] = True
        return np.flatnonzero(is_start)


def _minimizer_positions(shingle_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``window_size`` shingles, leftmost on ties."""
    minima = shingle_hashes << 32 | np.arange(len(shingle_hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _hash_spans(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash of each word span using prefix sums."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), pow(HASH_MULTIPLIER, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])
