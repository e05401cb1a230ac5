"""Benchmark decontamination by fuzzy matching: pigeonhole filtering, verified with Myers' bit-parallel edit distance.

Edit distance counts word insertions, deletions and substitutions, ignoring case, punctuation and whitespace. An item
that allows ``k`` edits is indexed by ``k + 1`` disjoint pieces (word n-grams). At least one must match exactly, so no
match within the edit budget is missed. Pieces are chosen to avoid phrases common to many items, and a candidate is
verified only if enough of the item's words occur near it. In scripts without spaces, such as Chinese, Japanese and
Thai, each character is treated as a word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from geoloom.llm.pieces import select_rare_pieces
from geoloom.llm.rows import IDENTITY_COLUMNS, TEXT, join_on_identity, select_identity
from geoloom.llm.words import (
    SOUND,
    Words,
    letters,
    mix64,
    concat_ranges,
    shingles,
    split_unspaced,
    unspaced,
)
from geoloom.llm.workers import lists, map_texts, make_struct_array
from geoloom.operators.tables import aggregate, join_groups, union_all
from geoloom.session import materialize

CHARACTERS_PER_BLOCK = 16_000_000
FILTER_BITS = 22
PHONETIC_CHARS_PER_WORD = 3
WORDS_PER_BATCH = 500_000


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching thresholds. An item's edit budget is its word count times ``error_rate``, rounded down.

    Items with fewer than ``min_words`` words often match by chance. Their matches are still reported, but are
    *conclusive* only if exact, and if the item has at least ``min_letters`` letters or is the entire document. In
    phonetic scripts such as Kana or Thai, PHONETIC_CHARS_PER_WORD characters count as one word towards ``min_words``.
    Items without words never match.
    """

    error_rate: float = 0.25
    min_words: int = 8
    min_letters: int = 40

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")

    def budgets(self, items: Words) -> np.ndarray:
        return (np.diff(items.bounds) * self.error_rate + 1e-9).astype(np.int64)

    def is_short(self, items: Words) -> np.ndarray:
        is_continuation = (unspaced()[items.codes[items.starts]] == SOUND) & (
            items.starts == np.roll(items.ends, 1)
        )
        return (
            _sum_per_text(items, np.where(is_continuation, 1, PHONETIC_CHARS_PER_WORD))
            < self.min_words * PHONETIC_CHARS_PER_WORD
        )

    def has_enough_letters(self, items: Words) -> np.ndarray:
        return _sum_per_text(items, items.ends - items.starts) >= self.min_letters


def _sum_per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum the per-word values for each text."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[words.bounds])


def find_leaks(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Find the best match of each distinct item (``item_id``, ``text``) in each document, taking the first on ties.

    Returns the IDENTITY_COLUMNS, ``item_id``, the word-level edit ``distance``, ``start`` and ``end`` in code points,
    and a ``conclusive`` flag. Document text is never shuffled: items are sent to the executors in blocks of about
    CHARACTERS_PER_BLOCK characters, and the documents are scanned once per block.
    """
    items = materialize(items.selectExpr("item_id", f"{TEXT} AS text").distinct())
    total_chars = items.selectExpr("sum(length(text) + 1)").first()[0] or 1
    num_blocks = math.ceil(total_chars / CHARACTERS_PER_BLOCK)
    return_type = f"""array<struct<item_id: {dict(items.dtypes)['item_id']}, distance: bigint, start: bigint, end: bigint,
        conclusive: boolean>>"""
    leaks = []
    for block in range(num_blocks):
        matcher = PieceMatcher(
            items.filter(
                f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
            ).toArrow(),
            tolerance,
        )
        matches = inline(map_texts("text", matcher.search, return_type))
        leaks.append(
            materialize(
                select_identity(docs, "text").select(*IDENTITY_COLUMNS, matches)
            )
        )
    return union_all(*leaks)


def flag_leaks(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Add the :func:`find_leaks` matches as array columns: ``leaks`` (conclusive) and ``short_hits`` (inconclusive)."""
    match_expr = "struct(item_id, distance, start, end)"
    filters = {"leaks": "conclusive", "short_hits": "NOT conclusive"}
    agg_exprs = (
        f"sort_array(collect_set({match_expr}) FILTER (WHERE {condition})) AS {name}"
        for name, condition in filters.items()
    )
    flagged = join_on_identity(
        docs,
        aggregate(find_leaks(docs, items, tolerance), IDENTITY_COLUMNS, *agg_exprs),
    )
    return flagged.withColumns(
        {name: expr(f"coalesce({name}, array())") for name in filters}
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the rows with no conclusive match, preserving duplicates. If ``items`` is empty, all rows are returned."""
    leaks = (
        find_leaks(docs, items, tolerance)
        .filter("conclusive")
        .select(*IDENTITY_COLUMNS)
    )
    return join_groups(
        select_identity(docs, "struct(*) AS document"),
        leaks,
        IDENTITY_COLUMNS,
        "left_anti",
    ).select("document.*")


def closest_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` closest to ``pattern`` (Myers 1999).

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best


class PieceMatcher:
    """Fuzzy matcher for one block of items, with their pieces indexed by size and hash."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words = split_unspaced(items["text"].to_pylist(), letters())
        self._ids = items["item_id"].combine_chunks()
        self._hashes = words.hashes
        self._firsts = words.bounds[:-1]
        self._lengths = np.diff(words.bounds)
        self._budgets = tolerance.budgets(words)
        self._is_short = tolerance.is_short(words)
        self._has_enough_letters = tolerance.has_enough_letters(words)

        starts, sizes = select_rare_pieces(
            words, np.minimum(self._budgets + 1, self._lengths)
        )
        self._pieces = {}
        self._present = np.zeros(1 << FILTER_BITS, bool)
        for size in np.unique(sizes).tolist():
            keys = shingles(words.hashes, size)[starts[sizes == size]]
            positions = starts[sizes == size][np.argsort(keys)]
            self._pieces[size] = (
                np.sort(keys),
                words.owners[positions],
                positions - self._firsts[words.owners[positions]],
            )
            self._present[keys >> (64 - FILTER_BITS)] = True

    def search(self, texts: list[str]) -> pa.ListArray:
        words = split_unspaced(texts, letters())
        matches = []
        for (text, item), candidate_starts in sorted(self._piece_hits(words).items()):
            pattern = self._hashes[self._firsts[item] :][: self._lengths[item]].tolist()
            best = (math.inf, 0, 0)
            for start, stop in self._windows(
                item, candidate_starts, words.bounds[text], words.bounds[text + 1]
            ):
                distance, end = closest_match(
                    pattern, words.hashes[start:stop].tolist()
                )
                best = min(best, (distance, start + end, start))
                if distance == 0:
                    break
            distance, end, start = best
            if distance <= self._budgets[item]:
                reversed_window = words.hashes[start:end][::-1][
                    : len(pattern) + distance
                ].tolist()
                matches.append(
                    (
                        text,
                        item,
                        distance,
                        *words.span(
                            end - closest_match(pattern[::-1], reversed_window)[1], end
                        ),
                    )
                )
        text_indices, items, distances, starts, ends = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        is_distinctive = self._has_enough_letters[items] | (
            np.diff(words.bounds)[text_indices] == self._lengths[items]
        )
        conclusive = ~self._is_short[items] | (distances == 0) & is_distinctive
        ids = self._ids.take(items)
        leaks = make_struct_array(
            item_id=ids,
            distance=distances,
            start=starts,
            end=ends,
            conclusive=conclusive,
        )
        return lists(text_indices, len(texts), leaks)

    def _piece_hits(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Map (text, item) to candidate start offsets, assuming no insertions or deletions before the matched piece."""
        hits = defaultdict(set)
        for size, (keys, items, offsets) in self._pieces.items():
            shingle_hashes = shingles(words.hashes, size)
            positions = np.flatnonzero(
                self._present[(shingle_hashes >> (64 - FILTER_BITS)).view(np.int64)]
            )
            key_starts = np.searchsorted(keys, shingle_hashes[positions])
            counts = (
                np.searchsorted(keys, shingle_hashes[positions], "right") - key_starts
            )
            for batch in _bounded_slices(counts):
                hit_positions = np.repeat(positions[batch], counts[batch])
                pieces = concat_ranges(key_starts[batch], counts[batch])
                candidates = np.stack(
                    [
                        words.owners[hit_positions],
                        items[pieces],
                        hit_positions - offsets[pieces],
                    ]
                )
                for text, item, start in self._with_enough_words(words, candidates):
                    hits[text, item].add(start)
        return hits

    def _with_enough_words(
        self, words: Words, candidates: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the distinct (text, item, start) whose window may contain all but ``budget`` of the item's words."""
        candidates = candidates[:, np.lexsort(candidates)]
        texts, items, starts = candidates = candidates[
            :, np.diff(candidates, prepend=-1).any(axis=0)
        ]
        lengths = self._lengths[items]
        budgets = self._budgets[items]
        salts = mix64(items.astype(np.uint64))
        window_starts = np.maximum(starts - budgets, words.bounds[texts])
        widths = (
            np.minimum(starts + lengths + budgets, words.bounds[texts + 1])
            - window_starts
        )
        for batch in _bounded_slices(widths):
            pair_hashes = words.hashes[
                concat_ranges(window_starts[batch], widths[batch])
            ] ^ np.repeat(salts[batch], widths[batch])
            is_shared = (
                self._item_words[pair_hashes.view(np.int64) & len(self._item_words) - 1]
                & _filter_bit_mask(pair_hashes)
                > 0
            )
            shared_counts = np.add.reduceat(
                is_shared, np.cumsum(widths[batch]) - widths[batch], dtype=np.int64
            )
            yield from candidates[:, batch].T[
                shared_counts >= (lengths - budgets)[batch]
            ].tolist()

    @cached_property
    def _item_words(self) -> np.ndarray:
        """Bitset of hashed (item, word) pairs. Collisions can add candidates but never drop one."""
        bitset = np.zeros(16 << len(self._hashes).bit_length(), np.uint8)
        pair_hashes = self._hashes ^ np.repeat(
            mix64(np.arange(len(self._lengths), dtype=np.uint64)), self._lengths
        )
        np.bitwise_or.at(
            bitset,
            pair_hashes.view(np.int64) & len(bitset) - 1,
            _filter_bit_mask(pair_hashes),
        )
        return bitset

    def _windows(
        self, item: int, candidate_starts: set[int], text_start: int, text_end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the word ranges within ``text_start:text_end`` that could contain a match, merging overlaps."""
        length = int(self._lengths[item])
        budget = int(self._budgets[item])
        sorted_starts = sorted(candidate_starts)
        merged_start = sorted_starts[0]
        for start, next_start in zip(sorted_starts, [*sorted_starts[1:], math.inf]):
            if next_start - start > length + 2 * budget:
                yield max(merged_start - budget, text_start), min(
                    start + length + budget, text_end
                )
                merged_start = next_start


def _filter_bit_mask(hashes: np.ndarray) -> np.ndarray:
    return np.uint8(1) << (hashes >> 61).astype(np.uint8)


def _bounded_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Split ``sizes`` into consecutive slices that each sum to about WORDS_PER_BATCH."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // WORDS_PER_BATCH, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
