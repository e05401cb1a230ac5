"""Vectorised word splitting that represents words as arrays of 64-bit hashes and code point offsets."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property, reduce

import numpy as np

WINDOW_SIZE = 1 << 16
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
ASCII_WHITESPACE = " \t\n\v\f\r"

IDEOGRAPH, SOUND = 1, 2

_MAX_LETTER_CODE_POINT = 0x33479
# Inclusive code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0EFF, SOUND),  # Thai and Lao
    (0x1000, 0x109F, SOUND),  # Myanmar
    (0x1780, 0x17FF, SOUND),  # Khmer
    (0x1950, 0x1AAF, SOUND),  # Tai scripts
    (0x1B00, 0x1B7F, SOUND),  # Balinese
    (0x3005, 0x3007, IDEOGRAPH),
    (0x3040, 0x312F, SOUND),  # Kana and Bopomofo
    (0x31A0, 0x31FF, SOUND),
    (0x3400, 0xA48F, IDEOGRAPH),  # Han and Yi
    (0xA980, 0xA9FF, SOUND),  # Javanese
    (0xF900, 0xFAFF, IDEOGRAPH),
    (0xFF66, 0xFF9F, SOUND),  # Half-width Kana
    (0x20000, _MAX_LETTER_CODE_POINT, IDEOGRAPH),
]


@dataclass(frozen=True)
class Words:
    """The words of texts concatenated into ``codes``. Text ``k`` has the words ``bounds[k]:bounds[k + 1]``."""

    codes: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def span(
        self, start: np.ndarray | int, stop: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the words ``start:stop``, relative to their own text."""
        text_start = self.text_starts[self.owners[start]]
        return self.starts[start] - text_start, self.ends[stop - 1] - text_start


@cache
def letters() -> np.ndarray:
    """Return the case-insensitive alphabet of Unicode letters, digits and marks.

    An alphabet is a lookup table that maps each code point to a pseudorandom hash, or to zero for word separators.
    """
    case_folded = np.zeros(sys.maxunicode + 1, np.uint64)
    case_folded[: _MAX_LETTER_CODE_POINT + 1] = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(_MAX_LETTER_CODE_POINT + 1))
    ]
    return mix64(case_folded)


@cache
def non_blanks() -> np.ndarray:
    """Return the alphabet of all characters except ASCII whitespace, with A-Z case-folded to a-z."""
    case_folded = np.arange(1, sys.maxunicode + 2, dtype=np.uint64)
    case_folded[ord("A") : ord("Z") + 1] = case_folded[ord("a") : ord("z") + 1]
    case_folded[list(map(ord, ASCII_WHITESPACE))] = 0
    return mix64(case_folded)


@cache
def unspaced() -> np.ndarray:
    """Return a code point lookup table: IDEOGRAPH or SOUND (phonetic) for unspaced scripts, otherwise zero."""
    script_types = np.zeros(sys.maxunicode + 1, np.uint8)
    for first, last, script_type in _UNSPACED_SCRIPT_RANGES:
        script_types[first : last + 1] = script_type
    return script_types


def join_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts so that each is enclosed by newlines.

    Returns the code points and each text's start offset, plus a final offset where another text would start.
    """
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    return codes, np.cumsum([1, *(len(text) + 1 for text in texts)])


def split_words(texts: list[str], alphabet: np.ndarray) -> Words:
    """Split texts into words, defined as maximal runs of characters in ``alphabet``."""
    return _split_and_hash(*join_texts(texts), alphabet)


def split_unspaced(texts: list[str], alphabet: np.ndarray) -> Words:
    """Split like :func:`split_words`, but treat each character of an unspaced script as a separate word."""
    codes, text_starts = join_texts(texts)
    script_types = unspaced()[codes]
    breaks = np.flatnonzero(script_types[:-1] | script_types[1:]) + 1
    if not len(breaks):
        return _split_and_hash(codes, text_starts, alphabet)
    words = _split_and_hash(
        np.insert(codes, breaks, ord(" ")),
        text_starts + np.searchsorted(breaks, text_starts),
        alphabet,
    )
    space_positions = breaks + np.arange(len(breaks))
    starts, ends = (
        offsets - np.searchsorted(space_positions, offsets)
        for offsets in (words.starts, words.ends)
    )
    return Words(codes, text_starts, words.bounds, starts, ends, words.hashes)


def _split_and_hash(
    codes: np.ndarray, text_starts: np.ndarray, alphabet: np.ndarray
) -> Words:
    """Split concatenated texts into words and hash each word.

    A word's polynomial hash is the difference between the prefix sums at its surrounding separators, so the input
    can be processed in fixed-size windows regardless of text or word length.
    """
    powers = _multiplier_powers(1)
    inverse_powers = _multiplier_powers(-1)
    window_results, carry = [], np.uint64(0)
    for offset in range(0, len(codes), WINDOW_SIZE):
        char_hashes = alphabet.take(codes[offset : offset + WINDOW_SIZE])
        separators = np.flatnonzero(char_hashes == 0)
        prefix_sums = np.cumsum(char_hashes * powers[: len(char_hashes)])
        sums = (
            prefix_sums[np.append(separators, -1)] * _multiplier_power(offset) + carry
        )
        window_results.append(
            (
                separators + offset,
                sums[:-1],
                inverse_powers[separators] * _multiplier_power(-offset),
            )
        )
        carry = sums[-1]
    separators, sums, scales = map(np.concatenate, zip(*window_results))
    window_results.clear()
    non_empty = np.flatnonzero(np.diff(separators) > 1)
    starts = separators[non_empty] + 1
    hashes = mix64(np.diff(sums)[non_empty] * scales[non_empty])
    return Words(
        codes,
        text_starts,
        np.searchsorted(starts, text_starts),
        starts,
        separators[non_empty + 1],
        hashes,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values. The mapping is bijective and preserves zero."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns into one hash per row. The input values must already be hashes."""
    return mix64(
        reduce(lambda acc, column: acc * np.uint64(HASH_MULTIPLIER) + column, columns)
    )


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every shingle of ``length`` words, indexed by its first word. Includes shingles that span texts."""
    count = max(len(hashes) - length + 1, 0)
    return combine_hashes(hashes[offset : offset + count] for offset in range(length))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each pair in ``starts`` and ``counts``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _multiplier_power(exponent: int) -> np.uint64:
    return np.uint64(pow(HASH_MULTIPLIER, exponent, 1 << 64))


@cache
def _multiplier_powers(step: int) -> np.ndarray:
    return np.cumprod(
        np.full(WINDOW_SIZE, _multiplier_power(step))
    ) * _multiplier_power(-step)
