"""Dictionary-encoded word features for sequence tagging. Features are stored once per distinct word."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from geoloom.llm.crf import FEATURE_BITS, Chain
from geoloom.llm.words import HASH_MULTIPLIER, Words, combine_hashes, letters, mix64

PREFIX_LENGTHS = range(3, 8)
SUFFIX_LENGTH = 3


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    Text ``k`` has the tokens ``bounds[k]:bounds[k + 1]``, and ``numbers`` maps each token to a column of ``forms``.
    Each column holds the hashes of one distinct word: the full word, its prefixes and its suffix.
    """

    forms: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Tokens:
        hashes, word_ids = np.unique(words.hashes, return_inverse=True)
        starts, ends = np.zeros((2, len(hashes)), np.int64)
        starts[word_ids], ends[word_ids] = words.starts, words.ends

        def get_char_hashes(positions: np.ndarray) -> np.ndarray:
            return letters().take(words.codes[np.clip(positions, starts - 1, ends)])

        prefixes = [np.zeros_like(hashes)]
        for offset in range(max(PREFIX_LENGTHS)):
            prefixes.append(
                prefixes[-1] * np.uint64(HASH_MULTIPLIER)
                + get_char_hashes(starts + offset)
            )
        suffixes = combine_hashes(
            get_char_hashes(ends - 1 - i) for i in range(SUFFIX_LENGTH)
        )
        return cls(
            np.array([hashes, *prefixes[min(PREFIX_LENGTHS) :], suffixes]),
            word_ids,
            words.bounds,
        )

    @classmethod
    def join(cls, batches: list[Tokens]) -> Tokens:
        """Concatenate token batches in order, merging their dictionaries."""
        hashes = np.unique(np.concatenate([batch.forms[0] for batch in batches]))
        forms = np.zeros((len(batches[0].forms), len(hashes)), np.uint64)
        word_ids = []
        for batch in batches:
            columns = np.searchsorted(hashes, batch.forms[0])
            forms[:, columns] = batch.forms
            word_ids.append(columns[batch.numbers])
        lengths = np.concatenate([np.diff(batch.bounds) for batch in batches])
        return cls(
            forms,
            np.concatenate(word_ids),
            np.cumulative_sum(lengths, include_initial=True),
        )

    @property
    def prefixes(self) -> np.ndarray:
        """The prefix hash rows of ``forms``, one per length in PREFIX_LENGTHS, shortest first."""
        return self.forms[1:-1]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    @cached_property
    def first(self) -> np.ndarray:
        """A boolean mask marking the first token of each text."""
        return np.diff(self.owners, prepend=-1) > 0

    def chain(self, indices: np.ndarray) -> Chain:
        """Build a CRF chain for the tokens at ``indices``, using each token's forms and two neighbours as features.

        A new sequence starts at each text boundary and wherever the indices are not consecutive.
        """
        next_indices = (indices + 1) % max(len(self.numbers), 1)
        prev_hashes = (
            self.forms[0].take(self.numbers[indices - 1]) * ~self.first[indices]
        )
        next_hashes = (
            self.forms[0].take(self.numbers[next_indices]) * ~self.first[next_indices]
        )
        word_ids = self.numbers[indices]
        templates = itertools.chain(
            (row.take(word_ids) for row in self.forms), (prev_hashes, next_hashes)
        )
        features = np.zeros((len(self.forms) + 2, len(indices)), np.int32)
        for row, hashes, salt in zip(
            features, templates, mix64(np.arange(1, len(features) + 1, dtype=np.uint64))
        ):
            row[:] = (hashes + salt) * (salt | 1) >> (64 - FEATURE_BITS)
        return Chain(
            features, self.first[indices] | (np.diff(indices, prepend=-2) != 1)
        )
