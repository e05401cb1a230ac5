"""Encode documents as token ids using the ``tokenizers`` library."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 72_000_000
WORDS_PER_CALL = 500
SEPARATOR = "\x01"


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer definition, which is sent to the executors, and its end-of-document token id.

    Set ``word_by_word`` if the tokenizer drops whitespace and no token depends on a neighbouring word. Each worker
    then encodes each distinct word once, which gives the same ids several times faster. ``detached`` optionally lists
    ASCII punctuation that the tokenizer always splits from a preceding letter, reducing the number of distinct words.
    """

    definition: str = field(repr=False)
    end_id: int
    word_by_word: bool = False
    detached: str = ""

    @classmethod
    def from_file(
        cls, path: str, end_id: int, word_by_word: bool = False, detached: str = ""
    ) -> Vocabulary:
        return cls(Path(path).read_text("utf-8"), end_id, word_by_word, detached)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, untruncated token ids, with ``end_id`` after each text, and per-text offsets."""
        encoder = _get_encoder(self.definition)
        ids, bounds = (
            encoder.by_words(_insert_space_before_marks(texts, self.detached))
            if self.word_by_word
            else encoder.apart(texts)
        )
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


def _insert_space_before_marks(texts: list[str], marks: str) -> pa.Array:
    """Insert a space before each character in ``marks`` that follows a lowercase ASCII letter."""
    encoded = list(map(str.encode, texts))
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = np.cumsum([0, *map(len, encoded)])
    positions = (
        np.flatnonzero(np.any([data[1:] == mark for mark in marks.encode()], axis=0))
        + 1
    )
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    buffers = (
        offsets + np.searchsorted(positions, offsets),
        np.insert(data, positions, ord(" ")),
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


class _CachedEncoder:
    """Tokenizer wrapper that caches up to about CACHE_BYTES of words and their token ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array(
            [bool(suffix and token and token.endswith(suffix)) for token in tokens]
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids_per_text = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids_per_text), np.cumsum([0, *map(len, ids_per_text)])

    def by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding any cache misses.

        A full cache evicts its newest entries, since the older ones tend to be the most frequent.
        """
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words, self._ids = (
                cached[: len(cached) * 3 // 4] for cached in (self._words, self._ids)
            )
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(self._words))
        missing = np.flatnonzero(cache_indices[:-1] < 0)
        missing = missing[
            pc.sort_indices(pc.utf8_is_alpha(words.take(missing))).to_numpy()
        ]
        cache_indices[missing] = len(self._words) + np.arange(len(missing))
        new_words = words.take(missing)
        new_ids = map(
            self._together,
            batched(new_words.to_numpy(zero_copy_only=False), WORDS_PER_CALL),
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices[:-1])

    def _together(self, words: tuple[str, ...]) -> pa.Array:
        """Encode a batch of words, in a single tokenizer call where possible, and return the ids of each word.

        Alphabetic batches are split at end-of-word tokens, provided there is one per word. Otherwise SEPARATOR is
        appended to each word. If it is not a single token, or its id also occurs in a word, each word is encoded
        separately.
        """
        if all(map(str.isalpha, words)) and self._ends_word.any():
            ids, _ = self.apart([" ".join(words)])
            if len(ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return pa.LargeListArray.from_arrays(np.append(0, ends + 1), ids)
        separator_ids, _ = self.apart([SEPARATOR])
        ids, _ = self.apart([f" {SEPARATOR} ".join([*words, ""])])
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) == 1 and len(ends) == len(words):
            ids = np.delete(ids, ends)
            bounds = np.append(0, ends - np.arange(len(ends)))
        else:
            ids, bounds = self.apart(list(words))
        return pa.LargeListArray.from_arrays(bounds, ids)


_get_encoder = lru_cache(maxsize=1)(_CachedEncoder)
