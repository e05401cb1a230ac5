"""Exact BPE token counting that skips merging for pre-tokens known to encode to a single token.

Text is split into *pre-tokens* that can be encoded independently. A ``tokenizers`` definition specifies the split
points. For a SentencePiece model they are derived from the vocabulary: no merge can join two characters that are
never adjacent in any piece. A piece is *whole* if the model encodes it, in isolation, as a single token. Vocabulary
membership is not enough, since a piece may be unreachable by merges. Whole pre-tokens are counted directly; the rest
are deduplicated and then BPE-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geoloom.llm.words import HASH_MULTIPLIER
from geoloom.llm.workers import map_texts

PAIR_HASH_BITS = 22
CACHED_PRE_TOKENS = 500_000
MAX_CACHED_LENGTH = 32
PRE_TOKENS_PER_CALL = 10_000

# Serialised protobuf field normalizer_spec with no character map, no dummy prefix and no whitespace collapsing.
# Later fields override earlier ones, so appending these bytes to a model disables normalisation.
_NO_NORMALIZER = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
# Placeholder for an added token. It is unambiguous because real pre-tokens are never empty.
_ADDED_TOKEN = ""


def load_counter(path: str) -> TokenCounter | JsonTokenCounter:
    """Load a counter from a ``tokenizers`` definition (``.json``) or a SentencePiece model (any other path)."""
    return (JsonTokenCounter if path.endswith(".json") else TokenCounter).from_file(
        path
    )


@dataclass(frozen=True, repr=False, eq=False)
class TokenCounter:
    """Token counter for a serialised SentencePiece ``model``.

    ``whole`` holds the single-token pieces, and ``pairs`` the hashes of adjacent character pairs found in any piece.
    """

    model: bytes
    whole: pa.Array
    pairs: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Load a SentencePiece model.

        Raises ValueError if the model has no byte fallback, since runs of unknown characters would be miscounted.
        """
        model = Path(path).read_bytes()
        sp = SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
        ids = range(sp.get_piece_size())
        if not any(map(sp.is_byte, ids)):
            raise ValueError(f"{path} has no byte fallback")
        pieces = [
            sp.id_to_piece(i)
            for i in ids
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))
        ]
        whole = [
            piece
            for piece, tokens in zip(pieces, sp.encode(pieces, num_threads=1))
            if len(tokens) == 1
        ]
        cross_piece_indices = np.cumsum([len(piece) for piece in pieces[:-1]]) - 1
        pair_hashes = np.unique(
            np.delete(_pair_hashes("".join(pieces)), cross_piece_indices)
        )
        return cls(model, pa.array(whole, pa.large_string()), pair_hashes)

    def count(self, text: Column | str) -> Column:
        """Return the untruncated token count of each text, excluding BOS and EOS tokens. Requires no shuffle.

        Null and empty texts count as 0. Control token strings are treated as ordinary text.
        """
        return map_texts(text, self.count_texts, "bigint")

    def count_texts(self, texts: list[str]) -> pa.Array:
        merger = _get_merger(self.model)
        pre_tokens, bounds = self.split([merger.normalize(text) for text in texts])
        return _sum_tokens(pre_tokens, bounds, self.whole, merger.counts)

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split normalised texts and return the pre-tokens with per-text offsets.

        A hash collision only skips a split point, so it does not affect the count.
        """
        joined = "".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_split = np.ones(len(joined) + 1, bool)
        is_split[1:-1] = self._is_unknown_pair[_pair_hashes(joined)]
        is_split[text_starts] = True
        splits = np.flatnonzero(is_split)
        encoded = joined.encode() + b"\0"
        offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)[
            splits
        ]
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(offsets), pa.py_buffer(encoded)
        )
        return pre_tokens, np.searchsorted(splits, text_starts)

    @cached_property
    def _is_unknown_pair(self) -> np.ndarray:
        table = np.ones(1 << PAIR_HASH_BITS, bool)
        table[self.pairs] = False
        return table


@dataclass(frozen=True, repr=False, eq=False)
class JsonTokenCounter:
    """Token counter for a ``tokenizers`` JSON ``definition``. ``whole`` holds the single-token pieces."""

    definition: str
    whole: pa.Array

    @classmethod
    def from_file(cls, path: str) -> JsonTokenCounter:
        """Load a ``tokenizers`` JSON definition.

        Raises ValueError if BPE dropout is enabled or if splitting around an added token depends on its context.
        """
        definition = Path(path).read_text("utf-8")
        tokenizer = _tokenizer(definition)
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if getattr(model, "dropout", None):
            raise ValueError(f"{path} drops merges at random")
        if "prepend_scheme=first" in repr(tokenizer.pre_tokenizer) or any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or (token.normalized and tokenizer.normalizer)
            for token in added_tokens
        ):
            raise ValueError(
                f"{path} has added tokens that depend on their surroundings"
            )
        suffix = getattr(model, "end_of_word_suffix", None) or ""
        pieces = sorted(
            {
                piece.removesuffix(suffix)
                for piece in tokenizer.get_vocab(with_added_tokens=False)
            }
        )
        whole = [
            _ADDED_TOKEN,
            *(piece for piece in pieces if len(model.tokenize(piece)) == 1),
        ]
        return cls(definition, pa.array(whole, pa.large_string()))

    def count(self, text: Column | str) -> Column:
        """Return the untruncated token count of each text, excluding BOS, EOS and padding. Requires no shuffle.

        Null and empty texts count as 0. Each added token string counts as one token.
        """
        return map_texts(text, self.count_texts, "bigint")

    def count_texts(self, texts: list[str]) -> pa.Array:
        tokenize = _tokenizer(self.definition).model.tokenize
        return _sum_tokens(
            *self.split(texts),
            self.whole,
            lambda pieces: [len(tokenize(piece)) for piece in pieces],
        )

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the normalised pre-tokens with per-text offsets. Added tokens are matched longest first."""
        tokenizer = _tokenizer(self.definition)
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        split_on_added_tokens = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        ).split
        pre_tokens, bounds = [], [0]
        for text in texts:
            segments = split_on_added_tokens(text)
            pre_tokens += [_ADDED_TOKEN] * (len(segments) - 1)
            for segment in filter(None, segments):
                normalized = (
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                parts = (
                    pre_tokenizer.pre_tokenize_str(normalized)
                    if pre_tokenizer
                    else [(normalized, None)]
                )
                pre_tokens += [part for part, _ in parts if part]
            bounds.append(len(pre_tokens))
        return pa.array(pre_tokens, pa.large_string()), np.array(bounds)


def _sum_tokens(
    pre_tokens: pa.Array,
    bounds: np.ndarray,
    whole: pa.Array,
    count_tokens: Callable[[np.ndarray], Sequence[int]],
) -> pa.Array:
    """Sum the token counts per text. ``count_tokens`` receives the distinct pre-tokens that are not in ``whole``."""
    is_whole = pc.is_in(pre_tokens, whole).to_numpy(zero_copy_only=False)
    unmatched = pre_tokens.filter(~is_whole).dictionary_encode()
    unmatched_counts = np.asarray(
        count_tokens(unmatched.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    token_counts = np.ones(len(pre_tokens), np.int64)
    token_counts[~is_whole] = unmatched_counts[unmatched.indices.to_numpy()]
    return pa.array(
        np.diff(np.cumulative_sum(token_counts, include_initial=True)[bounds])
    )


def _pair_hashes(text: str) -> np.ndarray:
    """Hash each adjacent character pair to PAIR_HASH_BITS bits, reading the pairs as overlapping 64-bit integers."""
    pairs = np.ndarray(
        max(len(text) - 1, 0), "<u8", text.encode("utf-32-le"), strides=4
    )
    return (pairs * np.uint64(HASH_MULTIPLIER) >> 64 - PAIR_HASH_BITS).view(np.int64)


class _CachedMerger:
    """Per-worker SentencePiece model that caches the token counts of about CACHED_PRE_TOKENS short pre-tokens."""

    def __init__(self, model: bytes):
        self.normalize = SentencePieceProcessor(model_proto=model).normalize
        self._bare = SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
        self._known: dict[str, int] = {}

    def counts(self, pre_tokens: np.ndarray) -> np.ndarray:
        """Return the token count of each distinct pre-token.

        A full cache evicts its newest entries, since the older ones tend to be the most frequent.
        """
        if len(self._known) > CACHED_PRE_TOKENS:
            self._known = dict(islice(self._known.items(), CACHED_PRE_TOKENS // 2))
        counts = np.array([self._known.get(text, 0) for text in pre_tokens], np.int64)
        for miss_indices in map(
            list, batched(np.flatnonzero(counts == 0).tolist(), PRE_TOKENS_PER_CALL)
        ):
            batch = pre_tokens[miss_indices].tolist()
            counts[miss_indices] = batch_counts = list(
                map(len, self._bare.encode(batch, num_threads=1))
            )
            self._known.update(
                (text, n)
                for text, n in zip(batch, batch_counts)
                if len(text) <= MAX_CACHED_LENGTH
            )
        return counts


_get_merger = lru_cache(maxsize=1)(_CachedMerger)
_tokenizer = lru_cache(maxsize=1)(Tokenizer.from_str)
