"""Interpolated modified Kneser-Ney language model (Chen and Goodman 1998), backed by memory-mapped files.

Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended. Each text is left-padded
with ``order - 1`` start symbols. See :mod:`geoloom.llm.ngram_counts` for training.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, SparkSession

from geoloom.filesystem import FileSystem
from geoloom.llm.hash_arrays import MemoryMappedTable
from geoloom.llm.words import mix64, non_blanks, shingles, split_words
from geoloom.llm.workers import map_texts, make_struct_array

MANIFEST = "model.json"
MAX_COPIED_BYTES = 64_000_000_000
CHUNK_BYTES = 2_500_000
TOKENS_PER_STEP = 500_000
END_HASH = 0
# Polynomial hashes modulo 2**64 collide on some patterned words of about 1,000 letters, so long words use XXH64.
LONG_WORD_LENGTH = 64
UNKNOWN_ID, START_ID, FIRST_WORD_ID = 0, 1, 2

# N-gram row layout: its count, the sum of its successors' counts, and the number of successors with count 1, 2 and 3+.
# Lower orders use continuation counts: the number of distinct tokens that precede the n-gram.
COUNT = 0
TOTAL = 1
FOLLOWERS = slice(2, 5)
FIELDS = 5


def tokenize(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the offset of each text's first token."""
    words = split_words(texts, non_blanks())
    for i in np.flatnonzero(words.ends - words.starts > LONG_WORD_LENGTH).tolist():
        letters = non_blanks()[words.codes[words.starts[i] : words.ends[i]]]
        words.hashes[i] = xxhash.xxh64_intdigest(letters)
    return np.insert(words.hashes, words.bounds[1:], END_HASH), words.bounds[
        :-1
    ] + np.arange(len(texts))


def pad_with_start_symbols(
    ids: np.ndarray, text_starts: np.ndarray, order: int
) -> list[np.ndarray]:
    """Prepend start symbols to each text and split the ids into bounded batches overlapping by ``order - 1`` tokens."""
    padded = np.insert(ids, np.repeat(text_starts, order - 1), START_ID)
    return [
        padded[i : i + TOKENS_PER_STEP + order - 1]
        for i in range(0, len(padded) - order + 1, TOKENS_PER_STEP)
    ]


@dataclass(frozen=True)
class StoredTable:
    """Location of a table's shards. ``files`` are relative to ``folder``, with None for an empty shard."""

    folder: str
    files: list[str | None]
    fields: int
    size: int

    def share(self, sc: SparkContext) -> None:
        """Distribute the files to workers. Mounted folders are read in place; others are copied to each executor."""
        if urlsplit(self.folder).scheme != "file":
            if self.size > MAX_COPIED_BYTES:
                raise ValueError(
                    f"{self.folder} is too large to copy to the executors; keep it in a mounted folder"
                )
            sc.addFile(self.folder, recursive=True)

    @cached_property
    def mapped(self) -> MemoryMappedTable:
        is_mounted = urlsplit(self.folder).scheme == "file"
        folder = (
            self.folder.removeprefix("file:")
            if is_mounted
            else SparkFiles.get(self.folder.rsplit("/", 1)[1])
        )
        return MemoryMappedTable(
            [file and f"{folder}/{file}" for file in self.files], self.fields
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney language model.

    ``vocabulary`` stores each token's id and count, and ``ngrams`` has one table per order, starting with unigrams.
    ``discounts`` holds each order's discounts for counts of 1, 2 and 3+. ``root`` is the row for the empty context.
    """

    tokens: int
    distinct_tokens: int
    discounts: list[list[float]]
    root: list[int]
    vocabulary: StoredTable
    ngrams: list[StoredTable]

    def save(self, spark: SparkSession, folder: str) -> None:
        FileSystem(spark, folder).publish(
            f"{folder}/{MANIFEST}", json.dumps(asdict(self)).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load a model from ``folder``, rebasing table paths in case it was moved after training."""
        storage = FileSystem(spark, folder)
        manifest = json.loads(storage.read(f"{folder}/{MANIFEST}"))
        tables = [
            StoredTable(**table)
            for table in (manifest.pop("vocabulary"), *manifest.pop("ngrams"))
        ]
        rebased = [
            replace(
                t, folder=storage.qualified(f"{folder}/{t.folder.rsplit('/', 1)[1]}")
            )
            for t in tables
        ]
        return cls(**manifest, vocabulary=rebased[0], ngrams=rebased[1:])

    def score(self, text: Column | str) -> Column:
        """Return a struct of ``n_tokens``, ``n_known``, ``log10_probability``, ``perplexity`` and ``unigram_log10``.

        ``unigram_log10`` is a baseline with add-0.5 smoothing. Null or empty text is scored as just the end token, and
        all out-of-vocabulary words map to one token. No shuffle is needed, and workers load pages only on access.
        """
        for table in (self.vocabulary, *self.ngrams):
            table.share(SparkContext.getOrCreate())
        return_type = """struct<n_tokens: bigint, n_known: bigint, log10_probability: double, perplexity: double,
            unigram_log10: double>"""
        return map_texts(text, self._score, return_type, CHUNK_BYTES)

    def _score(self, texts: list[str]) -> pa.Array:
        hashes, text_starts = tokenize(texts)
        ids, counts = self.vocabulary.mapped.find(hashes)
        probs = np.concatenate(
            [
                self._chances(batch)
                for batch in pad_with_start_symbols(ids, text_starts, len(self.ngrams))
            ]
        )
        unigram_probs = (counts + 0.5) / (
            self.tokens + 0.5 * (self.distinct_tokens + 1)
        )
        lengths = np.diff(text_starts, append=len(ids))
        log_probs = np.add.reduceat(np.log10(probs), text_starts)
        return make_struct_array(
            n_tokens=lengths,
            n_known=np.add.reduceat(ids != UNKNOWN_ID, text_starts, dtype=np.int64),
            log10_probability=log_probs,
            perplexity=10 ** (-log_probs / lengths),
            unigram_log10=np.add.reduceat(np.log10(unigram_probs), text_starts),
        )

    def _chances(self, ids: np.ndarray) -> np.ndarray:
        """Return the probability of each token with a full context, interpolating up from the uniform distribution."""
        num_tokens = len(ids) - len(self.ngrams) + 1
        id_hashes = mix64(ids + np.uint64(1))
        probs = np.full(num_tokens, 1 / (self.distinct_tokens + 1))
        context_stats = np.array(self.root)[:, None]
        for order, (table, discounts) in enumerate(zip(self.ngrams, self.discounts), 1):
            ngram_stats = table.mapped.find(shingles(id_hashes, order))
            counts = ngram_stats[COUNT][-num_tokens:].astype(np.int64)
            backoff_mass = sum(
                discount * num_successors
                for discount, num_successors in zip(discounts, context_stats[FOLLOWERS])
            )
            mass = (
                counts
                - np.take([0, *discounts], counts, mode="clip")
                + backoff_mass * probs
            )
            np.divide(
                mass, context_stats[TOTAL], out=probs, where=context_stats[TOTAL] > 0
            )
            context_stats = [field[-num_tokens - 1 : -1] for field in ngram_stats]
        return probs[ids[-num_tokens:] != START_ID]
