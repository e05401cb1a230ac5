"""Distributed n-gram counting for a Kneser-Ney model, without sampling or pruning.

Tasks pre-aggregate their n-grams and shuffle them as compressed blocks, sharded by a hash of the whole n-gram.
Words and contexts are never used as shuffle keys, so frequent ones do not cause skew. Each lower order is
aggregated in the same way from the order above.

A chunk is split into at most FAN_OUT blocks, so its cost does not grow with the corpus. With more shards than that,
each block covers a range of shards, one of which acts as a relay: it aggregates its input and repartitions it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from geoloom.filesystem import FileSystem
from geoloom.llm.hash_arrays import (
    Rows,
    compress,
    decompress,
    group_keys,
    hash_rows,
    serialize_shard,
    shard_of,
    shard_slices,
)
from geoloom.llm.kneser_ney import (
    CHUNK_BYTES,
    FIELDS,
    FIRST_WORD_ID,
    MANIFEST,
    START_ID,
    KneserNeyModel,
    StoredTable,
    tokenize,
    pad_with_start_symbols,
)
from geoloom.llm.workers import iter_text_chunks, map_batches
from geoloom.operators.tables import aggregate
from geoloom.session import materialize, drop_materialized, new_temp_path

ROWS_PER_SHARD = 500_000
FAN_OUT = 600
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_BLOCK_SCHEMA = "shard int, block binary"


def train_kneser_ney(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> KneserNeyModel:
    """Train a model on the ``text`` of every row, including duplicates, and save it to ``folder``.

    Null and empty texts contribute an end token. With no input rows, the model contains only the unknown token and
    assigns probability 1 to every text. ``folder`` must not already contain a model, and defaults to a temporary
    path that lasts for the lifetime of the application.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    folder = str(folder or new_temp_path(spark))
    if FileSystem(spark, folder).exists(f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds a model already")
    texts = docs.selectExpr("string(text) AS text")
    vocabulary, total_tokens, distinct_tokens = _build_vocabulary(texts, folder)
    vocabulary.share(spark.sparkContext)

    ngram_counts = {}
    count_stats = {}
    shards = {order: _num_shards(total_tokens)}
    blocks = map_batches(
        texts,
        partial(
            _count_highest_order,
            vocabulary=vocabulary,
            order=order,
            shards=shards[order],
        ),
        _BLOCK_SCHEMA,
    )
    for n in range(order, 0, -1):
        ngram_counts[n] = materialize(
            _sum_shards(_route_to_shards(blocks, n, shards[n]), n)
        )
        sums = ngram_counts[n].selectExpr(
            *(f"coalesce(sum(tally[{k}]), 0)" for k in range(6))
        )
        count_stats[n] = list(sums.first())
        shards[n - 1] = _num_shards(2 * sum(count_stats[n][1:]))
        blocks = map_batches(
            ngram_counts[n],
            partial(_count_lower_order, order=n, shards=shards[n - 1]),
            _BLOCK_SCHEMA,
        )

    tables = {}
    for n, table in ngram_counts.items():
        serialized = map_batches(
            table, partial(_serialize_ngram_shards, order=n), _BLOCK_SCHEMA
        )
        tables[n] = _store(
            serialized, f"{folder}/order{n}", shards[n], 1 if n == order else FIELDS
        )
        drop_materialized(table)
    total, n1, n2, *n3_plus = count_stats[1]
    model = KneserNeyModel(
        tokens=total_tokens,
        distinct_tokens=distinct_tokens,
        discounts=[
            estimate_discounts(count_stats[n][1:5]) for n in sorted(count_stats)
        ],
        root=[0, total, n1, n2, sum(n3_plus)],
        vocabulary=vocabulary,
        ngrams=[tables[n] for n in sorted(tables)],
    )
    model.save(spark, folder)
    return model


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the three discounts from the numbers of n-grams seen 1 to 4 times, using defaults for degenerate input."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _num_shards(rows: int) -> int:
    return max(1, math.ceil(rows / ROWS_PER_SHARD))


def _build_vocabulary(texts: DataFrame, folder: str) -> tuple[StoredTable, int, int]:
    """Return the table of ids and counts, plus total and distinct token counts. Frequent tokens get smaller ids."""
    partial_counts = map_batches(texts, _count_tokens, "token bigint, n bigint")
    counts = materialize(aggregate(partial_counts, ["token"], "sum(n) AS n"))
    total_tokens, distinct_tokens = counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    shards = _num_shards(distinct_tokens)

    def assign_token_ids(key: tuple, group: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        hashes = group["token"].to_numpy().view(np.uint64)
        hash_order = np.argsort(hashes)
        frequencies = group["n"].to_numpy()[hash_order]
        ids = (
            np.argsort(np.argsort(-frequencies, kind="stable")) * shards
            + shard
            + FIRST_WORD_ID
        )
        return pa.table(
            _to_block_batch(
                [shard],
                [
                    serialize_shard(
                        hashes[hash_order], np.array([ids, frequencies], np.uint64)
                    )
                ],
            )
        )

    sharded = counts.selectExpr("*", f"{shard_of('token', shards)} AS shard").groupBy(
        "shard"
    )
    table = _store(
        sharded.applyInArrow(assign_token_ids, _BLOCK_SCHEMA),
        f"{folder}/vocabulary",
        shards,
        fields=2,
    )
    drop_materialized(counts)
    return table, total_tokens, distinct_tokens


def _count_tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_chunks(batch["text"], 2 * CHUNK_BYTES):
        hashes, counts = np.unique(tokenize(texts)[0], return_counts=True)
        yield pa.record_batch({"token": hashes.view(np.int64), "n": counts})


def _count_highest_order(
    batch: pa.RecordBatch, vocabulary: StoredTable, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of partial n-gram counts. Each row has ``order`` token ids and a count."""
    for _, texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
        hashes, offsets = tokenize(texts)
        for ids in pad_with_start_symbols(
            vocabulary.mapped.find(hashes)[0], offsets, order
        ):
            is_ngram = ids[order - 1 :] != START_ID
            ngrams = [
                words[is_ngram]
                for words in np.lib.stride_tricks.sliding_window_view(ids, order).T
            ]
            yield _partition_into_blocks(
                [*ngrams, np.ones(len(ngrams[0]), np.uint8)], order, shards
            )


def _count_lower_order(
    batch: pa.RecordBatch, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks for the next lower order: continuation counts per suffix and successor counts per context."""
    for block in batch["block"]:
        rows = decompress(block.as_py())[: order + 1]
        *ngrams, counts = (field[rows[order] > 0] for field in rows)
        zeros = np.zeros(len(counts), np.uint8)
        successors = np.array([counts == 1, counts == 2, counts > 2], np.uint8)
        yield _partition_into_blocks(
            [*ngrams[1:], zeros + 1, *[zeros] * (FIELDS - 1)], order - 1, shards
        )
        yield _partition_into_blocks(
            [*ngrams[:-1], zeros, counts, *successors], order - 1, shards
        )


def _shard_spans_per_hop(shards: int) -> list[int]:
    """Return the number of shards a block covers at each shuffle hop."""
    span = math.ceil(shards / FAN_OUT)
    return [span, *_shard_spans_per_hop(span)] if span > 1 else [span]


def _partition_into_blocks(
    rows: Rows, order: int, shards: int, hop: int = 0
) -> pa.RecordBatch:
    """Aggregate rows and partition them into blocks. Relays are seeded by partition id, so retries are deterministic."""
    keys, summed = _sum_rows(rows, order)
    span = _shard_spans_per_hop(shards)[hop]
    task = TaskContext.get()
    seed = task.partitionId() if task else 0
    slices = dict(shard_slices(keys, shards, span))
    relay_shards = [
        first_shard + xxhash.xxh64_intdigest(b"%d" % first_shard, seed) % span
        for first_shard in slices
    ]
    return _to_block_batch(
        relay_shards,
        [compress([field[part] for field in summed]) for part in slices.values()],
    )


def _route_to_shards(
    blocks: DataFrame, order: int, shards: int, hop: int = 1
) -> DataFrame:
    """Repartition blocks recursively until each one targets a single shard."""

    def repartition_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _partition_into_blocks(_decompress_blocks(group), order, shards, hop)
        )

    if hop == len(_shard_spans_per_hop(shards)):
        return blocks
    return _route_to_shards(
        blocks.groupBy("shard").applyInArrow(repartition_group, _BLOCK_SCHEMA),
        order,
        shards,
        hop + 1,
    )


def _decompress_blocks(blocks: pa.Table) -> Rows:
    return [
        np.concatenate(field)
        for field in zip(*(decompress(block.as_py()) for block in blocks["block"]))
    ]


def _sum_rows(rows: Rows, order: int) -> tuple[np.ndarray, Rows]:
    """Group rows by n-gram and sum their count fields. Return the sorted keys and the aggregated rows."""
    keys, key_order, group_starts = group_keys(hash_rows(rows[:order]))
    first_rows = key_order.take(group_starts)
    bounds = np.append(group_starts, len(key_order))

    def sum_by_key(field: np.ndarray) -> np.ndarray:
        if not (total := field.sum()):
            return field[: len(keys)]
        prefix_sums = np.cumulative_sum(
            field.take(key_order), dtype=np.min_scalar_type(total), include_initial=True
        )
        return np.diff(prefix_sums.take(bounds))

    return keys, [
        *(ids.take(first_rows) for ids in rows[:order]),
        *map(sum_by_key, rows[order:]),
    ]


def _sum_shards(blocks: DataFrame, order: int) -> DataFrame:
    """Merge each shard into one block. ``tally`` holds the total count, then a histogram of counts 1, 2, 3, 4 and 5+."""

    def merge_blocks(key: tuple, group: pa.Table) -> pa.Table:
        _, rows = _sum_rows(_decompress_blocks(group), order)
        counts = rows[order].astype(np.int64)
        stats = [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]]
        return pa.table(
            _to_block_batch([key[0].as_py()], [compress(rows)])
        ).append_column("tally", pa.array([stats]))

    return blocks.groupBy("shard").applyInArrow(
        merge_blocks, f"{_BLOCK_SCHEMA}, tally array<bigint>"
    )


def _serialize_ngram_shards(
    batch: pa.RecordBatch, order: int
) -> Iterator[pa.RecordBatch]:
    for shard, block in zip(batch["shard"].to_pylist(), batch["block"]):
        rows = decompress(block.as_py())
        yield _to_block_batch(
            [shard], [serialize_shard(hash_rows(rows[:order]), rows[order:])]
        )


def _to_block_batch(shards: list[int], blocks: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array(shards, pa.int32()), "block": pa.array(blocks, pa.binary())}
    )


def _store(serialized: DataFrame, prefix: str, shards: int, fields: int) -> StoredTable:
    """Write one file per shard. The text format preserves the raw bytes, and Spark commits each task's output."""
    fs = FileSystem(serialized.sparkSession, prefix)
    write_metrics = Observation()
    folder = fs.qualified(f"{prefix}-{uuid.uuid4().hex}")
    observed = serialized.observe(
        write_metrics, expr("coalesce(sum(length(block)), 0) AS size")
    )
    observed.selectExpr("shard", "string(block)").write.partitionBy("shard").text(
        folder, compression="none"
    )
    shard_paths: list[str | None] = [None] * shards
    for path in serialized.sparkSession.read.text(
        folder, recursiveFileLookup=True
    ).inputFiles():
        _, directory, name = path.rsplit("/", 2)
        shard_paths[int(directory.removeprefix("shard="))] = f"{directory}/{name}"
    return StoredTable(
        folder,
        shard_paths,
        fields,
        write_metrics.get["size"] if any(shard_paths) else 0,
    )
