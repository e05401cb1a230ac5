"""Near-duplicate detection with SimHash (Charikar 2002), using pivot distance tables to prune candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from geoloom.llm.buckets import EDGE_SCHEMA, cluster, find_collisions, spanning_edges
from geoloom.llm.rows import IDENTITY_COLUMNS, select_identity, deduplicate_by_identity
from geoloom.llm.words import mix64
from geoloom.llm.workers import map_batches, map_texts
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate
from geoloom.session import materialize, drop_materialized

SEED = 42
PIVOTS = 32
AGREEING_BLOCKS = 3
FINGERPRINTS_PER_GROUP = 2048
PAIRS_PER_STEP = 1 << 16
SHINGLES_PER_STEP = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash whose bits are those set in the XXH64 of more than half of a text's word shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is treated as one shingle.
    Nulls and texts without words have the fingerprint 0.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(text, compute_fingerprints, "bigint")


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's IDENTITY_COLUMNS, ``fingerprint``, ``component_id`` and whether it ``is_first`` in its component.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and each connected component is identified
    by its smallest ``doc_id``. Empty texts are linked like any others. Null ids sort last, and rows with the same id
    and text get the same result.
    """
    rows = materialize(
        select_identity(docs, "text").select(
            *IDENTITY_COLUMNS, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = "named_struct('unnamed', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', text_hash)"
    distinct = materialize(
        aggregate(rows, ["fingerprint"], f"min({sort_key}) AS first")
    )
    components = fingerprint_components(distinct, max_distance)
    labelled = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_docs = aggregate(labelled, ["component"], "min(first) AS first")
    clusters = materialize(
        join_back(labelled.drop("first"), canonical_docs, ["component"])
    )
    drop_materialized(distinct, labelled)
    return join_back(rows, clusters, ["fingerprint"]).selectExpr(
        *IDENTITY_COLUMNS,
        "fingerprint",
        "first.doc_id AS component_id",
        f"first = {sort_key} AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_classes` component: the one with the smallest ``doc_id``."""
    return deduplicate_by_identity(
        docs, near_duplicate_classes(docs, shingle_words, max_distance), "is_first"
    )


def fingerprint_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``component`` of each distinct ``fingerprint`` (as ``node``) within ``max_distance`` bits of another.

    When split into ``max_distance + 3`` blocks, two such values match in at least three (Manku, Jain and Das Sarma
    2007), so block triples serve as bucket keys. Each task prunes pairs with the pivot table and verifies the rest.
    """
    if not 0 <= max_distance <= 64 - AGREEING_BLOCKS:
        raise ValueError(f"max_distance must be from 0 to {64 - AGREEING_BLOCKS}")
    num_blocks = max_distance + AGREEING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, AGREEING_BLOCKS)], np.uint64
    ).view(np.int64)
    masked = fingerprints.selectExpr(
        "fingerprint AS node",
        f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS mask",
    )
    collisions = find_collisions(
        masked.selectExpr("xxhash64(mask, node & mask) AS bucket", "node")
    )
    find_edges = partial(_find_near_duplicate_edges, max_distance=max_distance)
    return cluster(
        collisions,
        lambda groups: map_batches(groups, find_edges, EDGE_SCHEMA),
        FINGERPRINTS_PER_GROUP,
    )


def pivot_table(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances from PIVOTS fixed random pivots to ``fingerprints``, one row per pivot."""
    pivots = mix64(np.arange(1, PIVOTS + 1, dtype=np.uint64))
    return np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)


def within_distance(groups: np.ndarray, max_distance: int) -> np.ndarray:
    """Return an adjacency matrix of the pairs within ``max_distance`` for each row of unsigned fingerprints.

    All rows share one pivot table. A matching pair's distances to any pivot differ by at most ``max_distance``
    (triangle inequality), so exact distances are only computed for pairs that pass this check.
    """
    num_groups, size = groups.shape
    lower_bound = np.zeros((num_groups, size, size), np.int8)
    for distances in pivot_table(groups.ravel()).reshape(PIVOTS, num_groups, size):
        np.maximum(
            lower_bound, distances[:, :, None] - distances[:, None, :], out=lower_bound
        )
    adjacency = np.maximum(lower_bound, lower_bound.mT) <= max_distance
    for member in range(size):
        group, other = np.nonzero(adjacency[:, member])
        adjacency[group, member, other] = (
            np.bitwise_count(groups[group, member] ^ groups[group, other])
            <= max_distance
        )
    return adjacency


def _find_near_duplicate_edges(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for groups in _stack_by_length(batch["nodes"]):
        adjacency = within_distance(groups.view(np.uint64), max_distance)
        has_edges = adjacency.sum(axis=(1, 2)) > groups.shape[1]
        yield spanning_edges(zip(groups[has_edges], adjacency[has_edges]))


def _stack_by_length(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Stack equal-length lists as matrix rows. Each matrix covers about PAIRS_PER_STEP pairs, or a single list."""
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    for size in np.unique(sizes[sizes > 1]).tolist():
        starts = offsets[:-1][sizes == size]
        chunk_size = max(1, PAIRS_PER_STEP // size**2)
        for chunk_start in range(0, len(starts), chunk_size):
            yield values[
                starts[chunk_start : chunk_start + chunk_size, None] + np.arange(size)
            ]


def _compute_simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
