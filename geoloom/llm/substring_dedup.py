"""Deduplicate paragraphs and passages across documents using MinHash LSH banding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from geoloom.llm.buckets import EDGE_SCHEMA, cluster, find_collisions, spanning_edges
from geoloom.llm.cuts import remove_duplicate_spans
from geoloom.llm.minhash import similar_sets
from geoloom.llm.paragraphs import SIGNATURES_TYPE, ParagraphConfig
from geoloom.llm.rows import IDENTITY_COLUMNS, TEXT, select_identity
from geoloom.llm.workers import iter_text_chunks, map_batches, map_texts
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, join_groups, union_all
from geoloom.session import materialize, drop_materialized

PARAGRAPHS_PER_GROUP = 1024
LONG_LINE_SHINGLES = 4096
SHINGLES_PER_SLICE = 1 << 20


def remove_duplicate_paragraphs(
    docs: DataFrame, rule: ParagraphConfig = ParagraphConfig()
) -> DataFrame:
    """Remove paragraphs from ``text`` whose canonical copy is in another document, and list the spans in ``removed``.

    Spans extend over adjacent words that also surround the canonical copy, so a copied passage is removed in full.
    Spans are (``start``, ``end``) in code points of the original text, sorted and merged where they overlap. Every row
    is returned, even if no text remains; a null text becomes empty. See :func:`find_duplicate_paragraphs` for ties.
    """
    return remove_duplicate_spans(
        docs,
        find_duplicate_paragraphs(docs, rule).filter("removed"),
        rule.passage_words - rule.min_words,
    )


def find_duplicate_paragraphs(
    docs: DataFrame, rule: ParagraphConfig = ParagraphConfig()
) -> DataFrame:
    """Return IDENTITY_COLUMNS, ``start``, ``end``, ``cluster`` and ``removed`` for paragraphs shared across documents.

    ``keep_id``, ``keep_hash``, ``keep_start`` and ``keep_end`` locate the canonical (first retained) copy.

    Clusters are the connected components of similar paragraphs. The document with the smallest ``doc_id`` in a cluster
    retains all its occurrences. Null ids sort first, the text hash breaks ties, and rows with the same id and text
    count as one document. Identical paragraphs are deduplicated before any similarity comparison.
    """
    signatures = inline(map_texts("text", rule.sign, SIGNATURES_TYPE))
    paragraphs = materialize(
        select_identity(docs, "text").select(*IDENTITY_COLUMNS, signatures)
    )
    components = _paragraph_components(docs, paragraphs.filter("size(bands) > 0"), rule)

    spans = paragraphs.selectExpr(
        *IDENTITY_COLUMNS,
        "start",
        "end",
        "digest AS node",
        "size(bands) > 0 AS is_line",
    )
    lines = join_back(spans.filter("is_line"), components, ["node"])
    clustered = union_all(
        lines.selectExpr(
            *IDENTITY_COLUMNS, "start", "end", "coalesce(component, node) AS cluster"
        ),
        spans.filter("NOT is_line").selectExpr(
            *IDENTITY_COLUMNS, "start", "end", "~node AS cluster"
        ),
    )
    duplicate_clusters = materialize(
        aggregate(clustered, ["cluster"], "count(*) AS size")
        .filter("size > 1")
        .select("cluster")
    )
    members = materialize(
        join_back(clustered, duplicate_clusters, ["cluster"], "inner")
    )
    drop_materialized(paragraphs, components, duplicate_clusters)

    doc_key = "struct(doc_id, text_hash)"
    canonical_key = "struct(first.doc_id, first.text_hash)"
    first_expr = "min(struct(doc_id, text_hash, start, end)) AS first"
    cluster_bounds = aggregate(
        members, ["cluster"], first_expr, f"max({doc_key}) AS last"
    )
    duplicates = join_back(
        members,
        cluster_bounds.filter(f"{canonical_key} <> last").drop("last"),
        ["cluster"],
        "inner",
    )
    return duplicates.selectExpr(
        *IDENTITY_COLUMNS,
        "start",
        "end",
        "cluster",
        "first.doc_id AS keep_id",
        "first.text_hash AS keep_hash",
        "first.start AS keep_start",
        "first.end AS keep_end",
        f"{canonical_key} <> {doc_key} AS removed",
    )


def _paragraph_components(
    docs: DataFrame, lines: DataFrame, rule: ParagraphConfig
) -> DataFrame:
    """Return the ``component`` of each digest (as ``node``) whose paragraph shares a band with a verified match."""
    representative_expr = "min(struct(doc_id, text_hash, start, end, bands)) AS example"
    distinct = materialize(
        aggregate(lines, ["digest"], representative_expr).selectExpr(
            "digest AS node", "example.*"
        )
    )
    collisions = find_collisions(
        distinct.selectExpr("explode(bands) AS bucket", "node")
    )

    candidates = distinct.join(
        collisions.select("node").distinct(), "node", "left_semi"
    )
    spans_by_doc = aggregate(
        candidates, IDENTITY_COLUMNS, "collect_list(struct(node, start, end)) AS wanted"
    )
    source_docs = join_groups(
        select_identity(docs, f"{TEXT} AS text"), spans_by_doc, IDENTITY_COLUMNS
    ).select("text", "wanted")
    raw_shingles = map_batches(
        source_docs, partial(_read_shingles, rule=rule), "node bigint, shingles binary"
    )
    shingles = materialize(raw_shingles.dropDuplicates(["node"]))
    long_lines = materialize(
        shingles.selectExpr("node", "length(shingles) div 8 AS size").filter(
            f"size > {LONG_LINE_SHINGLES}"
        )
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        members = groups.selectExpr("xxhash64(nodes) AS team", "explode(nodes) AS node")
        if not long_lines.isEmpty():
            members = _split_skewed_groups(members, long_lines)
        grouped = aggregate(
            members.join(shingles, "node"),
            ["team"],
            "collect_list(struct(node, shingles)) AS members",
        )
        return map_batches(
            grouped,
            partial(_verify_candidates, similarity=rule.similarity),
            EDGE_SCHEMA,
        )

    components = cluster(collisions, find_edges, PARAGRAPHS_PER_GROUP)
    drop_materialized(distinct, collisions, shingles, long_lines)
    return components


def _split_skewed_groups(members: DataFrame, long_lines: DataFrame) -> DataFrame:
    """Hash groups with many ``long_lines`` into slices and form a group per slice pair. Every pair is still compared."""
    num_slices_expr = f"greatest(ceil(sum(size) OVER (PARTITION BY team) / {SHINGLES_PER_SLICE}), 1) AS slices"
    with_slice_counts = members.join(long_lines, "node", "left").selectExpr(
        "team", "node", num_slices_expr
    )
    slice_pairs = with_slice_counts.selectExpr(
        "*",
        "pmod(xxhash64(team, node), slices) AS own",
        "explode(sequence(0, slices - 1)) AS other",
    )
    return slice_pairs.filter("own <> other OR slices = 1").selectExpr(
        "xxhash64(team, least(own, other), greatest(own, other)) AS team", "node"
    )


def _read_shingles(
    batch: pa.RecordBatch, rule: ParagraphConfig
) -> Iterator[pa.RecordBatch]:
    for offset, texts in iter_text_chunks(batch["text"]):
        doc_spans = batch["wanted"].slice(offset, len(texts))
        paragraphs = [
            text[span["start"] : span["end"]]
            for text, spans in zip(texts, doc_spans.to_pylist())
            for span in spans
        ]
        yield pa.record_batch(
            {
                "node": doc_spans.flatten().field("node"),
                "shingles": pa.array(rule.shingle_sets(paragraphs), pa.binary()),
            }
        )


def _verify_candidates(
    batch: pa.RecordBatch, similarity: float
) -> Iterator[pa.RecordBatch]:
    members = batch["members"].values
    nodes = members.field("node").to_numpy()
    shingles = members.field("shingles")

    def compare_group(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        sets = [
            np.frombuffer(values, np.uint64)
            for values in shingles[start:stop].to_pylist()
        ]
        return nodes[start:stop], similar_sets(
            np.concatenate(sets), np.array(list(map(len, sets))), similarity
        )

    yield spanning_edges(
        compare_group(*bounds)
        for bounds in pairwise(batch["members"].offsets.to_pylist())
    )
