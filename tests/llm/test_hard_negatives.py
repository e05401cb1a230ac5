import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geoloom.llm import jobs, score_index, score_search
from geoloom.llm.hard_negatives import mine_hard_negatives
from geoloom.llm.score_search import RangeQueries, TopK, BoundingSphere, Subtree

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triples(rows, is_anchor, scale=256):
    """Compute the expected triples by scoring every anchor against every valid row."""
    valid_rows = {
        (vec_id, tuple(math.floor(scale * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triples = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        scored = [
            (
                math.sumprod(
                    anchor_vector[: len(vector)], vector[: len(anchor_vector)]
                ),
                n,
                label,
            )
            for n, vector, label in valid_rows
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        for positive_score, positive_id in [
            (score, n)
            for score, n, label in scored
            if label == anchor_label and n != anchor_id
        ][:5]:
            negatives = [
                (score, n)
                for score, n, label in scored
                if label != anchor_label
                and 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            triples += [
                (anchor_id, positive_id, rank, n, positive_score, score)
                for rank, (score, n) in enumerate(negatives[:3], 1)
            ]
    return sorted(triples)


def assert_mined_triples(spark, rows, anchor_stride, scale=256):
    embeddings_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'a' AS id", "'b' AS vector", "'c' AS x"
    )
    triples = sorted(
        map(
            tuple,
            mine_hard_negatives(
                embeddings_df, f"vec_id % {anchor_stride} = 0", scale=scale
            ).collect(),
        )
    )
    assert triples == brute_force_triples(
        rows, lambda vec_id: vec_id % anchor_stride == 0, scale
    )
    return triples


def make_clustered_embeddings(count, dimensions, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(30, dimensions))
    return centroids[rng.integers(0, 30, count)] + rng.normal(
        0, 0.1, (count, dimensions)
    )


def test_handles_duplicate_vectors_across_many_shards_and_batches(spark, monkeypatch):
    monkeypatch.setattr(score_index, "COMPONENTS_PER_SHARD", 6 * 25)
    monkeypatch.setattr(score_index, "COMPONENTS_PER_BATCH", 6 * 60)
    vectors = make_clustered_embeddings(1500, 6, seed=1)
    vectors[::3] = vectors[0]
    assert (
        len(
            assert_mined_triples(
                spark,
                [(n - 700, vector, n % 4) for n, vector in enumerate(vectors.tolist())],
                10,
            )
        )
        > 1000
    )


@pytest.mark.parametrize("scale", [2, 10**5, 10**8])
def test_scores_are_exact_across_quantization_scales(spark, scale):
    assert assert_mined_triples(
        spark,
        [
            (n, vector, n % 3)
            for n, vector in enumerate(make_clustered_embeddings(300, 4, 2).tolist())
        ],
        5,
        scale,
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [(n, [1 - n / 12, n / 30], n % 2) for n in range(10)]
    invalid_rows = [(None, [1.0, 1.0], 0), (20, None, 0), (21, [1.0, 1.0], None)]
    invalid_rows += [
        (22 + n, [1.0, x], 1)
        for n, x in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    irregular_rows = [
        (30, [], 0),
        (31, [0.0, 0.0], 1),
        (32, [0.8], 1),
        (33, [0.7, 0.1, 3.0], 0),
        (4, [-1.0, 0.5], 1),
    ]
    assert assert_mined_triples(
        spark,
        valid_rows
        + valid_rows[:4]
        + invalid_rows
        + irregular_rows
        + [(34, [0.6, 0.2], 7)],
        1,
    )


@pytest.mark.parametrize("rows", [[], [(1, [0.5], 0), (3, [0.5], 1)]])
def test_empty_input_or_no_anchors_returns_no_rows(spark, rows):
    assert assert_mined_triples(spark, rows, 2) == []


def test_range_queries_prune_leaves_above_and_below_score_bounds(monkeypatch):
    monkeypatch.setattr(score_search, "ROWS_PER_LEAF", 16)
    vectors = np.floor(256 * make_clustered_embeddings(4000, 8, seed=3)).astype(
        np.int64
    )
    sphere = BoundingSphere(8, int(np.vecdot(vectors, vectors).max()))
    scores = vectors[:50] @ vectors.T
    ids = np.arange(len(vectors))
    rows = pa.table(
        {"id": ids, "label": ids, "vector": sphere.pack(pa.array(vectors.tolist()))}
    )
    lower_bounds, upper_bounds = (
        np.sort(scores)[:, [position]] for position in (-900, -800)
    )
    queries = pa.table(
        rows[:50].to_pydict()
        | {
            "query": range(50),
            "floors": list(lower_bounds),
            "ceilings": list(upper_bounds),
        }
    )
    subtree = Subtree.from_bytes(Subtree.grow(sphere, rows).to_bytes())
    range_queries = RangeQueries(sphere, queries)

    visited = np.zeros(scores.shape, bool)
    for leaf, query_indices in subtree.tree.visit(
        range_queries.centres, range_queries.meet
    ):
        visited[np.ix_(query_indices, subtree.leaves == leaf)] = True
    in_range = (scores >= lower_bounds) & (scores <= upper_bounds)
    assert (
        visited[in_range].all()
        and visited[scores < lower_bounds].mean() < 0.3
        and visited[scores > upper_bounds].mean() < 0.6
    )

    top_k_ids = (
        TopK(sphere, subtree, queries, 4, same_label=False)
        .matches()["id"]
        .to_numpy()
        .reshape(50, 4)
    )
    np.fill_diagonal(in_range, False)
    assert (
        top_k_ids
        == np.argsort(np.where(in_range, -scores, 2**62), kind="stable")[:, :4]
    ).all()


def test_job_matches_brute_force_on_sample_embeddings(spark, source):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{source}/embeddings.parquet").to_pylist()
    ]
    triples = sorted(map(tuple, jobs.hard_negatives(spark, source).collect()))
    assert triples and triples == brute_force_triples(
        rows, lambda vec_id: vec_id % 50 == 0
    )
