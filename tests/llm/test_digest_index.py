import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from geoloom.filesystem import FileSystem
from geoloom.llm.digest_index import DigestIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    colliding_columns_preserved,
    make_dataframe,
    make_dataframe_with_collisions,
)


def index_batch_and_collect(spark, index_dir, rows, batch_name):
    indexed_df = DigestIndex(spark, index_dir, buckets=4).add(
        make_dataframe(spark, rows), batch_name
    )
    return sorted(
        indexed_df.select("doc_id", "keep_id", "group_size", "kept").collect()
    )


def test_deduplicate_preserves_all_columns(spark):
    deduplicated_rows = (
        DigestIndex(spark)
        .deduplicate(make_dataframe_with_collisions(spark, EDGE_CASE_ROWS), "all")
        .collect()
    )
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        {row for row in EDGE_CASE_ROWS if row[1] is not None}
    )
    assert colliding_columns_preserved(deduplicated_rows)


def test_earlier_batches_take_precedence_and_reruns_are_idempotent(spark, tmp_path):
    monday_rows = [(1, "a"), (2, "b"), (3, "a")]
    tuesday_rows = [(4, "a"), (5, "c"), (6, "c"), (2, "b")]
    assert index_batch_and_collect(spark, tmp_path, [], "sunday") == []
    for _ in range(2):
        assert index_batch_and_collect(spark, tmp_path, monday_rows, "monday") == [
            (1, 3, 2, False),
            (2, 2, 1, True),
            (3, 3, 2, True),
        ]
        assert index_batch_and_collect(spark, tmp_path, tuesday_rows, "tuesday") == [
            (2, 2, 1, False),
            (4, 3, 1, False),
            (5, 6, 2, False),
            (6, 6, 2, True),
        ]
    reopened_index = DigestIndex(spark, tmp_path, buckets=99)
    assert reopened_index.buckets.count == 4
    assert sorted(row.keep_id for row in reopened_index.entries().collect()) == [
        2,
        3,
        6,
    ]


def test_reusing_batch_name_with_different_rows_overwrites_batch(spark, tmp_path):
    index_batch_and_collect(spark, tmp_path, [(1, "a"), (2, "b"), (3, "gone")], "crawl")
    index_batch_and_collect(spark, tmp_path, [(9, "z")], "books")
    updated_rows = [(1, "a"), (2, "b"), (4, "new"), (5, "a"), (6, "z")]
    expected = [
        (1, 5, 2, False),
        (2, 2, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 9, 1, False),
    ]
    assert index_batch_and_collect(spark, tmp_path, updated_rows, "crawl") == expected
    assert sorted(
        row.keep_id for row in DigestIndex(spark, tmp_path).entries().collect()
    ) == [2, 4, 5, 9]


def test_each_sub_batch_is_anti_joined_with_earlier_sub_batches(spark, monkeypatch):
    row_counts = []
    original_anti_join = DigestIndex._unknown

    def anti_join_and_count(index, groups, attempts):
        unmatched_df = original_anti_join(index, groups, attempts)
        row_counts.append((groups.count(), unmatched_df.count()))
        return unmatched_df

    monkeypatch.setattr(DigestIndex, "_unknown", anti_join_and_count)
    rows = [
        (None, "text 0"),
        (0, "only here"),
        *((k, f"text {k % 5}") for k in range(1, 30)),
    ]
    deduplicated_df = (
        DigestIndex(spark)
        .add(make_dataframe(spark, rows), "all", instalments=3)
        .filter("kept")
    )
    assert row_counts == [(5, 5), (5, 0), (6, 1)]
    assert sorted(deduplicated_df.select("doc_id", "group_size").collect()) == [
        (0, 1),
        *((k, 6) for k in range(25, 30)),
    ]


def test_uncommitted_batch_leaves_no_entries(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped before the commit")

    index_batch_and_collect(spark, tmp_path, [(1, "a")], "first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "publish", fail_commit)
        index_batch_and_collect(spark, tmp_path, [(2, "b")], "lost")
    assert index_batch_and_collect(spark, tmp_path, [(3, "b")], "next") == [
        (3, 3, 1, True)
    ]


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, tmp_path, buckets=4)
    indexed_df = index.add(
        make_dataframe(spark, [(k, f"text {k}") for k in range(200)]), "all"
    )
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in (tmp_path / "entries").glob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    probe_df = spark.createDataFrame(indexed_df.select("digest").toArrow())
    plan = (
        index._unknown(probe_df, ["any"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
