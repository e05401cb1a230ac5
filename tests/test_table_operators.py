from decimal import Decimal

import numpy as np
import pytest

from geoloom.operators import ranking, sampling, skew, tables
from tests.frames import get_final_plan, make_dataframe
from tests.world import assert_rows_equal, collect, desc_nulls_first_key


@pytest.fixture
def codes(spark):
    return make_dataframe(
        spark,
        line=[1, 2, 3, 4],
        code=["a", "a", "b", None],
        alias=["x", "b", "y", "z"],
        name=[None, "A", "B", "N"],
    )


@pytest.fixture
def rows(spark):
    return make_dataframe(
        spark, id=[1, 2, 3, 4], key=["a", "b", "z", None], label=["old"] * 4
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 60,000 rows, a third of which have a null key."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 5000) AS key"
    )


def test_update_from_applies_matched_nulls_and_preserves_unmatched_rows(rows, codes):
    updated_df = tables.update_from(
        rows, codes, {"key": "code"}, {"label": "name"}, first_by="line"
    )
    assert_rows_equal(
        collect(updated_df), "id label", [(1, None), (2, "B"), (3, "old"), (4, "old")]
    )


def test_lookup_any_returns_first_match_on_any_join_key(rows, codes):
    joined_df = tables.lookup_any(
        rows, codes, {"key": "code", "lower(key)": "alias"}, "found", first_by="line"
    )
    assert_rows_equal(
        collect(joined_df.selectExpr("id", "found.line")),
        "id line",
        [(1, 1), (2, 2), (3, 4), (4, None)],
    )


def test_update_and_delete_skip_rows_with_null_condition(rows):
    result_df = tables.delete(
        tables.update(rows, "key <> 'a'", label="key", extra="id"), "key = 'z'"
    )
    assert_rows_equal(
        collect(result_df),
        "id label extra",
        [(1, "old", None), (2, "b", 2), (4, "old", None)],
    )


def test_explode_range_handles_decimal_steps_and_empty_ranges(rows):
    exploded_df = tables.explode_range(rows, "step", "2.5", "id - 0.4", Decimal("0.5"))
    assert_rows_equal(
        collect(exploded_df), "id step", [(3, 2.5), (4, 2.5), (4, 3), (4, 3.5)]
    )


def test_require_unique_key_rejects_nulls_and_duplicates(rows, codes):
    tables.require_unique_key(rows, "id")
    for df, column in ((rows, "key"), (codes.filter("line < 3"), "code")):
        with pytest.raises(ValueError, match="not a key"):
            tables.require_unique_key(df, column)


def get_max_partition_size(df):
    return (
        df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )


def test_join_back_salts_hot_key_without_losing_rows(skewed, settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(skew, "SAMPLE_FROM_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 500)
    counts_df = tables.aggregate(skewed, ["key"], "count(*) AS n")
    unsalted_df = tables.join_groups(skewed, counts_df, ["key"])
    salted_df = skew.join_back(skewed, counts_df, ["key"])
    assert (
        get_max_partition_size(salted_df)
        < 12_000
        < 20_000
        < get_max_partition_size(unsalted_df)
    )
    assert sorted(salted_df.collect(), key=lambda row: row.id) == sorted(
        unsalted_df.collect(), key=lambda row: row.id
    )


def test_lookup_supports_aqe_skew_join(skewed, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    hot_key_df = skewed.fillna(-1)
    assert "skew=true" in get_final_plan(
        tables.lookup(
            hot_key_df, hot_key_df, {"key": "key"}, "id AS first_id", first_by="id"
        )
    )


@pytest.mark.parametrize(
    ("hot_key", "join"), [("NULL", tables.join_groups), ("7", skew.join_back)]
)
def test_lookup_distributes_null_and_hot_keys_without_aqe(
    spark, skewed, settings, monkeypatch, hot_key, join
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(skew, "SAMPLE_FROM_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 500)
    hot_key_df = skewed.selectExpr("id", f"coalesce(key, {hot_key}) AS key")
    joined_df = tables.lookup(
        hot_key_df, spark.range(5000), {"key": "id"}, "id AS match", join=join
    )
    assert (
        get_max_partition_size(joined_df) < 12_000
        and joined_df.filter("match <=> key").count() == 60_000
    )


def test_exclusive_prefix_sum_accumulates_across_partitions(skewed, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        ranking.add_exclusive_prefix_sum(skewed, "total", "id", ["id"])
        .filter("2 * total = id * (id - 1)")
        .count()
        == 60_000
    )


def test_row_numbers_are_consecutive_across_partitions(skewed, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    parity_df = skewed.selectExpr("id", "nullif(id % 2, 1) AS half")
    assert (
        ranking.add_row_number(parity_df, "n", ["id"], ["half"])
        .filter("n = id div 2 + 1")
        .count()
        == 60_000
    )
    unordered_stats_df = ranking.add_row_number(parity_df, "n").selectExpr(
        "min(n)", "max(n)", "count(DISTINCT n)"
    )
    assert tuple(unordered_stats_df.first()) == (1, 60_000, 60_000)


@pytest.mark.parametrize("dense", [False, True])
def test_add_rank_orders_nulls_first_and_ranks_ties_equally(spark, settings, dense):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    values = [None, None, *np.random.default_rng(0).integers(0, 60, 200).tolist()]
    expected = [
        (
            value,
            1
            + sum(
                desc_nulls_first_key(other) < desc_nulls_first_key(value)
                for other in (set(values) if dense else values)
            ),
        )
        for value in values
    ]
    assert_rows_equal(
        collect(
            ranking.add_rank(
                make_dataframe(spark, value=values), "place", "value", dense=dense
            )
        ),
        "value place",
        expected,
    )


def test_top_k_with_ties(spark):
    top_df = ranking.top_k_with_ties(
        make_dataframe(spark, value=[5, 9, None, 9, 1]), "place", "value", 2
    )
    assert_rows_equal(collect(top_df), "value place", [(None, 1), (9, 2), (9, 2)])


def test_exact_quantiles(spark):
    df = make_dataframe(spark, id=[1, 2, 3, 4, 5], value=[4.0, 1.0, None, 3.0, 2.0])
    assert ranking.exact_quantiles(df, "value", "id", [0, 0.25, 0.5, 1]) == [
        1,
        1.75,
        2.5,
        4,
    ]


def test_sample_exact_is_independent_of_partitioning(skewed):
    first, second = (
        sampling.sample_exact(skewed.repartition(n), ["id"], 700, 60_000).collect()
        for n in (1, 5)
    )
    assert first == second and len(set(first)) == 700
    assert abs(sum(row.id < 30_000 for row in first) - 350) < 60
