"""Row numbers, ranks and exact quantiles, computed without sorting a whole table or group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc_nulls_first

from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, join_groups
from geoloom.session import materialize


def add_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[str | Column] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, sorted by ``order`` or in arrival order if it is empty.

    Rows are range-partitioned, so a large group spans many partitions. Each partition is numbered locally and offset by
    the row counts of preceding partitions. Materializing in between keeps the numbers stable across task retries.
    """
    if order or by:
        df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    partitioned = materialize(
        df.selectExpr(
            "*",
            "spark_partition_id() AS _task",
            "monotonically_increasing_id() AS _row",
        )
    )
    group_keys = ["_task", *by]
    offsets = _with_partition_offsets(
        aggregate(partitioned, group_keys, "count(*) AS _rows", "min(_row) AS _first"),
        by,
    )
    with_offsets = join_groups(partitioned, offsets, group_keys, "left")
    return with_offsets.selectExpr(
        "* EXCEPT (_task, _row, _first, _before)",
        f"_before + _row - _first + 1 AS {output_col}",
    )


def add_rank(
    df: DataFrame,
    output_col: str,
    value_col: str,
    by: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Rank each group's rows by a column, descending with nulls first. Ties share a rank.

    Only the distinct values are sorted: they are range-partitioned with their counts, and ranks are joined back.
    """
    counts = aggregate(
        df, [*by, value_col], f"{'1L' if dense else 'count(*)'} AS _ties"
    )
    range_partitioned = counts.repartitionByRange(*by, desc_nulls_first(value_col))
    partitioned = materialize(
        range_partitioned.selectExpr("*", "spark_partition_id() AS _task")
    )
    group_keys = ["_task", *by]
    offsets = _with_partition_offsets(
        aggregate(partitioned, group_keys, "sum(_ties) AS _rows"), by
    )
    running_count = f"sum(_ties) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {value_col} DESC NULLS FIRST)"
    ranks = join_groups(partitioned, offsets, group_keys).selectExpr(
        *by, value_col, f"_before + {running_count} - _ties + 1 AS {output_col}"
    )
    return join_back(df, ranks, [*by, value_col])


def add_exclusive_prefix_sum(
    df: DataFrame, output_col: str, value_col: str, order: Sequence[str]
) -> DataFrame:
    """Add the sum of a bigint column over all preceding rows. ``order`` must not have ties."""
    partitioned = materialize(
        df.repartitionByRange(*order).selectExpr("*", "spark_partition_id() AS _task")
    )
    offsets = _with_partition_offsets(
        aggregate(partitioned, ["_task"], f"sum({value_col}) AS _rows"), by=()
    )
    running_sum = f"sum({value_col}) OVER (PARTITION BY _task ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    with_offsets = partitioned.join(offsets, "_task")
    return with_offsets.selectExpr(
        "* EXCEPT (_task, _before)",
        f"_before + {running_sum} - {value_col} AS {output_col}",
    )


def top_k_per_group(
    df: DataFrame, output_col: str, order: str, by: Sequence[str], k: int
) -> DataFrame:
    """Return rows ranked at most ``k`` in their group. Each task keeps only its local top k before the shuffle."""
    rank = f"rank() OVER (PARTITION BY {', '.join(by)} ORDER BY {order})"
    return df.selectExpr("*", f"{rank} AS {output_col}").filter(f"{output_col} <= {k}")


def top_k_with_ties(
    df: DataFrame, output_col: str, value_col: str, k: int
) -> DataFrame:
    """Return rows holding the ``k`` largest distinct values of a column, nulls first, with their dense rank."""
    top_values = (
        df.select(value_col).distinct().orderBy(desc_nulls_first(value_col)).limit(k)
    )
    ranks = top_values.selectExpr(
        value_col,
        f"row_number() OVER (ORDER BY {value_col} DESC NULLS FIRST) AS {output_col}",
    )
    return join_groups(df, broadcast(ranks), [value_col])


def exact_quantiles(
    df: DataFrame, value_col: str, key: str, probabilities: Sequence[float]
) -> list[float]:
    """Return linearly interpolated quantiles, or [] if there are no non-null values. ``key`` avoids skew from ties."""
    values = df.filter(f"{value_col} IS NOT NULL").selectExpr(value_col, key)
    numbered = add_row_number(values, "_number", [value_col, key])
    count = numbered.count()
    if count == 0:
        return []
    positions = [1 + probability * (count - 1) for probability in probabilities]
    row_numbers = sorted(
        {
            round_func(position)
            for position in positions
            for round_func in (math.floor, math.ceil)
        }
    )
    value_by_row = dict(
        numbered.filter(col("_number").isin(row_numbers))
        .selectExpr("_number", value_col)
        .collect()
    )
    return [
        value_by_row[math.floor(p)]
        + (value_by_row[math.ceil(p)] - value_by_row[math.floor(p)]) * (p % 1)
        for p in positions
    ]


def _with_partition_offsets(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace ``_rows`` (per partition and group) with ``_before``, the group's total over preceding partitions."""
    if by:
        running_count = f"sum(_rows) OVER (PARTITION BY {', '.join(by)} ORDER BY _task)"
        return counts.selectExpr(
            "* EXCEPT (_rows)", f"{running_count} - _rows AS _before"
        )
    # Without grouping keys there is one row per partition, which is safe to collect and broadcast.
    partition_counts = counts.toArrow().sort_by("_task")
    offsets = pc.subtract(
        pc.cumulative_sum(partition_counts["_rows"]), partition_counts["_rows"]
    )
    return broadcast(
        counts.sparkSession.createDataFrame(
            partition_counts.append_column("_before", offsets)
        ).drop("_rows")
    )
