"""Salted joins that spread hot keys across tasks.

The number of salt buckets per key is estimated from a sample. Each row is assigned to a bucket by its hash, and the
other side's rows for that key are replicated to every bucket. Hashing keeps task retries deterministic. Exact
duplicates hash to the same bucket, so pre-aggregate them into counts or rely on Spark's adaptive skew join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from geoloom.functions.sql import double
from geoloom.operators.tables import aggregate, join_groups, row_hash
from geoloom.session import (
    estimate_scan_bytes,
    get_shuffle_partitions,
    will_auto_broadcast,
)

ROWS_PER_SHARE = 10_000
SAMPLE_FRACTION = 0.01
SAMPLE_FROM_BYTES = 4_000_000
MAX_HOT_KEYS = 10_000


def join_back(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe many-to-one join, salting hot keys. Key types must match on both sides.

    If ``rows`` is expensive to compute twice, pass a cheaper DataFrame with similar keys as ``sample_from``.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        None
        if will_auto_broadcast(table)
        else _detect_hot_keys(rows if sample_from is None else sample_from, key_hash)
    )
    if hot_keys is None:
        return join_groups(rows, table, keys, how)
    salted = join_groups(
        _assign_hash_salt(rows, key_hash, hot_keys, "_salt"),
        _replicate_per_salt(table, key_hash, hot_keys, "_salt"),
        [*keys, "_salt"],
        how,
    )
    return salted.drop("_salt")


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform an inner shuffle join on one non-null bigint column, salting hot keys on either or both sides."""
    join_keys = [key]
    left_hot_keys = _detect_hot_keys(left, key)
    right_hot_keys = _detect_hot_keys(right, key)
    if left_hot_keys is not None:
        left = _assign_hash_salt(left, key, left_hot_keys, "_left_salt")
        right = _replicate_per_salt(right, key, left_hot_keys, "_left_salt")
        join_keys.append("_left_salt")
    if right_hot_keys is not None:
        right = _assign_hash_salt(right, key, right_hot_keys, "_right_salt")
        left = _replicate_per_salt(left, key, right_hot_keys, "_right_salt")
        join_keys.append("_right_salt")
    return left.join(right.hint("merge"), join_keys).drop(*join_keys[1:])


def _detect_hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the hottest keys and their bucket counts (``_shares``), capped at the shuffle partition count.

    MAX_HOT_KEYS limits the size of the broadcast.
    """
    if estimate_scan_bytes(rows) < SAMPLE_FROM_BYTES:
        return None
    sample = rows.selectExpr(f"{key} AS _hot_key").sample(SAMPLE_FRACTION, seed=0)
    estimated_buckets = f"ceil(count(*) / {double(ROWS_PER_SHARE * SAMPLE_FRACTION)})"
    bucket_count_expr = (
        f"int(least({estimated_buckets}, {get_shuffle_partitions(rows)})) AS _shares"
    )
    hot_keys = aggregate(sample, ["_hot_key"], bucket_count_expr).filter("_shares > 1")
    top_keys = hot_keys.orderBy(desc("_shares")).limit(MAX_HOT_KEYS).toArrow()
    return (
        broadcast(rows.sparkSession.createDataFrame(top_keys))
        if len(top_keys)
        else None
    )


def _assign_hash_salt(
    rows: DataFrame, key: str, hot_keys: DataFrame, salt_column: str
) -> DataFrame:
    return _with_salt(
        rows,
        key,
        hot_keys,
        f"int(pmod({row_hash(rows)}, coalesce(_shares, 1))) AS {salt_column}",
    )


def _replicate_per_salt(
    rows: DataFrame, key: str, hot_keys: DataFrame, salt_column: str
) -> DataFrame:
    return _with_salt(
        rows,
        key,
        hot_keys,
        f"explode(sequence(0, coalesce(_shares, 1) - 1)) AS {salt_column}",
    )


def _with_salt(
    rows: DataFrame, key: str, hot_keys: DataFrame, salt_expr: str
) -> DataFrame:
    return rows.join(hot_keys, expr(f"{key} = _hot_key"), "left").selectExpr(
        "* EXCEPT (_hot_key, _shares)", salt_expr
    )
