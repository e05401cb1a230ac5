"""Database-style updates, deletes and key joins for DataFrames.

Conditions, sort orders and new values are SQL expression strings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.sql import identifier, quote


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return all column names except those given, preserving order."""
    return [column for column in df.columns if column not in excluded]


def assign(df: DataFrame, **values: str) -> DataFrame:
    """Replace or add columns. Replaced columns keep their position, and all expressions use the original row."""
    existing_columns = df.columns
    existing_exprs = [
        f"{values[name]} AS {name}" if name in values else identifier(name)
        for name in existing_columns
    ]
    new_exprs = [
        f"{value} AS {name}"
        for name, value in values.items()
        if name not in existing_columns
    ]
    return df.selectExpr(
        *(["*"] if len(new_exprs) == len(values) else existing_exprs), *new_exprs
    )


def aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Return one row per group, with aggregate expressions such as ``count(*) AS n``."""
    return df.groupBy(*by).agg(*map(F.expr, agg_exprs))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key. Spark shuffles only each task's first row per key, so hot keys are cheap."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS _position")
        .filter("_position = 1")
        .drop("_position")
    )


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on keys that have the same names on both sides.

    A null-safe join shuffles each side separately, even when one is an aggregate on the same keys. Adaptive query
    execution needs those shuffles to split a hot key across tasks.
    """
    condition = " AND ".join(f"{key} <=> _other_{key}" for key in keys)
    renamed = right.toDF(
        *(f"_other_{name}" if name in keys else name for name in right.columns)
    )
    return left.join(renamed, F.expr(condition), how).drop(
        *(f"_other_{key}" for key in keys)
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    *select_exprs: str,
    first_by: str | None = None,
    join: Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame] = join_groups,
) -> DataFrame:
    """Add ``select_exprs`` from each row's match in a lookup table, or nulls if unmatched. Null keys never match.

    ``on`` maps expressions on ``df`` to expressions on ``table``. If several rows match, the first in ``first_by``
    order is used; omit it if the table's keys are unique. Rows with a null key are salted across all tasks. If other
    keys may also be skewed, pass :func:`geoloom.operators.skew.join_back` as ``join``.
    """
    join_keys = [f"_key{i}" for i in range(len(on))]
    lookup_df = table.filter(
        " AND ".join(f"({key}) IS NOT NULL" for key in on.values())
    )
    if first_by is not None:
        lookup_df = first_per_key(lookup_df, list(on.values()), first_by)
    # Spark would optimize a literal zero into a filter and drop it from the shuffle keys.
    zero_salt_expr = f"xxhash64({', '.join(on.values())}) * 0 AS _spread"
    lookup_df = lookup_df.selectExpr(
        *(f"{expr} AS {key}" for key, expr in zip(join_keys, on.values())),
        zero_salt_expr,
        *select_exprs,
    )
    salt_expr = f"IF({' OR '.join(f'({key}) IS NULL' for key in on)}, {row_hash(df)}, 0) AS _spread"
    keyed_df = df.selectExpr(
        "*", *(f"{expr} AS {key}" for key, expr in zip(join_keys, on)), salt_expr
    )
    return join(keyed_df, lookup_df, [*join_keys, "_spread"], "left").drop(
        *join_keys, "_spread"
    )


def row_hash(df: DataFrame) -> str:
    """Build a SQL expression that hashes all non-map columns. Unlike a random number, it is stable across retries."""
    return f"xxhash64({', '.join(identifier(name) for name, dtype in df.dtypes if 'map<' not in dtype)})"


def lookup_any(
    df: DataFrame,
    table: DataFrame,
    key_pairs: Mapping[str, str],
    name: str,
    first_by: str,
) -> DataFrame:
    """Add the first table row that matches on any key pair, as the struct column ``name``.

    Each key pair uses a separate equi-join, because an OR condition would run as a nested loop join.
    """
    record_expr = f"struct({first_by}, {', '.join(columns_except(table, first_by))})"
    match_columns = [f"_match{i}" for i in range(len(key_pairs))]
    for match_column, (row_key, table_key) in zip(match_columns, key_pairs.items()):
        df = lookup(
            df,
            table,
            {row_key: table_key},
            f"{record_expr} AS {match_column}",
            first_by=first_by,
        )
    return df.selectExpr(
        "*", f"array_min(array({', '.join(match_columns)})) AS {name}"
    ).drop(*match_columns)


def update(df: DataFrame, where: str, **values: str) -> DataFrame:
    """Update columns in rows that match a condition. Other rows keep their values and get null in new columns."""
    existing_columns = df.columns
    assignments = {
        name: f"IF({where}, {value}, {name if name in existing_columns else 'NULL'})"
        for name, value in values.items()
    }
    return assign(df, **assignments)


def update_from(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    values: Mapping[str, str],
    *,
    where: str = "true",
    first_by: str | None = None,
) -> DataFrame:
    """Update columns from each row's :func:`lookup` match, including null values. Unmatched rows are unchanged."""
    fields = ", ".join(f"'{name}', {value}" for name, value in values.items())
    joined = lookup(
        df, table, on, f"named_struct({fields}) AS _match", first_by=first_by
    )
    assignments = {name: f"_match.{name}" for name in values}
    return update(joined, f"_match IS NOT NULL AND ({where})", **assignments).drop(
        "_match"
    )


def delete(df: DataFrame, where: str) -> DataFrame:
    """Drop rows that match a condition. Rows where it evaluates to null are kept."""
    return df.filter(f"({where}) IS NOT TRUE")


def find_key_violations(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Return null or duplicate key values within each group, with ``problem`` and ``n_rows``."""
    counts = aggregate(
        df,
        [*by, key],
        f"IF({key} IS NULL, 'null', 'repeated') AS problem",
        "count(*) AS n_rows",
    )
    return counts.filter(f"{key} IS NULL OR n_rows > 1")


def require_unique_key(df: DataFrame, key: str, by: Sequence[str] = ()) -> None:
    """Raise ValueError unless ``key`` is non-null and unique within each group."""
    violations = find_key_violations(df, key, by).take(3)
    if violations:
        raise ValueError(
            f"{key} is not a key, for example: {[row.asDict() for row in violations]}"
        )


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    var_name: str,
    value_name: str,
    value_type: str,
) -> DataFrame:
    """Unpivot to one row per input row and value column, keeping nulls. A column may be both an ID and a value."""
    stack_args = ", ".join(
        f"{quote(column)}, cast({identifier(column)} AS {value_type})"
        for column in value_columns
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(value_columns)}, {stack_args}) AS ({var_name}, {value_name})",
    )


def explode_range(
    df: DataFrame, name: str, start: str, stop: str, step: int | Decimal = 1
) -> DataFrame:
    """Explode each row over ``start`` to ``stop``, inclusive. Steps may be decimals; an empty range produces no rows."""
    last_index_expr = f"int(floor((({stop}) - ({start})) / {step}))"
    values_expr = f"transform(sequence(0, {last_index_expr}), _step -> ({start}) + _step * {step})"
    return df.selectExpr(
        "*", f"explode(IF({last_index_expr} >= 0, {values_expr}, NULL)) AS {name}"
    )
