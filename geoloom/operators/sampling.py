"""Deterministic sampling by a hash of the row key and a seed, so results are stable across task retries and reruns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from geoloom.functions.sql import double
from geoloom.session import materialize_and_count


def uniform(keys: Sequence[str], seed: int, low: float = 0, high: float = 1) -> str:
    """Build an expression that is uniformly distributed over ``[low, high)`` and independent across keys and seeds."""
    unit_uniform = (
        f"shiftrightunsigned(xxhash64({seed}, {', '.join(keys)}), 11) / {double(2**53)}"
    )
    return f"({double(low)} + {double(high - low)} * {unit_uniform})"


def sample_approx(
    df: DataFrame, keys: Sequence[str], sample_size: int, total_rows: int, seed: int = 0
) -> DataFrame:
    """Return a Bernoulli sample of approximately ``sample_size`` rows out of ``total_rows``."""
    return df.filter(f"{uniform(keys, seed)} * {total_rows} < {sample_size}")


def sample_exact(
    df: DataFrame, keys: Sequence[str], sample_size: int, total_rows: int, seed: int = 0
) -> DataFrame:
    """Return exactly ``sample_size`` rows out of ``total_rows``, or all rows if there are fewer.

    A slightly larger Bernoulli sample is taken first, so only about ``sample_size`` rows are sorted.
    """
    if total_rows <= sample_size:
        return df
    oversample_rows = 6 * math.isqrt(sample_size) + 20
    while True:
        sampled, count = materialize_and_count(
            sample_approx(df, keys, sample_size + oversample_rows, total_rows, seed)
        )
        if count >= sample_size or sample_size + oversample_rows >= total_rows:
            ordered = sampled.selectExpr(
                "*", f"{uniform(keys, seed)} AS _draw"
            ).orderBy("_draw", *keys)
            return ordered.limit(sample_size).drop("_draw")
        oversample_rows *= 4
