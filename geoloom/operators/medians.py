"""Compute geometric medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geoloom.functions import planar
from geoloom.functions.sql import double
from geoloom.jvm import Kernel
from geoloom.operators.layers import keeps_srid
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, union_all
from geoloom.session import materialize, materialize_and_count

PATCHES_PER_DISTANCE = 32
MIN_SPAN_FRACTION = 2.0**-16
MIN_MEAN_DISTANCE_FRACTION = 2.0**-10

_BATCHES_KERNEL = Kernel("Batches")


@keeps_srid
def geometric_medians(
    points: DataFrame, by: Sequence[str], tolerance: float = 8e-5
) -> DataFrame:
    """Return the ``x, y`` minimizing the sum of distances to each group's points, with ``total_distance`` and ``n_rows``.

    A group is never collected into one task. Its points are aggregated into patches that grow with the distance from
    an initial estimate, and the weighted median of the patch centroids is computed. Aggregation can only reduce the
    sum of distances, so the patches give a lower bound on the optimum. Groups whose actual sum exceeds that bound by
    more than the relative ``tolerance`` are solved again with finer patches around the new estimate.
    """
    weighted_points = materialize(
        aggregate(points, [*by, "x", "y"], "count(*) AS weight")
    )
    estimates = aggregate(
        weighted_points,
        by,
        "named_struct('x', sum(weight * x) / sum(weight), 'y', sum(weight * y) / sum(weight)) AS guess",
        f"greatest(max(x) - min(x), max(y) - min(y)) * {double(MIN_SPAN_FRACTION)} AS finest",
    )
    median_expr = _BATCHES_KERNEL.call(
        "median", "struct<x: double, y: double, bound: double>", "patches"
    ).alias("guess")
    total_distance_expr = f"sum(weight * {planar.distance('x', 'y', 'guess.x', 'guess.y')}) AS total_distance"
    is_converged = f"total_distance <= guess.bound * {double(1 + tolerance)}"
    converged_dfs = []
    resolution = PATCHES_PER_DISTANCE
    unconverged = True
    while unconverged:
        # Floating-point sums can differ between task retries, so materialize the estimates before grouping by them.
        patches = _aggregate_patches(
            join_back(weighted_points, materialize(estimates), by, "inner"),
            by,
            resolution,
        )
        medians = materialize(patches.select(*by, median_expr))
        evaluated = aggregate(
            join_back(weighted_points, medians, by, "inner"),
            [*by, "guess"],
            "sum(weight) AS n_rows",
            total_distance_expr,
        )
        evaluated, unconverged = materialize_and_count(evaluated, f"NOT {is_converged}")
        converged_dfs.append(evaluated.filter(is_converged))
        min_distance_expr = (
            f"total_distance / n_rows * {double(MIN_MEAN_DISTANCE_FRACTION)} AS finest"
        )
        estimates = evaluated.filter(f"NOT {is_converged}").selectExpr(
            *by, "guess", min_distance_expr
        )
        resolution = 2 * resolution
    return union_all(*converged_dfs).selectExpr(
        *by, "n_rows", "total_distance", "guess.x", "guess.y"
    )


def _aggregate_patches(
    weighted_points: DataFrame, by: Sequence[str], resolution: int
) -> DataFrame:
    """Aggregate each group's points into ``patches``, an array of (x, y, weight) structs.

    The number of patches grows only logarithmically with the extent of the points.
    """
    distance_expr = "greatest(abs(x - guess.x), abs(y - guess.y), finest, 1e-300)"
    with_patch_size = weighted_points.selectExpr(
        "*", f"pow(2, floor(log2({distance_expr}))) / {resolution} AS _side"
    )
    binned = with_patch_size.selectExpr(
        "*", "floor((x - guess.x) / _side) AS _i", "floor((y - guess.y) / _side) AS _j"
    )
    centroid_exprs = (
        f"IF(count(*) = 1, min({axis}), sum(weight * {axis}) / sum(weight)) AS {axis}"
        for axis in "xy"
    )
    patches = aggregate(
        binned, [*by, "_side", "_i", "_j"], *centroid_exprs, "sum(weight) AS weight"
    )
    return aggregate(
        patches, by, "sort_array(collect_list(struct(x, y, weight))) AS patches"
    )
