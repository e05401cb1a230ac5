"""Exact, non-iterative nearest-neighbour search at any distance.

Targets are partitioned into load-balanced tiles. A sample of targets from a probe's own tile bounds its search
radius, and the probe is replicated to every tile within that radius. Probes are searched in batches of bounded size,
which spreads a skewed tile across tasks. Each probe's best matches are then compared across batches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, inline

from geoloom.functions import planar
from geoloom.functions.sql import double, let
from geoloom.jvm import Kernel
from geoloom.operators.layers import (
    attributes,
    point_layer,
    require_same_srid,
    get_srid,
)
from geoloom.operators.tables import aggregate, join_groups, columns_except
from geoloom.operators.tiling import Tiling, shape_weight_expr
from geoloom.session import run_concurrently, materialize_and_count, get_parallelism

TARGETS_PER_TILE = 8_000
PROBES_PER_BATCH = 16_000
MIN_PROBES_PER_BATCH = 1_000
SEGMENTS_PER_PIECE = 12
ANCHORS_PER_TILE = 12

_BATCHES_KERNEL = Kernel("Batches")
_SHAPE_WEIGHT_EXPR = shape_weight_expr("geom")


def nearest(
    probes: DataFrame,
    targets: DataFrame,
    *,
    by: Sequence[str] = (),
    max_distance: float = math.inf,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Join each probe to the nearest target in its group, returning the attributes of both and their ``distance``.

    Both layers may have any geometry type, and intersecting geometries have distance 0. A probe's attributes must
    uniquely identify it. Ties within ``tolerance`` go to the target whose attributes sort first in column order.
    Probes with no target within ``max_distance`` are dropped.
    """
    require_same_srid(get_srid(probes), get_srid(targets))
    probe_keys = columns_except(probes, "geom", "bbox")
    tiebreak_columns = ", ".join(columns_except(targets, "geom", "bbox", *by))
    distinct_targets = aggregate(
        targets, [*by, "geom"], f"min(struct({tiebreak_columns})) AS _target"
    )
    split_expr = f"inline(geo_stretches(geom, {SEGMENTS_PER_PIECE}))"
    probe_pieces = probes.selectExpr(
        *by, f"struct({', '.join(probe_keys)}) AS _probe", split_expr
    )
    target_pieces = distinct_targets.selectExpr(*by, "_target", split_expr)
    (probe_pieces, probe_count), (target_pieces, target_count) = run_concurrently(
        probes.sparkSession,
        lambda: materialize_and_count(probe_pieces, _SHAPE_WEIGHT_EXPR),
        lambda: materialize_and_count(target_pieces, _SHAPE_WEIGHT_EXPR),
    )
    tiling = Tiling.fit(
        target_pieces, target_count, TARGETS_PER_TILE, _SHAPE_WEIGHT_EXPR
    )
    probes_with_radius = _with_search_radius(
        probe_pieces, target_pieces, tiling, by, max_distance, tolerance
    )
    tiled_probes = probes_with_radius.select(
        "*", explode(tiling.tiles_near("bbox", "_reach")).alias("_tile")
    )
    tiled_targets = target_pieces.select(
        "*", explode(tiling.tiles_near("bbox")).alias("_tile")
    )

    probe_type = dict(probe_pieces.dtypes)["_probe"]
    target_type = dict(target_pieces.dtypes)["_target"]
    return_type = (
        f"array<struct<_probe: {probe_type}, _target: {target_type}, distance: double>>"
    )
    search_expr = _BATCHES_KERNEL.call(
        "nearest",
        return_type,
        "_probes",
        "_targets",
        double(max_distance),
        double(tolerance),
    )
    tile_keys = [*by, "_tile"] if tiling.depth else by
    matches = _build_probe_batches(
        tiled_probes, tiled_targets, tile_keys, probe_count
    ).select(inline(search_expr))
    best_match_expr = let(
        f"array_min(filter(_matches, _match -> _match.distance <= _least + {double(tolerance)}))",
        _least="array_min(_matches.distance)",
    )
    return (
        aggregate(
            matches, ["_probe"], "collect_list(struct(_target, distance)) AS _matches"
        )
        .selectExpr("_probe", f"inline(array({best_match_expr}))")
        .selectExpr("_probe.*", "_target.*", "distance")
    )


def with_nearest(
    layer: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    *,
    by: Sequence[str] = (),
    max_distance: float = math.inf,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Left join the result of :func:`nearest` to the layer on ``keys``, which must uniquely identify a row."""
    probes = layer.selectExpr(*keys, *by, "geom", "bbox")
    matches = nearest(
        probes, targets, by=by, max_distance=max_distance, tolerance=tolerance
    )
    return join_groups(layer, matches.drop(*by), keys, "left")


def with_nearest_vertex(
    points: DataFrame,
    shapes: DataFrame,
    key: str,
    *,
    by: Sequence[str] = (),
    max_distance: float = math.inf,
) -> DataFrame:
    """Add ``vertex_x``, ``vertex_y`` and ``distance`` for the nearest vertex. Ties go to the smallest (x, y)."""
    vertices = point_layer(shapes.selectExpr(*by, "inline(geo_vertices(geom))"))
    targets = vertices.selectExpr(*by, "x AS vertex_x", "y AS vertex_y", "geom", "bbox")
    return attributes(
        with_nearest(
            point_layer(points), targets, [key], by=by, max_distance=max_distance
        )
    )


def _with_search_radius(
    probes: DataFrame,
    targets: DataFrame,
    tiling: Tiling,
    by: Sequence[str],
    max_distance: float,
    tolerance: float,
) -> DataFrame:
    """Add ``_reach``, a search radius guaranteed to contain the probe's nearest target and any ties."""
    if tiling.depth == 0:
        return probes.selectExpr("*", "0 AS _reach")
    anchor_samples = ", ".join(
        f"named_struct('x', min_by(x, xxhash64(x, y, {seed})), 'y', min_by(y, xxhash64(x, y, {seed})))"
        for seed in range(ANCHORS_PER_TILE)
    )
    home_tile = tiling.tile_at("x", "y").alias("_home")
    anchors = aggregate(
        targets.select("*", home_tile),
        [*by, "_home"],
        f"array({anchor_samples}) AS _anchors",
    )
    with_anchors = join_groups(
        probes.select("*", home_tile), anchors, [*by, "_home"], "left"
    )
    anchors_expr = "_anchors"
    if by:
        with_anchors = join_groups(
            with_anchors,
            aggregate(targets, by, f"array({anchor_samples}) AS _group_anchors"),
            by,
        )
        anchors_expr = "coalesce(_anchors, _group_anchors)"
    upper_bound = f"array_min(transform({anchors_expr}, _anchor -> {planar.distance('x', 'y', '_anchor.x', '_anchor.y')}))"
    radius_expr = f"least({upper_bound} + {double(tolerance)}, {double(max_distance)}) * 1.000001D"
    return with_anchors.selectExpr("*", f"{radius_expr} AS _reach")


def _build_probe_batches(
    tiled_probes: DataFrame,
    tiled_targets: DataFrame,
    tile_keys: Sequence[str],
    probe_count: int,
) -> DataFrame:
    """Salt each tile's probes into bounded ``_probes`` batches, each paired with all of the tile's ``_targets``.

    ``tile_keys`` lists the columns that identify a tile. It may be empty if all targets fit into one tile.
    """
    parallelism = get_parallelism(tiled_probes)
    batch_size = min(
        PROBES_PER_BATCH, max(MIN_PROBES_PER_BATCH, probe_count // parallelism)
    )
    if tile_keys:
        batch_counts = aggregate(
            tiled_probes,
            tile_keys,
            f"int(ceil(sum({_SHAPE_WEIGHT_EXPR}) / {batch_size})) AS _shares",
        )
        tiled_probes, tiled_targets = (
            join_groups(df, batch_counts, tile_keys)
            for df in (tiled_probes, tiled_targets)
        )
    else:
        batch_counts = f"{max(1, math.ceil(probe_count / batch_size))} AS _shares"
        tiled_probes, tiled_targets = (
            df.selectExpr("*", batch_counts) for df in (tiled_probes, tiled_targets)
        )
    probes = tiled_probes.selectExpr(
        *tile_keys,
        "int(pmod(xxhash64(_probe, geom), _shares)) AS _share",
        "struct(_probe, geom) AS _probe",
    )
    targets = tiled_targets.selectExpr(
        *tile_keys,
        "explode(sequence(0, _shares - 1)) AS _share",
        "struct(_target, geom) AS _target",
    )
    combined = probes.unionByName(targets, allowMissingColumns=True)
    if probe_count > MIN_PROBES_PER_BATCH:
        combined = combined.repartition(
            max(2 * parallelism, probe_count // (16 * PROBES_PER_BATCH)),
            *tile_keys,
            "_share",
        )
    return aggregate(
        combined,
        [*tile_keys, "_share"],
        "collect_list(_probe) AS _probes",
        "sort_array(collect_list(_target)) AS _targets",
    )
