"""Join-based vertex editing: geometries are exploded into vertex rows, updated and reassembled in order.

``key`` names a column that uniquely identifies a layer row, so each group collects the vertices of only one geometry.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from geoloom.functions.sql import let, evaluate_once
from geoloom.functions.text import nan_to_null
from geoloom.functions.vertices import apart, dedupe_consecutive_vertices
from geoloom.operators.grids import Grid
from geoloom.operators.layers import (
    explode_points,
    point_layer,
    get_srid,
    with_shape,
    with_srid,
)
from geoloom.operators.nearest import nearest
from geoloom.operators.rasters import sample_raster
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, join_groups
from geoloom.session import materialize


def drape(
    layer: DataFrame, key: str, strips: DataFrame, grid: Grid, fill_value: float = 0
) -> DataFrame:
    """Set each vertex's Z coordinate to the raster value at its position, or to ``fill_value`` if there is none."""
    sampled = sample_raster(_extract_vertices(layer, key), strips, grid)
    vertices_3d = _collect_vertices(
        sampled,
        key,
        f"struct(x, y, coalesce({nan_to_null('value')}, {fill_value}) AS z)",
    )
    joined = join_groups(layer, vertices_3d, [key], "left")
    return with_shape(
        joined, "coalesce(geo_with_vertices(geom, _vertices), geom)"
    ).drop("_vertices")


def snap_to_layer(
    layer: DataFrame, key: str, targets: DataFrame, tolerance: float
) -> DataFrame:
    """Snap each vertex to the nearest target vertex closer than ``tolerance``, breaking ties by smallest coordinates.

    Each distinct position is snapped once, so shared borders stay shared and rings stay closed. Consecutive duplicate
    vertices are then removed. Lines with fewer than two positions and rings with fewer than three are dropped, as are
    the holes of a dropped outer ring. The remaining geometry is not repaired, and is null if nothing is left.

    Adds ``n_moved``, which includes closing vertices, and a ``dropped`` array of ``member_no``, ``ring_no`` (both
    1-based) and ``reason``. Z values are preserved. Geometries must be single-part or multi-part, not collections.
    """
    vertices = _extract_vertices(layer, key)
    positions = point_layer(vertices.select("x", "y").distinct())
    target_vertices = point_layer(explode_points(targets.select("geom", "bbox"))).toDF(
        "_to_x", "_to_y", "geom", "bbox"
    )
    snap_lookup = nearest(
        positions,
        with_srid(target_vertices, get_srid(targets)),
        max_distance=math.nextafter(tolerance, 0),
    )
    snap_lookup = materialize(
        snap_lookup.filter("x <> _to_x OR y <> _to_y").drop("distance")
    )
    vertex_expr = "struct(coalesce(_to_x, x) AS x, coalesce(_to_y, y) AS y, z)"
    snapped = _collect_vertices(
        join_back(vertices, snap_lookup, ["x", "y"]),
        key,
        vertex_expr,
        "int(count(_to_x)) AS _moved",
    )

    paths = "geo_coordinates(coalesce(geo_with_vertices(geom, _vertices), geom))"
    paths = f"transform({paths}, _member -> transform(_member, _path -> {dedupe_consecutive_vertices('_path')}))"
    joined = join_groups(layer, snapped, [key], "left").selectExpr(
        "*", "geo_kind(geom) AS _kind", evaluate_once(paths, "_paths")
    )
    with_drop_reasons = joined.selectExpr(
        "*",
        evaluate_once(
            f"transform(_paths, _member -> {_reasons('_member')})", "_reasons"
        ),
    )
    retained_paths = "zip_with(_paths, _reasons, (_member, _why) -> filter(_member, (_path, _k) -> _why[_k] IS NULL))"
    geom_expr = let(
        "IF(size(flatten(_kept)) > 0, geo_with_coordinates(geom, _kept), NULL)",
        _kept=retained_paths,
    )
    drop_records = "transform(_why, (reason, _k) -> struct(_m + 1 AS member_no, _k + 1 AS ring_no, reason))"
    return with_shape(with_drop_reasons, geom_expr).selectExpr(
        "* EXCEPT (_vertices, _moved, _kind, _paths, _reasons)",
        "coalesce(_moved, 0) AS n_moved",
        f"filter(flatten(transform(_reasons, (_why, _m) -> {drop_records})), _path -> _path.reason IS NOT NULL) AS dropped",
    )


def _reasons(member: str) -> str:
    """Build an expression for each path's drop reason, or null if kept. Assumes no consecutive duplicate vertices."""

    def is_collapsed(path: str) -> str:
        has_third_vertex = f"exists({path}, _v -> {apart('_v', f'get({path}, 0)')} AND {apart('_v', f'get({path}, 1)')})"
        return f"""CASE WHEN endswith(_kind, 'Polygon') THEN {has_third_vertex} IS NOT TRUE
            WHEN endswith(_kind, 'LineString') THEN size({path}) < 2 END"""

    reason = f"""CASE WHEN {is_collapsed('_path')} THEN 'collapsed'
        WHEN {is_collapsed(f'{member}[0]')} THEN 'lost its outer ring' END"""
    return f"transform({member}, _path -> {reason})"


def _extract_vertices(layer: DataFrame, key: str) -> DataFrame:
    """Return ``x``, ``y`` and ``z`` of every stored vertex, with its index in the geometry as ``_place``."""
    exploded = layer.selectExpr(
        key, "posexplode(flatten(flatten(geo_coordinates(geom)))) AS (_place, _vertex)"
    )
    return with_srid(exploded.selectExpr(key, "_place", "_vertex.*"), get_srid(layer))


def _collect_vertices(
    vertices: DataFrame, key: str, vertex_expr: str, *agg_exprs: str
) -> DataFrame:
    sorted_vertices = f"sort_array(collect_list(struct(_place, {vertex_expr} AS _vertex)))._vertex AS _vertices"
    return aggregate(vertices, [key], sorted_vertices, *agg_exprs)
