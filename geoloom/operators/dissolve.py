"""Dissolve, collect and erase operations on groups of geometries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, octet_length, when

from geoloom.functions.geometry import BBOX_TYPE, POLYGONS, GEOMETRY_TYPE, buffer
from geoloom.functions.planar import expand_bbox
from geoloom.jvm import Kernel
from geoloom.operators.components import connected_components
from geoloom.operators.layers import (
    explode_members,
    keeps_srid,
    shapes_to_points,
    with_shape,
)
from geoloom.operators.spatial_join import (
    LARGE_SHAPE_BYTES,
    overlay,
    points_in_polygons,
)
from geoloom.operators.tables import aggregate, assign, join_groups, lookup, union_all
from geoloom.operators.tiling import Tiling, shape_weight_expr
from geoloom.session import materialize, materialize_and_count

HULL_BUCKET_COUNTS = (65_536, 256, 1)

_SEAMS_KERNEL = Kernel("Seams")
_PIECE_SCHEMA = f"geom: {GEOMETRY_TYPE}, _tile_box: {BBOX_TYPE}, _seams: array<struct<axis: int, cut: double, low: double, high: double>>"


@keeps_srid
def dissolve_pieces(polygons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the union of each group as non-overlapping polygons, split at the seams between tiles.

    This is the only overlay in a dissolve, and it processes one tile at a time. Its output is sufficient for areas
    and centroids. A vertex within rounding error of an edge is treated as lying on it, so the tiling does not affect
    which polygons are connected.
    """
    members = explode_members(polygons.selectExpr(*by, "geom", "bbox")).selectExpr(
        *by, "geom AS item", "bbox"
    )
    items, total_weight = materialize_and_count(
        members.distinct(), shape_weight_expr("item")
    )
    tiling = Tiling.for_items(items, total_weight, shape_weight_expr("item"))
    trimmed = when(
        octet_length("item") > LARGE_SHAPE_BYTES,
        tiling.kernel.call("trim", GEOMETRY_TYPE, "_tile", "item"),
    )
    tiled_items = tiling.visits(items).withColumn(
        "item", trimmed.otherwise(col("item"))
    )
    return tiling.solve(tiled_items, by, "merge_polygons", _PIECE_SCHEMA).selectExpr(
        "*", "geo_bounds(geom) AS bbox"
    )


@keeps_srid
def dissolve_parts(polygons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the union of each group as a layer with one row per connected polygon.

    Pieces from :func:`dissolve_pieces` that share a seam interval are linked, and the boundaries of each connected
    component are stitched together. A task therefore holds at most one tile or one output polygon.
    """
    pieces = dissolve_pieces(polygons, by).selectExpr(
        "*", "monotonically_increasing_id() AS _piece"
    )
    pieces, seam_piece_count = materialize_and_count(pieces, "size(_seams) > 0")
    interior_pieces = pieces.filter("size(_seams) = 0").selectExpr(*by, "geom", "bbox")
    if not seam_piece_count:
        return interior_pieces
    seam_pieces = pieces.filter("size(_seams) > 0")
    labelled = lookup(
        seam_pieces,
        connected_components(_build_seam_edges(seam_pieces, by)),
        {"_piece": "node"},
        "component",
    )
    parts = aggregate(
        labelled.selectExpr("*", "coalesce(component, _piece) AS _part"),
        [*by, "_part"],
        "sort_array(collect_list(struct(geom, _tile_box))) AS _pieces",
    )
    stitched = parts.select(
        *by,
        explode(
            _SEAMS_KERNEL.call("stitch", f"array<{GEOMETRY_TYPE}>", "_pieces")
        ).alias("geom"),
    )
    return union_all(
        interior_pieces, stitched.selectExpr("*", "geo_bounds(geom) AS bbox")
    )


def _build_seam_edges(pieces: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build edges between pieces whose seam intervals overlap.

    Each window partition covers a single seam line and contains no geometries.
    """
    window_spec = f"PARTITION BY {', '.join([*by, '_seam.axis', '_seam.cut'])} ORDER BY _seam.low, _piece"
    max_previous_end = f"max(struct(_seam.high, _piece)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    seams = pieces.selectExpr(*by, "_piece", "explode(_seams) AS _seam").selectExpr(
        "*", f"{max_previous_end} AS _earlier"
    )
    return seams.filter("_earlier.high > _seam.low").selectExpr(
        "_piece AS src", "_earlier._piece AS dst"
    )


def dissolve(polygons: DataFrame, by: Sequence[str] = (), *measures: str) -> DataFrame:
    """Dissolve each group into one valid MultiPolygon. Use :func:`dissolve_parts` if that may not fit in a row."""
    return gather_parts(dissolve_parts(polygons, by), by, *measures)


@keeps_srid
def gather_parts(parts: DataFrame, by: Sequence[str], *measures: str) -> DataFrame:
    """Collect each group's :func:`dissolve_parts` into one valid MultiPolygon and compute ``measures`` over the parts.

    A query that selects only the measures does not collect any geometries.
    """
    multipolygon = _SEAMS_KERNEL.call(
        "gather", GEOMETRY_TYPE, "sort_array(collect_list(geom))"
    ).alias("geom")
    return (
        parts.groupBy(*by)
        .agg(*map(expr, measures), multipolygon)
        .selectExpr("*", "geo_bounds(geom) AS bbox")
    )


@keeps_srid
def collect_shapes(
    layer: DataFrame, by: Sequence[str], dimension: int, *measures: str
) -> DataFrame:
    """Collect each group's geometries into one multi-geometry without dissolving them, and compute ``measures``."""
    collected = aggregate(
        layer,
        by,
        *measures,
        f"geo_collect(sort_array(collect_list(geom)), {dimension}) AS geom",
    )
    return collected.selectExpr("*", "geo_bounds(geom) AS bbox")


def buffer_dissolve(
    layer: DataFrame, distance: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Buffer geometries and dissolve them per group into connected polygons.

    Each polygon has ``n_features``, the number of input rows that intersect it, and ``first_key``, their minimum key.
    """
    parts = materialize(dissolve_parts(with_shape(layer, buffer("geom", distance)), by))
    keyed_parts = parts.selectExpr("*", "unhex(sha2(geom, 256)) AS _part")
    # A single-part geometry lies entirely within one polygon, so testing one vertex is enough to find it.
    vertices = shapes_to_points(
        explode_members(layer.selectExpr(*by, key, "geom", "bbox")),
        "geo_first_vertex(geom)",
    )
    matches = points_in_polygons(vertices, keyed_parts, by)
    part_stats = aggregate(
        matches,
        [*by, "_part"],
        f"count(DISTINCT {key}) AS n_features",
        f"min({key}) AS first_key",
    )
    return join_groups(keyed_parts, part_stats, [*by, "_part"]).drop("_part")


def erase(polygons: DataFrame, masks: DataFrame, key: str) -> DataFrame:
    """Subtract ``masks`` from each polygon and add ``cut_area``, the area removed.

    Pass the masks through :func:`dissolve_parts` first. Each mask that intersects a polygon then contributes its own
    boundary to the result, so the data collected per polygon is no larger than its output.
    """
    margin = "greatest(bbox.xmax - bbox.xmin, bbox.ymax - bbox.ymin) / 100"
    padded_boxes = with_shape(
        polygons.selectExpr(key, "bbox"),
        f"geo_rectangle({expand_bbox('bbox', margin)})",
    )
    clipped_masks = collect_shapes(
        overlay(padded_boxes, masks.selectExpr("geom", "bbox"), POLYGONS),
        [key],
        POLYGONS,
    )
    joined = join_groups(
        polygons, clipped_masks.selectExpr(key, "geom AS _erasers"), [key], "left"
    )
    difference_expr = (
        f"geo_multi(coalesce(geo_difference(geom, _erasers), geom), {POLYGONS})"
    )
    erased = with_shape(
        joined.selectExpr("*", "geo_area(geom) AS _area"), difference_expr
    )
    removed_area = (
        "IF(_area - geo_area(geom) > _area * 1e-13, _area - geo_area(geom), 0)"
    )
    return erased.selectExpr(
        "* EXCEPT (_erasers, _area)", f"{removed_area} AS cut_area"
    )


@keeps_srid
def group_hulls(layer: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's convex hull and ``n_features`` by tree aggregation over progressively fewer hash buckets."""
    hulls = layer.selectExpr(
        *by,
        "geo_convex_hull(geom) AS geom",
        "1L AS n_features",
        f"xxhash64({key}) AS _share",
    )
    for bucket_count in HULL_BUCKET_COUNTS:
        hulls = aggregate(
            assign(hulls, _share=f"pmod(_share, {bucket_count})"),
            [*by, "_share"],
            "geo_hull_of(flatten(collect_list(geo_vertices(geom)))) AS geom",
            "sum(n_features) AS n_features",
        )
    return hulls.selectExpr(*by, "n_features", "geom", "geo_bounds(geom) AS bbox")
