"""Planar network operations on lines: noding, edge extraction, connected components and polygonization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geoloom.functions import planar
from geoloom.functions.geometry import (
    LINES,
    POLYGONS,
    POSITION_TYPE,
    SEGMENT_TYPE,
    GEOMETRY_TYPE,
    line_between,
)
from geoloom.functions.sql import double, evaluate_once
from geoloom.operators.components import connected_components
from geoloom.operators.dissolve import collect_shapes
from geoloom.operators.layers import keeps_srid, with_line_ends
from geoloom.operators.spatial_join import points_in_polygons
from geoloom.operators.tables import aggregate, union_all
from geoloom.operators.tiling import ROWS_PER_TILE, Tiling, tree_reduce_by_tiles
from geoloom.session import materialize, materialize_and_count, drop_materialized

# Relative tolerances of about 256 and 16 ULPs of a double: at Earth scale, roughly 1 and 1/16 of a micrometre.
SNAP = 2.0**-44
NOISE = 2.0**-48

_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
_BOTH_SIDES_OPEN = 3


@keeps_srid
def node_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Node and deduplicate each group's lines, returning a layer of lines that intersect only at their endpoints.

    Segments are split per tile wherever they cross, touch or overlap. Points that differ only by rounding error (less
    than the relative tolerance SNAP) snap to one node, and a vertex that close to a segment splits it. If snapping
    bends a segment by more than NOISE, which may create new crossings, the result is noded again at half the tolerance.
    Raises ValueError if segments are still bent once the tolerance reaches NOISE.
    """
    segments = lines.selectExpr(*by, "inline(geo_segments(geom))")
    tolerance = SNAP
    result_schema = f"geom: {GEOMETRY_TYPE}, segment: {SEGMENT_TYPE}, along: double, stop: {POSITION_TYPE}, bent: boolean"
    while True:
        margin = f"{double(8 * tolerance)} * greatest(1, {', '.join(f'abs({name})' for name in _ENDPOINT_COLUMNS)})"
        with_bbox = _deduplicate_undirected_segments(segments, by).selectExpr(
            "*", f"{planar.segment_bbox(*_ENDPOINT_COLUMNS)} AS bbox"
        )
        items, row_count = materialize_and_count(
            with_bbox.selectExpr(
                *by,
                f"{_segment(*_ENDPOINT_COLUMNS)} AS item",
                f"{planar.expand_bbox('bbox', margin)} AS bbox",
            )
        )
        tiling = Tiling.for_items(items, row_count)
        splits = tiling.solve(
            tiling.visits(items),
            by,
            "cut_segments",
            result_schema,
            double(tolerance),
            double(NOISE),
        )
        splits, bent_count = materialize_and_count(splits, "bent")
        drop_materialized(items)
        noded = splits.filter("geom IS NOT NULL").selectExpr(*by, "geom")
        if tiling.depth:
            noded = union_all(
                noded,
                _build_cross_tile_segments(
                    splits.filter("stop IS NOT NULL"), by, tiling
                ),
            )
        if not bent_count:
            return noded.selectExpr("*", "geo_bounds(geom) AS bbox")
        if tolerance <= NOISE:
            raise ValueError(
                f"Noding does not settle: {bent_count} segments are still bent; snap the lines to a grid first"
            )
        segments = noded.selectExpr(*by, "inline(geo_segments(geom))")
        tolerance = tolerance / 2


def _build_cross_tile_segments(
    split_points: DataFrame, by: Sequence[str], tiling: Tiling
) -> DataFrame:
    """Build two-point lines between a segment's consecutive split points that lie in different tiles."""
    tiled_points = split_points.withColumn("tile", tiling.tile_at("stop.x", "stop.y"))
    next_point = f"lead(struct(stop, tile)) OVER (PARTITION BY {', '.join([*by, 'segment'])} ORDER BY along, stop)"
    cross_tile_pairs = tiled_points.selectExpr("*", f"{next_point} AS next").filter(
        "next.tile <> tile"
    )
    endpoints = cross_tile_pairs.selectExpr(
        *by, "stop.x AS x1", "stop.y AS y1", "next.stop.x AS x2", "next.stop.y AS y2"
    )
    return _deduplicate_undirected_segments(endpoints, by).selectExpr(
        *by, f"{line_between(*_ENDPOINT_COLUMNS)} AS geom"
    )


@keeps_srid
def edge_layer(lines: DataFrame) -> DataFrame:
    """Explode lines into a layer of two-point segments with endpoint columns ``x1, y1, x2, y2``."""
    edges = lines.selectExpr("* EXCEPT (geom, bbox)", "inline(geo_segments(geom))")
    return edges.selectExpr(
        "*",
        f"{line_between(*_ENDPOINT_COLUMNS)} AS geom",
        f"{planar.segment_bbox(*_ENDPOINT_COLUMNS)} AS bbox",
    )


def merge_noded_lines(noded: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's noded lines into one MultiLineString, with its ``total_length`` and centroid ``x, y``.

    Length and centroid are aggregated from the individual lines, so selecting only those avoids collecting geometries.
    """
    weighted = noded.selectExpr(
        "*",
        "geo_length(geom) AS _length",
        evaluate_once("geo_centroid(geom)", "_centre"),
    )
    centroid_exprs = (
        f"try_divide(sum(_length * _centre.{axis}), sum(_length)) AS {axis}"
        for axis in "xy"
    )
    return collect_shapes(
        weighted, by, LINES, "sum(_length) AS total_length", *centroid_exprs
    )


def count_networks(noded: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each group's connected components as ``n_networks``. The noded lines should be materialized first."""
    src, dst = (
        f"struct({', '.join([*by, f'{endpoint}_vertex AS _at'])})"
        for endpoint in ("first", "last")
    )
    tiling = Tiling.fit(
        noded.selectExpr("bbox.xmin AS x", "bbox.ymin AS y"),
        noded.count(),
        ROWS_PER_TILE,
    )
    tiled_lines = with_line_ends(noded).withColumn(
        "block", tiling.tile_at("bbox.xmin", "bbox.ymin")
    )
    labels = connected_components(
        tiled_lines.selectExpr(f"{src} AS src", f"{dst} AS dst", "block"), block="block"
    )
    return aggregate(
        labels.filter("node = component").selectExpr("node.*"),
        by,
        "count(*) AS n_networks",
    )


@keeps_srid
def polygonize(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a polygon layer of the bounded faces formed by each group's lines.

    Dangles are dropped, and a network nested inside a face forms a hole in it. Each tile builds the faces it fully
    contains and passes on only the edges that lead out of it. Networks that do not leave the tile are emitted as
    islands, and a spatial join then finds the face enclosing each one.
    """
    edges = edge_layer(node_lines(lines, by))
    items = edges.selectExpr(
        *by, f"struct(x1, y1, x2, y2, {_BOTH_SIDES_OPEN} AS sides) AS item", "bbox"
    )
    reduced = tree_reduce_by_tiles(
        items, by, "close_faces", f"struct<geom: {GEOMETRY_TYPE}, is_island: boolean>"
    )
    polygons = reduced.selectExpr(
        *by, "on_seam", "result.*", "geo_bounds(result.geom) AS bbox"
    )
    polygons = materialize(
        polygons.selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    # Faces built within a single leaf tile already have all their holes.
    leaf_faces, cross_tile_faces = (
        polygons.filter(f"NOT is_island AND on_seam = {flag}") for flag in (False, True)
    )
    with_holes = cross_tile_faces.join(
        _assign_holes_to_faces(polygons.filter("is_island"), cross_tile_faces, by),
        "_id",
        "left",
    )
    return union_all(
        leaf_faces.selectExpr(*by, "geom", "bbox"),
        with_holes.selectExpr(
            *by, "coalesce(geo_difference(geom, _holes), geom) AS geom", "bbox"
        ),
    )


def _assign_holes_to_faces(
    islands: DataFrame, faces: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Assign each island to its smallest enclosing face and collect the islands as ``_holes`` per face ``_id``."""
    interior_points = islands.selectExpr(
        *by,
        "geom AS _island",
        "bbox.xmin AS _shore",
        "inline(array(geo_interior_point(geom)))",
    )
    enclosing_faces = points_in_polygons(
        interior_points, faces.selectExpr("*", "bbox.xmin AS _west"), by
    ).filter("_west < _shore")
    assignments = aggregate(
        enclosing_faces, [*by, "_island"], "max_by(_id, _west) AS _id"
    )
    return aggregate(
        assignments,
        ["_id"],
        f"geo_collect(sort_array(collect_list(_island)), {POLYGONS}) AS _holes",
    )


def _segment(*coordinates: str) -> str:
    return f"struct({', '.join(f'{value} AS {name}' for name, value in zip(_ENDPOINT_COLUMNS, coordinates))})"


def _deduplicate_undirected_segments(
    segments: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Orient each segment from its smaller endpoint to its larger one, then deduplicate."""
    normalized_expr = (
        f"least({_segment(*_ENDPOINT_COLUMNS)}, {_segment('x2', 'y2', 'x1', 'y1')})"
    )
    return segments.selectExpr(*by, f"inline(array({normalized_expr}))").distinct()
