"""Subdivide polygons to a vertex limit. Complex polygons are bisected in passes of increasing parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoloom.functions.geometry import POLYGONS
from geoloom.functions.planar import box
from geoloom.operators.layers import keeps_srid
from geoloom.operators.ranking import add_row_number
from geoloom.operators.tables import union_all
from geoloom.session import (
    materialize,
    materialize_and_count,
    drop_materialized,
    get_shuffle_partitions,
)

VERTICES_PER_TRIANGULATION = 63
BISECTIONS_PER_PASS = 4


@keeps_srid
def subdivide(polygons: DataFrame, key: str, max_corners: int) -> DataFrame:
    """Split valid polygons into single-part polygons of at most ``max_corners`` vertices, excluding closing vertices.

    The pieces cover each shape without overlapping and inherit its attributes. ``piece_no`` numbers them per ``key``
    from west to east, starting at 1. Polygons within the limit are not split; null and empty shapes produce no rows.
    """
    if max_corners < 3:
        raise ValueError("A piece needs at least three corners")
    pass_results = _bisect_to_vertex_limit(
        _explode_shapes(polygons, "geo_members(geom)"),
        max(max_corners, VERTICES_PER_TRIANGULATION),
    )
    bisected = union_all(*pass_results).filter("NOT _is_detailed").drop("_is_detailed")
    pieces = materialize(
        _explode_shapes(bisected, f"geo_subdivide(geom, {max_corners})")
    )
    numbered = add_row_number(pieces, "piece_no", ["bbox", "geom"], [key])
    drop_materialized(pieces, *pass_results)
    return numbered


def _bisect_to_vertex_limit(polygons: DataFrame, max_corners: int) -> list[DataFrame]:
    """Return each pass's materialized result. Rows still flagged ``_is_detailed`` are repartitioned and split again."""
    vertex_count_expr = "geo_n_vertices(geom) - geo_n_members(geo_outline(geom))"
    exceeds_limit = f"(octet_length(geom) > {16 * max_corners} AND {vertex_count_expr} > {max_corners})"
    pass_results = []
    while True:
        for _ in range(BISECTIONS_PER_PASS):
            polygons = _explode_shapes(
                polygons, f"IF({exceeds_limit}, {_bisect_expr()}, array(geom))"
            )
        materialized, remaining_count = materialize_and_count(
            polygons.selectExpr("*", f"{exceeds_limit} AS _is_detailed"), "_is_detailed"
        )
        pass_results.append(materialized)
        if not remaining_count:
            return pass_results
        num_partitions = min(remaining_count, get_shuffle_partitions(materialized))
        polygons = (
            materialized.filter("_is_detailed")
            .drop("_is_detailed")
            .repartition(num_partitions)
        )


def _bisect_expr() -> str:
    """Build a SQL expression that splits a shape into polygons at the midpoint of its bounding box's longer side."""
    west, south, east, north = (
        f"bbox.{side}" for side in ("xmin", "ymin", "xmax", "ymax")
    )
    mid_x = f"({west} + {east}) / 2"
    mid_y = f"({south} + {north}) / 2"
    boxes = f"""IF({east} - {west} >= {north} - {south},
        array({box(west, south, mid_x, north)}, {box(mid_x, south, east, north)}),
        array({box(west, south, east, mid_y)}, {box(west, mid_y, east, north)}))"""
    clipped = f"geo_multi(geo_intersection(geom, geo_rectangle(_half)), {POLYGONS})"
    return f"flatten(transform({boxes}, _half -> geo_members({clipped})))"


def _explode_shapes(layer: DataFrame, shapes_expr: str) -> DataFrame:
    parts = layer.selectExpr("* EXCEPT (geom, bbox)", f"explode({shapes_expr}) AS geom")
    return parts.selectExpr("*", "geo_bounds(geom) AS bbox")
