"""Spatial joins. Candidate pairs come from :mod:`geoloom.operators.cell_join` and are refined with an exact predicate.

Results include the columns of both sides, so attribute names must differ. Rows without a shape never match.
Inputs known to be in different coordinate systems raise ValueError.

Each input is read more than once, first to collect statistics. That is cheaper than copying a large table, but an
expensive or non-deterministic input should go through :func:`geoloom.session.materialize` first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geoloom.functions import planar
from geoloom.functions.sql import double
from geoloom.operators.cell_join import MeasuredBoxes, size_class_expr
from geoloom.operators.layers import (
    deduplicate_shapes,
    explode_points,
    get_srid,
    with_shape,
    with_srid,
)
from geoloom.operators.tables import aggregate, assign, join_groups, columns_except
from geoloom.session import run_concurrently, materialize

ROUNDING_MARGIN = 1 + 1e-9
LARGE_SHAPE_BYTES = 16_000
# Byte budget for copying the largest right shape once per left row. Above it, large shapes are split into excerpts.
MAX_CARRIED_BYTES = 1_000_000_000
EXCERPT_COVERAGE_FRACTION = 0.99


def box_join(left: DataFrame, right: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join rows in the same group whose bounding boxes intersect.

    The right side's shape and box become ``other_geom`` and ``other_bbox``.
    """
    left_boxes, right_boxes = run_concurrently(
        left.sparkSession, lambda: MeasuredBoxes(left), lambda: MeasuredBoxes(right)
    )
    return left_boxes.pairs_with(right_boxes, by)


def box_self_join(
    layer: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each unordered pair of rows whose bounding boxes intersect, including self-pairs.

    ``keys`` identify a row. The second row's columns are prefixed with ``other_``.
    """
    return MeasuredBoxes(layer).pairs_within(keys, by)


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the boxes in its group that contain it, boundaries included."""
    return MeasuredBoxes(boxes).holding(points, by)


class PolygonIndex:
    """Reusable index for point-in-polygon joins.

    Complex polygons are split into small windows, so each point is tested against few vertices, if any.
    """

    def __init__(self, polygons: DataFrame):
        windows = polygons.selectExpr(
            "* EXCEPT (geom, bbox)", "inline(geo_windows(geom))"
        )
        self._windows = MeasuredBoxes(
            with_srid(materialize(windows), get_srid(polygons))
        )

    def locate(self, points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Join points to the indexed polygons; see :func:`points_in_polygons`."""
        candidates = self._windows.holding(points, by)
        return candidates.filter(
            "other_geom IS NULL OR geo_window_covers(other_geom, x, y)"
        ).drop("other_geom")


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the attributes of every polygon in its group that contains it, boundaries included."""
    return PolygonIndex(polygons).locate(points, by)


def count_in_polygons(points: DataFrame, polygons: DataFrame, name: str) -> DataFrame:
    """Return the attributes and point count of each polygon that intersects a point. Each location is tested once."""
    locations = aggregate(points, ["x", "y"], "count(*) AS _points")
    matches = points_in_polygons(locations, polygons)
    return aggregate(
        matches, columns_except(polygons, "geom", "bbox"), f"sum(_points) AS {name}"
    )


def count_features_in_polygons(
    features: DataFrame, polygons: DataFrame, key: str, name: str
) -> DataFrame:
    """Count point features like :func:`count_in_polygons`, counting each multi-point once per polygon."""
    members = explode_points(
        features.selectExpr(
            f"IF(geo_n_members(geom) > 1, {key}, NULL) AS _multi", "geom", "bbox"
        )
    )
    matches = points_in_polygons(
        aggregate(members, ["x", "y", "_multi"], "count(*) AS _points"), polygons
    )
    polygon_columns = columns_except(polygons, "geom", "bbox")
    feature_counts = aggregate(
        matches,
        [*polygon_columns, "_multi"],
        "IF(_multi IS NULL, sum(_points), 1) AS _features",
    )
    return aggregate(feature_counts, polygon_columns, f"sum(_features) AS {name}")


def join_points_within_distance(
    points: DataFrame, other_points: DataFrame, distance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join points at most ``distance`` apart, adding ``other_x``, ``other_y`` and ``distance``."""
    search_bbox = planar.expand_bbox(
        planar.box("x", "y", "x", "y"), double(distance * ROUNDING_MARGIN)
    )
    boxes = other_points.filter("x IS NOT NULL AND y IS NOT NULL").selectExpr(
        "* EXCEPT (x, y)", "x AS other_x", "y AS other_y", f"{search_bbox} AS bbox"
    )
    distance_expr = planar.distance("x", "y", "other_x", "other_y")
    candidates = join_points_to_boxes(points, boxes, by).selectExpr(
        "*", f"{distance_expr} AS distance"
    )
    return candidates.filter(f"distance <= {double(distance)}")


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str] = (),
    distance: float = 0,
    where: str = "true",
) -> DataFrame:
    """Join each left row to the attributes of every right shape that intersects it or is at most ``distance`` away.

    ``where`` filters pairs by their attributes and is evaluated before the spatial predicate. Put complex
    polygons on the right; see :func:`excerpt_join`.
    """
    return excerpt_join(left, right, by, distance, where).drop("other_geom")


def excerpt_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str] = (),
    distance: float = 0,
    where: str = "true",
) -> DataFrame:
    """Perform a :func:`spatial_join` that also returns the right shape, possibly clipped, as ``other_geom``.

    A small shape is paired with only the nearby excerpt of a complex polygon, so ``other_geom`` is guaranteed to
    match the right shape only within ``distance`` of the left one.
    """
    predicate, probes = "geo_intersects(geom, other_geom)", left
    if distance > 0:
        predicate = f"geo_distance(geom, other_geom) <= {double(distance)}"
        search_bbox = planar.expand_bbox("bbox", double(distance * ROUNDING_MARGIN))
        probes = assign(
            left.filter("bbox IS NOT NULL"), bbox=search_bbox, _own_bbox="bbox"
        )
    left_boxes, right_boxes = run_concurrently(
        left.sparkSession, lambda: MeasuredBoxes(probes), lambda: MeasuredBoxes(right)
    )
    if right_boxes.largest_row_bytes > max(
        LARGE_SHAPE_BYTES, MAX_CARRIED_BYTES / max(left_boxes.count, 1)
    ):
        pairs = _join_with_excerpts(left_boxes, right, by)
    else:
        pairs = left_boxes.pairs_with(right_boxes, by)
    pairs = pairs.filter(f"({where}) AND {predicate}").drop("other_bbox")
    return assign(pairs, bbox="_own_bbox").drop("_own_bbox") if distance > 0 else pairs


def overlay(
    left: DataFrame, right: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return the intersection of each pair of shapes, keeping only parts of the given ``dimension`` if set.

    Put complex polygons on the right; see :func:`excerpt_join`.
    """
    intersection_expr = "geo_intersection(geom, other_geom)"
    if dimension is not None:
        intersection_expr = f"geo_multi({intersection_expr}, {dimension})"
    return (
        with_shape(excerpt_join(left, right), intersection_expr)
        .drop("other_geom")
        .filter("bbox IS NOT NULL")
    )


def _join_with_excerpts(
    left: MeasuredBoxes, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join small left shapes to excerpts of the right shapes, and larger ones to the full shapes.

    A small shape uses the excerpt whose box contains the lower left corner of its overlap with the full shape's box.
    """
    margin = double(left.side_of(EXCERPT_COVERAGE_FRACTION))
    excerpts_expr = f"geo_excerpts(geom, {margin} * {double(ROUNDING_MARGIN)})"
    variants_expr = f"transform({excerpts_expr}, _excerpt -> struct(true, _excerpt.geom AS geom, _excerpt.bbox AS bbox))"
    if left.side_of(1) > left.side_of(EXCERPT_COVERAGE_FRACTION):
        variants_expr = f"array_append({variants_expr}, struct(false, geom, bbox))"
    excerpts = right.selectExpr(
        "* EXCEPT (geom, bbox)",
        "bbox AS _whole",
        f"inline({variants_expr}) AS (_small, geom, bbox)",
    )
    right_boxes = MeasuredBoxes(with_srid(materialize(excerpts), get_srid(right)))
    left_boxes = left.with_column(
        f"pow(2, {size_class_expr('bbox')}) <= {margin} AS _small"
    )
    pairs = left_boxes.pairs_with(right_boxes, [*by, "_small"])
    contains_corner = " AND ".join(
        f"greatest(bbox.{axis}min, _whole.{axis}min) >= other_bbox.{axis}min"
        for axis in "xy"
    )
    return pairs.filter(contains_corner).drop("_small", "_whole")


def transfer_attributes(layer: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Add the attributes of the first intersecting source shape, ordered by those attributes, or nulls if none match."""
    attribute_columns = ", ".join(columns_except(source, "geom", "bbox"))
    pairs = spatial_join(layer.select(key, "geom", "bbox"), deduplicate_shapes(source))
    first_matches = aggregate(
        pairs, [key], f"min(struct({attribute_columns})) AS _source"
    )
    return join_groups(layer, first_matches.select(key, "_source.*"), [key], "left")


def spatial_anti_join(layer: DataFrame, other_layer: DataFrame, key: str) -> DataFrame:
    """Return the rows that do not intersect any shape in ``other_layer``."""
    matched_keys = spatial_join(
        layer.select(key, "geom", "bbox"), other_layer.select("geom", "bbox").distinct()
    ).select(key)
    return join_groups(layer, matched_keys.distinct(), [key], "left_anti")
