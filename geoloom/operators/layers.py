"""Build layers from raw columns, transform them and explode them into their parts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame

from geoloom.functions import planar
from geoloom.functions.geometry import LINES, POLYGONS
from geoloom.functions.projections import WGS84_SRID, MERCATOR_SRID, ProjectionRegistry
from geoloom.functions.sql import evaluate_once
from geoloom.functions.vertices import map_vertices
from geoloom.operators.tables import aggregate, columns_except


def get_srid(df: DataFrame) -> int | None:
    """Return the SRID from the metadata of the ``geom`` or ``x`` column, or None if it is not set."""
    fields = (field for field in df.schema if field.name in ("geom", "x"))
    return next(
        (field.metadata["srid"] for field in fields if "srid" in field.metadata), None
    )


def with_srid(df: DataFrame, srid: int | None) -> DataFrame:
    """Set the SRID metadata of a layer or points without reprojecting. Does nothing if ``srid`` is None."""
    for name in {"geom", "x"}.intersection(df.columns) if srid else ():
        df = df.withMetadata(name, {"srid": srid})
    return df


def keeps_srid(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator so that its result inherits the SRID of its first argument."""

    @wraps(operator)
    def wrapper(layer: DataFrame, *args, **kwargs) -> DataFrame:
        return with_srid(operator(layer, *args, **kwargs), get_srid(layer))

    return wrapper


def require_same_srid(left_srid: int | None, right_srid: int | None) -> None:
    """Raise ValueError if both SRIDs are known and differ."""
    if None not in (left_srid, right_srid) and left_srid != right_srid:
        raise ValueError(
            f"SRID {left_srid} cannot be mixed with SRID {right_srid}; reproject one side first"
        )


def inspect_shapes(
    df: DataFrame, dimension: int | str, wkb_column: str = "wkb_geometry"
) -> DataFrame:
    """Rename a column of untrusted WKB to ``geom`` and add its validation ``status`` and ``bbox``.

    The status is the first that applies: missing, unreadable, empty, unclosed (a ring is open), wrong_kind (no part
    has the layer's dimension), collection, self_crossing (repairable), invalid, valid.
    """
    validation_expr = f"coalesce(geo_inspect({wkb_column}, {dimension}), named_struct('status', 'missing', 'bbox', NULL))"
    return df.selectExpr(
        f"* EXCEPT ({wkb_column})",
        f"{wkb_column} AS geom",
        f"inline(array({validation_expr}))",
    )


def filter_valid_shapes(inspected: DataFrame) -> DataFrame:
    """Return a layer of the inspected rows that have a valid geometry."""
    return _select_usable_shapes(
        inspected, "status = 'valid'", "IF(status = 'valid', geom, NULL)"
    )


def repair_shapes(inspected: DataFrame) -> DataFrame:
    """Build a layer from inspected rows: keep valid geometries, repair self-intersecting ones and drop the rest."""
    geom_expr = "CASE status WHEN 'valid' THEN geom WHEN 'self_crossing' THEN geo_repair(geom) END"
    return _select_usable_shapes(
        inspected, "status IN ('valid', 'self_crossing')", geom_expr
    )


def _select_usable_shapes(
    inspected: DataFrame, condition: str, geom_expr: str
) -> DataFrame:
    """Filter rows by ``condition``, replace ``geom`` with ``geom_expr`` and drop ``status``.

    ``geom_expr`` must depend on ``status``, or Spark could push a later geometry predicate ahead of the filter.
    """
    usable = inspected.filter(condition).selectExpr(
        "* EXCEPT (geom, status)", f"{geom_expr} AS geom"
    )
    return with_srid(usable, get_srid(inspected))


def with_shape(df: DataFrame, geom_expr: str) -> DataFrame:
    """Set ``geom`` from an expression, which may reference the existing ``geom``, and recompute ``bbox``."""
    with_geom = df.selectExpr("*", evaluate_once(geom_expr, "_shape")).drop(
        "geom", "bbox"
    )
    layer = with_geom.selectExpr(
        "* EXCEPT (_shape)", "_shape AS geom", "geo_bounds(_shape) AS bbox"
    )
    return with_srid(layer, get_srid(df))


def attributes(layer: DataFrame) -> DataFrame:
    """Return a layer's attribute columns, dropping ``geom`` and ``bbox``."""
    return layer.drop("geom", "bbox")


def deduplicate_shapes(layer: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by group and geometry, keeping the row whose attributes sort first in column order."""
    min_attributes = f"min(struct({', '.join(columns_except(layer, 'geom', 'bbox', *by))})) AS _least"
    return aggregate(layer, [*by, "geom", "bbox"], min_attributes).selectExpr(
        *by, "_least.*", "geom", "bbox"
    )


def geocode(df: DataFrame, longitude: str, latitude: str) -> DataFrame:
    """Add ``x`` and ``y``, which are both null unless the row has valid coordinates."""
    has_location = planar.located(longitude, latitude)
    points = df.selectExpr(
        "*",
        f"IF({has_location}, {longitude}, NULL) AS x",
        f"IF({has_location}, {latitude}, NULL) AS y",
    )
    return with_srid(points, WGS84_SRID)


def filter_located_points(df: DataFrame, longitude: str, latitude: str) -> DataFrame:
    """Keep the rows with valid coordinates and add ``x`` and ``y``."""
    points = df.filter(planar.located(longitude, latitude)).selectExpr(
        "*", f"{longitude} AS x", f"{latitude} AS y"
    )
    return with_srid(points, WGS84_SRID)


@keeps_srid
def point_layer(points: DataFrame) -> DataFrame:
    """Convert points to a layer, keeping ``x`` and ``y``."""
    bbox = f"IF(x IS NULL OR y IS NULL, NULL, {planar.box('x', 'y', 'x', 'y')})"
    return points.selectExpr("*", "geo_point(x, y) AS geom", f"{bbox} AS bbox")


def shapes_to_points(layer: DataFrame, position_expr: str) -> DataFrame:
    """Replace each shape by one position, such as ``geo_centroid(geom)``."""
    return with_srid(
        layer.selectExpr("* EXCEPT (geom, bbox)", f"inline(array({position_expr}))"),
        get_srid(layer),
    )


def explode_points(layer: DataFrame) -> DataFrame:
    """Explode a layer of points and multi-points into one ``x, y`` row per member."""
    return with_srid(
        layer.selectExpr("* EXCEPT (geom, bbox)", "inline(geo_vertices(geom))"),
        get_srid(layer),
    )


def transform_points(
    points: DataFrame, transform: Callable[[str, str], str]
) -> DataFrame:
    """Apply ``transform(x, y)``, such as ``MERCATOR.forward``, to each point. The result has no SRID."""
    return points.selectExpr("* EXCEPT (x, y)", f"inline(array({transform('x', 'y')}))")


def reproject(
    layer: DataFrame,
    srid: int = MERCATOR_SRID,
    registry: ProjectionRegistry | None = None,
) -> DataFrame:
    """Reproject a layer to ``srid``, vertex by vertex. Raises ValueError if the source SRID is unknown.

    No datum shift is applied. A geometry with a vertex that cannot be projected, such as a pole in Mercator, becomes
    null, so clip such layers first.
    """
    source_srid = get_srid(layer)
    registry = registry or ProjectionRegistry()
    if source_srid is None:
        raise ValueError("The layer's SRID is unknown; declare it with with_srid")
    if source_srid not in (srid, WGS84_SRID):
        layer = with_shape(layer, map_vertices("geom", registry[source_srid].inverse))
    if srid not in (source_srid, WGS84_SRID):
        layer = with_shape(layer, map_vertices("geom", registry[srid].forward))
    return with_srid(layer, srid)


def explode_members(layer: DataFrame) -> DataFrame:
    """Explode geometries into one row per non-empty member, with its original 1-based index in ``member_no``."""
    members = layer.selectExpr(
        "* EXCEPT (geom, bbox)", "posexplode(geo_members(geom)) AS (_member, geom)"
    )
    with_bbox = members.selectExpr(
        "* EXCEPT (_member)",
        "_member + 1 AS member_no",
        evaluate_once("geo_bounds(geom)", "bbox"),
    )
    return with_srid(with_bbox.filter("bbox IS NOT NULL"), get_srid(layer))


def explode_vertices(layer: DataFrame, axes: str = "xy") -> DataFrame:
    """Return one point per vertex, including ring-closing vertices, with 1-based ``member_no`` and ``vertex_no``.

    With ``axes='xyz'``, each point also has ``z``, which is null if the vertex has no height.
    """
    members = layer.selectExpr(
        "* EXCEPT (geom, bbox)",
        "posexplode(geo_coordinates(geom)) AS (_member, _paths)",
    )
    vertices = members.selectExpr(
        "* EXCEPT (_paths)", "posexplode(flatten(_paths)) AS (_vertex, _at)"
    )
    index_exprs = ("_member + 1 AS member_no", "_vertex + 1 AS vertex_no")
    points = vertices.selectExpr(
        "* EXCEPT (_member, _vertex, _at)",
        *index_exprs,
        *(f"_at.{axis}" for axis in axes),
    )
    return with_srid(points, get_srid(layer))


def with_line_ends(lines: DataFrame) -> DataFrame:
    """Add each line's endpoints as ``first_vertex`` and ``last_vertex``."""
    return lines.selectExpr(
        "*",
        "geo_first_vertex(geom) AS first_vertex",
        "try_element_at(geo_vertices(geom), -1) AS last_vertex",
    )


def filter_by_bbox(layer: DataFrame, box: str) -> DataFrame:
    """Keep rows whose bounding box intersects ``box``. On a stored layer, this predicate skips files and row groups."""
    return layer.filter(planar.bboxes_intersect("bbox", box))


def clip_to_box(layer: DataFrame, box: str, dimension: int) -> DataFrame:
    """Clip geometries to a box and add ``was_clipped``. Rows outside the box are kept with an empty geometry."""
    flagged = layer.selectExpr(
        "*", f"NOT {planar.bbox_covers(box, 'bbox')} AS was_clipped"
    )
    clipped_expr = (
        f"geo_multi(geo_intersection(geom, geo_rectangle({box})), {dimension})"
    )
    return with_shape(flagged, f"IF(was_clipped, {clipped_expr}, geom)")


@keeps_srid
def group_centroids(
    layer: DataFrame, by: Sequence[str], dimension: int | str, *measures: str
) -> DataFrame:
    """Compute each group's centroid as ``x`` and ``y``, along with any aggregates in ``measures``.

    Geometries are not dissolved first. Polygons are weighted by area, lines by length and points equally.
    """
    weight_expr = f"""CASE {dimension} WHEN {POLYGONS} THEN geo_area(geom) WHEN {LINES} THEN geo_length(geom)
        ELSE geo_n_vertices(geom) END"""
    weighted = layer.selectExpr(
        "*", f"{weight_expr} AS _weight", evaluate_once("geo_centroid(geom)", "_centre")
    )
    centroid_exprs = (
        f"try_divide(sum(_weight * _centre.{axis}), sum(_weight)) AS {axis}"
        for axis in "xy"
    )
    return aggregate(weighted, by, *centroid_exprs, *measures)
