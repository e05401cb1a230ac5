"""Jobs that process contour lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.sql import is_in
from geoloom.functions.text import nan_to_null
from geoloom.operators import sampling
from geoloom.operators.layers import (
    deduplicate_shapes,
    explode_members,
    explode_vertices,
    point_layer,
    shapes_to_points,
    with_line_ends,
)
from geoloom.operators.nearest import nearest
from geoloom.operators.network import edge_layer, node_lines
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, assign, lookup
from geoloom.plans.gazetteer import IS_TERRAIN, with_feature_names
from geoloom.session import materialize
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

LANDFORM_MAX_DISTANCE_DEGREES = 0.1
SAMPLE_SIZE = 1000

# Gazetteer feature classes: terrain, water, undersea and vegetation.
NATURAL_CLASSES = ("T", "H", "U", "V")

_CONTOURS_FILTER = "layer = 'contour'"


def _load_contours(spark: SparkSession, source: str) -> DataFrame:
    return Tables(spark, source).valid("world_layers", _CONTOURS_FILTER, "fid", "elev")


def _load_distinct_contours(spark: SparkSession, source: str) -> DataFrame:
    """Load contours deduplicated by elevation and geometry, keeping the lowest fid."""
    return deduplicate_shapes(_load_contours(spark, source), ["elev"])


def with_nearest_contour(points: DataFrame, tables: Tables) -> DataFrame:
    """Add the nearest contour's ``contour_fid``, ``elev`` and ``distance``, searching once per distinct position."""
    contours = tables.valid(
        "world_layers", _CONTOURS_FILTER, "fid AS contour_fid", "elev"
    )
    nearest_contours = nearest(
        point_layer(points.selectExpr("x", "y").distinct()), contours
    )
    return join_back(points, nearest_contours, ["x", "y"])


def with_contour_shape(df: DataFrame, tables: Tables) -> DataFrame:
    """Look up each row's contour by ``contour_fid`` and add its ``geom`` and ``bbox``."""
    return lookup(
        df,
        tables.valid("world_layers", _CONTOURS_FILTER),
        {"contour_fid": "fid"},
        "geom",
        "bbox",
    )


def contour_vertices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate contours and explode their vertices into 3D points. Writes ``contour_points``."""
    vertices = explode_vertices(_load_distinct_contours(spark, source))
    points = vertices.selectExpr(
        "fid",
        "member_no",
        "vertex_no",
        "x",
        "y",
        f"coalesce({nan_to_null('elev')}, 0) AS z",
    )
    points_3d = assign(point_layer(points), geom="geo_with_z(geom, z)")
    return (
        Store(spark, output)
        .write_layer("contour_points", points_3d)
        .selectExpr(*points.columns)
    )


def contour_midpoints(spark: SparkSession, source: str) -> DataFrame:
    """Place a label point at the midpoint of every line of every distinct contour."""
    lines = explode_members(_load_distinct_contours(spark, source))
    return shapes_to_points(lines, "geo_point_along(geom, 0.5)").selectExpr(
        "fid", "member_no", "elev", "x", "y"
    )


def contour_centres(spark: SparkSession, source: str) -> DataFrame:
    """Place an elevation label at each distinct contour's centroid, simplifying first so detail does not bias it."""
    contours = _load_distinct_contours(spark, source)
    return shapes_to_points(
        contours, "geo_centroid(geo_simplify(geom, 0.1D))"
    ).selectExpr("fid", "elev", "x", "y")


def contour_pieces(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Node the contours at each elevation into distinct, non-crossing straight segments, ready for a plotter.

    Writes the line layer ``contour_pieces`` and returns the segment count and total length per elevation.
    """
    segments = edge_layer(node_lines(_load_contours(spark, source), ["elev"]))
    stored = Store(spark, output).write_layer("contour_pieces", segments)
    return aggregate(
        stored,
        ["elev"],
        "count(*) AS n_pieces",
        "sum(hypot(x2 - x1, y2 - y1)) AS total_length",
    )


def feature_type_contours(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Select a contour for each natural feature type's label: the one nearest to that type's lowest-ID feature.

    Writes the line layer ``feature_type_contours``.
    """
    tables = Tables(spark, source)
    features = with_feature_names(
        tables.located("gazetteer", is_in("featureclass", NATURAL_CLASSES)), tables
    )
    feature_types = aggregate(
        features,
        ["featureclass", "fcode_en_name"],
        "min(struct(geonameid, x, y)) AS earliest",
    )
    anchors = materialize(
        feature_types.selectExpr("featureclass", "fcode_en_name", "earliest.*")
    )
    labels = with_contour_shape(with_nearest_contour(anchors, tables), tables)
    stored = Store(spark, output).write_layer("feature_type_contours", labels)
    return stored.selectExpr(
        "featureclass", "fcode_en_name", "geonameid", "contour_fid", "distance"
    )


def contours_to_polygons(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert each closed contour line to a polygon, for stacked elevation layers. Writes ``contour_polygons``."""
    lines = with_line_ends(explode_members(_load_contours(spark, source)))
    rings = lines.filter("first_vertex = last_vertex AND geo_n_vertices(geom) >= 4")
    polygons = rings.selectExpr(
        "fid", "member_no", "elev", "geo_polygon(geo_vertices(geom)) AS geom", "bbox"
    )
    with_validity = polygons.selectExpr("*", "geo_is_valid(geom) AS is_valid")
    return (
        Store(spark, output)
        .write_layer("contour_polygons", with_validity)
        .selectExpr(
            "fid",
            "member_no",
            "elev",
            "is_valid",
            "IF(is_valid, geo_area(geom), NULL) AS area",
            "geo_wkt(geom) AS wkt",
        )
    )


def contour_nearest_landform(spark: SparkSession, source: str) -> DataFrame:
    """Match each land contour to the nearest terrain feature within 0.1 degrees, dropping unmatched contours."""
    tables = Tables(spark, source)
    contours = tables.valid(
        "world_layers", f"{_CONTOURS_FILTER} AND {nan_to_null('elev')} >= 0", "fid"
    )
    landforms = point_layer(
        tables.located("gazetteer", IS_TERRAIN, "geonameid", "featurecode")
    ).drop("x", "y")
    matched = lookup(
        nearest(contours, landforms, max_distance=LANDFORM_MAX_DISTANCE_DEGREES),
        tables.lookup("feature_codes.txt"),
        {"concat('T.', featurecode)": "featurecode"},
        "name AS fcode_en_name",
        first_by="line_id",
    )
    return matched.selectExpr("fid", "geonameid", "distance", "fcode_en_name")


def sample_about(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Randomly sample approximately 1,000 contour vertices without a shuffle. Writes ``contour_point_sample``."""
    contours = _load_contours(spark, source)
    (vertex_count,) = contours.selectExpr(
        "coalesce(sum(geo_n_vertices(geom)), 0)"
    ).first()
    keys = ["fid", "member_no", "vertex_no"]
    sample = sampling.sample_approx(
        explode_vertices(contours), keys, SAMPLE_SIZE, vertex_count, seed
    )
    stored = Store(spark, output).write_layer(
        "contour_point_sample", point_layer(sample)
    )
    return stored.selectExpr(*keys, "x", "y", "elev")
