"""Jobs that reproject and generalise administrative boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions import planar
from geoloom.functions.geometry import POLYGONS, buffer
from geoloom.functions.projections import MERCATOR_SRID
from geoloom.functions.sql import double
from geoloom.functions.vertices import snap_to_grid
from geoloom.operators.borders import simplify_together
from geoloom.operators.dissolve import dissolve_pieces
from geoloom.operators.layers import clip_to_box, group_centroids, reproject, with_shape
from geoloom.operators.tables import aggregate, join_groups
from geoloom.session import materialize
from geoloom.sources.exports import write_delimited
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

LABELLED_AREAS_FILTER = "layer IN ('subunit', 'state', 'county')"
MERCATOR_LATITUDE_LIMIT = 85.06
SIMPLIFY_DEGREES = 0.1
CLOSING_METRES = 10_000


def reproject_layer_clipped(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reproject all areas to Mercator, first clipping off the polar regions that cannot be projected.

    Writes the layer ``admin_areas_mercator``.
    """
    clip_bbox = planar.bbox_literal(
        -180, -MERCATOR_LATITUDE_LIMIT, 180, MERCATOR_LATITUDE_LIMIT
    )
    projected = reproject(
        clip_to_box(Tables(spark, source).valid("admin_areas"), clip_bbox, POLYGONS)
    )
    stored = Store(spark, output).write_layer(
        "admin_areas_mercator", projected, MERCATOR_SRID
    )
    return stored.selectExpr(
        "fid",
        "was_clipped",
        "geo_area(geom) AS area",
        *planar.BOUNDS,
        "geo_wkt(geom) AS wkt",
    )


def subregion_centres(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the land centroid of each world subregion, for use as a map projection centre.

    The rounded centroids are exported as the TSV ``subregion_centres``.
    """
    subunits = Tables(spark, source).valid(
        "admin_areas", "layer = 'subunit'", "subregion"
    )
    centroids = group_centroids(
        dissolve_pieces(subunits, ["subregion"]), ["subregion"], POLYGONS
    )
    subregions = join_groups(
        aggregate(subunits, ["subregion"], "count(*) AS n_subunits"),
        centroids,
        ["subregion"],
    )
    centres = materialize(
        subregions.selectExpr("*", "int(rint(x)) AS lon_0", "int(rint(y)) AS lat_0")
    )
    write_delimited(
        Store(spark, output),
        "subregion_centres",
        centres.selectExpr("subregion", "lon_0", "lat_0"),
        "\t",
    )
    return centres


def snap_areas(spark: SparkSession, source: str) -> DataFrame:
    """Snap country and state boundaries to a one-degree grid for a blocky map, and repair any invalid results."""
    areas = Tables(spark, source).valid(
        "admin_areas", "layer IN ('subunit', 'state')", "fid"
    )
    snapped = with_shape(areas, f"geo_repair({snap_to_grid('geom', 1)})")
    return snapped.selectExpr(
        "fid", "geo_area(geom) AS area", "IF(bbox IS NULL, NULL, geo_wkt(geom)) AS wkt"
    )


def simplify_areas(spark: SparkSession, source: str) -> DataFrame:
    """Simplify boundaries for small-scale maps. Every geometry stays valid and keeps all its parts and holes."""
    areas = Tables(spark, source).valid(
        "admin_areas", LABELLED_AREAS_FILTER, "fid", "geo_n_vertices(geom) AS n_before"
    )
    return with_shape(
        areas, f"geo_simplify(geom, {double(SIMPLIFY_DEGREES)})"
    ).selectExpr(
        "fid",
        "size(flatten(geo_coordinates(geom))) AS n_rings",
        "n_before",
        "geo_n_vertices(geom) AS n_after",
        "geo_wkt(geom) AS wkt",
    )


def simplify_shared_borders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Simplify countries, states and counties together, preserving shared borders within and across layers.

    :func:`simplify_areas` simplifies each geometry independently, which creates slivers. Writes ``areas_simplified``.
    """
    areas = Tables(spark, source).valid("admin_areas", LABELLED_AREAS_FILTER)
    with_vertex_counts = materialize(
        areas.selectExpr("*", "geo_n_vertices(geom) AS n_before")
    )
    simplified = simplify_together(
        with_vertex_counts, "fid", POLYGONS, SIMPLIFY_DEGREES
    )
    return (
        Store(spark, output)
        .write_layer("areas_simplified", simplified)
        .selectExpr(
            "fid",
            "layer",
            "n_before",
            "geo_n_vertices(geom) AS n_after",
            "geo_area(geom) AS area",
            "geo_wkt(geom) AS wkt",
        )
    )


def close_outlines(spark: SparkSession, source: str) -> DataFrame:
    """Buffer each area out and back in by 10 Mercator km (morphological closing) to fill bays and merge islands."""
    max_lat = double(MERCATOR_LATITUDE_LIMIT)
    areas = Tables(spark, source).valid("admin_areas", LABELLED_AREAS_FILTER, "fid")
    projected = reproject(
        areas.filter(f"bbox.ymin >= -{max_lat} AND bbox.ymax <= {max_lat}")
    )
    closing_expr = buffer(
        buffer("geom", double(CLOSING_METRES)), double(-CLOSING_METRES)
    )
    closed = with_shape(
        projected.selectExpr("*", "geo_area(geom) AS area_before"), closing_expr
    )
    return closed.selectExpr(
        "fid", "area_before", "geo_area(geom) AS area_after", "geo_wkt(geom) AS wkt"
    )


def mitred_buffers(spark: SparkSession, source: str) -> DataFrame:
    """Buffer the convex hull of every town by one degree, using mitre joins."""
    hulls = with_shape(
        Tables(spark, source).valid("admin_areas", "layer = 'town'", "fid"),
        "geo_convex_hull(geom)",
    )
    buffered = with_shape(
        hulls.selectExpr("*", "geo_area(geom) AS hull_area"),
        buffer("geom", "1", join="mitre"),
    )
    return buffered.selectExpr(
        "fid", "hull_area", "geo_area(geom) AS buffer_area", "geo_wkt(geom) AS wkt"
    )
