"""Jobs that build, clean and summarise the street map layers. Coordinates are in Mercator metres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions import planar
from geoloom.functions.geometry import POLYGONS
from geoloom.functions.projections import MERCATOR, MERCATOR_SRID
from geoloom.functions.sql import evaluate_once
from geoloom.functions.tags import format_tags, tag
from geoloom.functions.text import round_to_decimal
from geoloom.operators.clustering import dbscan
from geoloom.operators.elements import assemble_features
from geoloom.operators.layers import (
    group_centroids,
    transform_points,
    point_layer,
    shapes_to_points,
    repair_shapes,
    with_line_ends,
)
from geoloom.operators.ranking import add_row_number
from geoloom.operators.sampling import uniform
from geoloom.operators.shape_clustering import cluster_shapes
from geoloom.operators.spatial_join import (
    box_self_join,
    count_features_in_polygons,
    overlay,
)
from geoloom.operators.tables import assign, require_unique_key, union_all
from geoloom.session import run_concurrently, materialize
from geoloom.sources.store import Store
from geoloom.sources.tables import LAYER_DIMENSION_EXPR, Tables

HOTSPOT_RADIUS_METRES = 100
HOTSPOT_MIN_POINTS = 5
BUILT_UP_RADIUS_METRES = 50
BUILT_UP_MIN_FEATURES = 4
CITY_BOUNDARY_FILTER = """contains(other_tags, '"border_type"=>"city"')"""

_CENTROID_EXPR = "geo_centroid(geom)"
_AMENITY_FILTER = "contains(other_tags, 'amenity')"
_MEASURE_EXPR = "CASE layer WHEN 'polygons' THEN geo_area(geom) ELSE geo_length(geom) END AS measure"


def map_layers_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assemble nodes, ways and relations into point, line, multiline and polygon layers.

    Writes ``street_layers``, partitioned by layer, and ``street_elements_rejected`` with the rejection reasons.
    Tags other than the name are stored both in the ``other_tags`` map and as serialized text.
    """
    store = Store(spark, output)
    assembled = materialize(
        assemble_features(Tables(spark, source).read("map_elements"))
    )
    other_tags_expr = "map_filter(tags, (key, value) -> key <> 'name')"
    features = assembled.filter("problem IS NULL").selectExpr(
        "element_id",
        "layer",
        "tags['name'] AS name",
        f"{other_tags_expr} AS other_tags",
        f"{format_tags(other_tags_expr)} AS other_tags_text",
        "geom",
        "geo_bounds(geom) AS bbox",
    )
    stored, _ = run_concurrently(
        spark,
        lambda: store.write_layer("street_layers", features, MERCATOR_SRID, ["layer"]),
        lambda: store.write(
            "street_elements_rejected",
            assembled.filter("problem IS NOT NULL").drop("geom"),
        ),
    )
    other_keys_expr = "sort_array(map_keys(other_tags)) AS other_keys"
    return stored.selectExpr(
        "element_id",
        "layer",
        "name",
        other_keys_expr,
        _MEASURE_EXPR,
        "geo_wkt(geom) AS wkt",
    )


def merge_regional_layers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Combine the regional extracts into one table per layer and assign new consecutive ids.

    Geometries are left unchanged, even if invalid. Writes ``merged_layers``, spatially clustered.
    """
    features = (
        Tables(spark, source)
        .inspected("map_features")
        .withColumnRenamed("fid", "source_fid")
    )
    numbered = add_row_number(
        features, "new_fid", ["extract_name", "source_fid"], ["layer"]
    )
    require_unique_key(numbered, "new_fid", ["layer"])
    stored = Store(spark, output).write_layer(
        "merged_layers", numbered, MERCATOR_SRID, ["layer"], "new_fid"
    )
    return stored.selectExpr(
        "source_fid", "layer", "extract_name", "osm_id", "name", "new_fid"
    )


def repair_polygons(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate all polygons, repair self-intersecting ones and reject those that cannot be repaired.

    Writes ``street_polygons_repaired`` and ``street_polygons_rejected``, which includes the rejection reason.
    """
    store = Store(spark, output)
    inspected = Tables(spark, source).inspected("map_features", "layer = 'polygons'")
    valid_polygons = repair_shapes(
        inspected.selectExpr("*", "status <> 'valid' AS was_repaired")
    )
    unrepairable = inspected.filter(
        "status NOT IN ('valid', 'self_crossing')"
    ).withColumnRenamed("status", "reason")
    multipolygons = assign(valid_polygons, geom=f"geo_multi(geom, {POLYGONS})")
    repaired, rejected = run_concurrently(
        spark,
        lambda: store.write_layer(
            "street_polygons_repaired", multipolygons, MERCATOR_SRID
        ),
        lambda: store.write("street_polygons_rejected", unrepairable),
    )
    return repaired.selectExpr(
        "fid",
        "IF(was_repaired, 'repaired', 'valid') AS status",
        "size(filter(geo_members(geom), polygon -> geo_area(polygon) > 0)) AS n_polygons",
        "geo_area(geom) AS area",
        "geo_wkt(geom) AS wkt",
    ).unionByName(
        rejected.selectExpr("fid", "'rejected' AS status"), allowMissingColumns=True
    )


def extract_by_boundary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boundary: str = CITY_BOUNDARY_FILTER,
) -> DataFrame:
    """Clip points, lines and polygons to the polygons matching the ``boundary`` predicate (city limits by default).

    Writes ``boundary_extracts``, partitioned by layer.
    """
    features = materialize(Tables(spark, source).valid("map_features"))
    boundary_features = features.filter(f"layer = 'polygons' AND ({boundary})")
    boundaries = boundary_features.selectExpr("fid AS boundary_fid", "geom", "bbox")
    clipped = overlay(features, boundaries)
    stored = Store(spark, output).write_layer(
        "boundary_extracts", clipped, MERCATOR_SRID, ["layer"]
    )
    return stored.selectExpr(
        "boundary_fid",
        "fid",
        "layer",
        "osm_id",
        "name",
        _MEASURE_EXPR,
        "geo_wkt(geom) AS wkt",
    )


def polygon_self_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Return all pairs of polygons that touch or overlap, with their intersection. Each pair appears in both orders."""
    polygons = Tables(spark, source).valid("map_features", "layer = 'polygons'", "fid")
    pairs = box_self_join(polygons, ["fid"]).filter(
        "fid <> other_fid AND geo_intersects(geom, other_geom)"
    )
    intersections = pairs.selectExpr(
        "fid",
        "other_fid",
        evaluate_once("geo_intersection(geom, other_geom)", "shared"),
    )
    overlaps = intersections.selectExpr(
        "fid", "other_fid", "geo_area(shared) AS overlap_area", "geo_wkt(shared) AS wkt"
    )
    return overlaps.selectExpr(
        "stack(2, fid, other_fid, other_fid, fid) AS (fid_a, fid_b)",
        "overlap_area",
        "wkt",
    )


def layer_extents(spark: SparkSession, source: str) -> DataFrame:
    """Return the bounding box of each extract and layer, and its centre in degrees, for setting a map viewport."""
    features = Tables(spark, source).valid("map_features")
    agg_exprs = ("count(*) AS n_features", f"{planar.extent('bbox')} AS bbox")
    centroids = group_centroids(
        features, ["extract_name", "layer"], LAYER_DIMENSION_EXPR, *agg_exprs
    )
    return transform_points(centroids, MERCATOR.inverse).selectExpr(
        "extract_name",
        "layer",
        "n_features",
        *planar.BOUNDS,
        "x AS centre_lon",
        "y AS centre_lat",
    )


def amenity_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the amenities in each town and neighbourhood. Areas with no amenities get a null count.

    The counts are merged into the stored table ``street_polygons``.
    """
    tables = Tables(spark, source)
    admin_filter = "layer = 'polygons' AND admin_level IS NOT NULL"
    areas = tables.valid("map_features", admin_filter, "fid")
    totals = count_features_in_polygons(
        tables.street_points(_AMENITY_FILTER), areas, "fid", "amenity_count"
    )
    polygons = tables.read("map_features").filter("layer = 'polygons'")
    counts = polygons.filter(admin_filter).selectExpr("fid").join(totals, "fid", "left")
    stored = Store(spark, output).merge("street_polygons", polygons, counts, "fid")
    return stored.filter(admin_filter).selectExpr(
        "fid", "name", "admin_level", "amenity_count"
    )


def night_light_markers(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Build the point layer ``night_lights`` from amenities and line endpoints, with random sizes and colours.

    A multipoint amenity gets a single marker at its centroid.
    """
    tables = Tables(spark, source)
    amenities = shapes_to_points(
        tables.street_points(_AMENITY_FILTER, "fid", "'amenity' AS kind", "highway"),
        _CENTROID_EXPR,
    )
    lines = with_line_ends(tables.valid("map_features", "layer = 'lines'"))
    endpoints = lines.selectExpr(
        "fid",
        "highway",
        "stack(2, 'start', first_vertex, 'end', last_vertex) AS (kind, vertex)",
    )
    markers = union_all(
        amenities, endpoints.selectExpr("fid", "kind", "highway", "vertex.*")
    ).selectExpr(
        "fid AS source_fid",
        "kind",
        "x",
        "y",
        "highway",
        f"{round_to_decimal(uniform(['fid', 'kind'], 2 * seed, 0.1, 1), 2, 3)} AS marker_size",
        f"{round_to_decimal(uniform(['fid', 'kind'], 2 * seed + 1), 2, 3)} AS marker_color",
    )
    stored = Store(spark, output).write_layer(
        "night_lights", point_layer(add_row_number(markers, "fid")), MERCATOR_SRID
    )
    return stored.selectExpr(*markers.columns).withColumnRenamed("source_fid", "fid")


def point_hotspots(spark: SparkSession, source: str) -> DataFrame:
    """Cluster points with DBSCAN (at least five within 100 metres), labelling each as core, border or noise.

    A multipoint feature counts once, at its centroid.
    """
    points = materialize(
        shapes_to_points(
            Tables(spark, source).street_points("true", "fid"), _CENTROID_EXPR
        )
    )
    return dbscan(points, "fid", HOTSPOT_RADIUS_METRES, HOTSPOT_MIN_POINTS).selectExpr(
        "fid", "kind", "cluster_id"
    )


def shape_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Find built-up areas by density-based clustering of full geometries (at least 4 features within 50 metres).

    The 'buildings' theme contains only buildings; 'built_up' also includes streets and amenities.
    """
    themes_expr = f"""CASE WHEN layer = 'polygons' AND building IS NOT NULL THEN array('buildings', 'built_up')
        WHEN layer = 'lines' AND highway IS NOT NULL OR layer = 'points' AND {tag('other_tags', 'amenity')} IS NOT NULL
        THEN array('built_up') END"""
    columns = (f"explode({themes_expr}) AS theme", "fid", "layer")
    features = materialize(
        Tables(spark, source).valid(
            "map_features", f"{themes_expr} IS NOT NULL", *columns
        )
    )
    clustered = cluster_shapes(
        features, "fid", BUILT_UP_RADIUS_METRES, BUILT_UP_MIN_FEATURES, ["theme"]
    )
    return clustered.drop("geom", "bbox")
