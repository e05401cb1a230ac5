"""Jobs that ingest, store, audit and maintain layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions import planar
from geoloom.functions.projections import WGS84_SRID
from geoloom.functions.sql import quote
from geoloom.functions.text import parse_unsigned_int
from geoloom.operators.layers import (
    explode_members,
    filter_by_bbox,
    reproject,
    filter_valid_shapes,
    with_shape,
    with_srid,
)
from geoloom.operators.tables import (
    assign,
    delete,
    find_key_violations,
    columns_except,
    union_all,
    unpivot,
    update_from,
)
from geoloom.session import run_concurrently, materialize
from geoloom.sources.store import Store
from geoloom.sources.tables import LAYER_DIMENSION_EXPR, Tables

UNKNOWN_CODE = "'-99'"

# West, south, east and north, in degrees.
DEFAULT_WINDOW = (-94, 43, -83, 52)

# Each table's candidate key, and the grouping expression that scopes its uniqueness.
CANDIDATE_KEYS = {
    "occurrences": ("gbifid", "'all'"),
    "map_features": ("osm_id", "layer"),
    "admin_areas": ("geoid", "layer"),
}


def vector_layer_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    source_srid: int = WGS84_SRID,
    target_srid: int = WGS84_SRID,
) -> DataFrame:
    """Ingest the physical layers with one geometry type per layer, skipping rows that cannot be loaded.

    Single-part geometries are promoted to multipart, collections keep only members of the layer's type, and all are
    reprojected from ``source_srid`` to ``target_srid``. Writes ``vector_layers``, partitioned by layer, and
    ``vector_layers_skipped`` with each row's status, which is 'no_image' for a geometry that cannot be projected.
    """
    store = Store(spark, output)
    features = with_srid(
        Tables(spark, source).inspected("world_layers"), source_srid
    ).selectExpr("*", "geom AS _given")
    is_loadable = "status IN ('valid', 'self_crossing', 'invalid', 'collection')"
    promoted = with_shape(
        features, f"IF({is_loadable}, geo_multi(geom, {LAYER_DIMENSION_EXPR}), NULL)"
    )
    reprojected = materialize(reproject(promoted, target_srid))
    layers = reprojected.filter("geom IS NOT NULL").drop("status", "_given")
    skipped_exprs = {
        "geom": "_given",
        "bbox": "geo_try_bounds(_given)",
        "status": f"IF({is_loadable}, 'no_image', status)",
    }
    loaded, skipped = run_concurrently(
        spark,
        lambda: store.write_layer("vector_layers", layers, target_srid, ["layer"]),
        lambda: store.write(
            "vector_layers_skipped",
            assign(reprojected.filter("geom IS NULL"), **skipped_exprs).drop("_given"),
        ),
    )
    return loaded.selectExpr(
        "fid",
        "layer",
        "'loaded' AS status",
        "geo_n_members(geom) AS n_members",
        "geo_n_vertices(geom) AS n_vertices",
        "geo_wkt(geom) AS wkt",
    ).unionByName(
        skipped.selectExpr("fid", "layer", "status"), allowMissingColumns=True
    )


def spatial_store_window_read(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window: tuple[float, ...] = DEFAULT_WINDOW,
) -> DataFrame:
    """Write the physical layers to ``world_layers`` with spatial clustering, then query a window without a full scan.

    Returns the valid geometries whose bounding boxes intersect the window, with flags for whether the geometry itself
    intersects the window or is contained in it.
    """
    features = Tables(spark, source).inspected("world_layers")
    stored = Store(spark, output).write_layer(
        "world_layers", features, cluster_key="fid"
    )
    window_bbox = planar.bbox_literal(*window)
    return filter_by_bbox(filter_valid_shapes(stored), window_bbox).selectExpr(
        "fid",
        "layer",
        *planar.BOUNDS,
        f"geo_intersects(geo_rectangle({window_bbox}), geom) AS meets_window",
        f"geo_contains(geo_rectangle({window_bbox}), geom) AS inside_window",
    )


def admin_areas_maintenance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update the stored ``admin_areas``: backfill FIPS codes, parse population as an integer, delete unknown countries.

    The table is initialised from the input. The three changes are committed together and are idempotent.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    table_name = "admin_areas"
    areas = (
        store.read(table_name)
        if store.location(table_name)
        else store.write(table_name, tables.read(table_name))
    )
    areas = update_from(
        areas,
        tables.lookup("country_info.txt"),
        {"iso_a2": "iso"},
        {"fips_10": "fips"},
        where=f"fips_10 = {UNKNOWN_CODE}",
        first_by="line_id",
    )
    areas = assign(areas, popestimate2023=parse_unsigned_int("string(popestimate2023)"))
    areas = delete(areas, f"iso_a2 = {UNKNOWN_CODE}")
    return store.write(table_name, areas).selectExpr(
        "fid", "layer", "name", "iso_a2", "fips_10", "popestimate2023"
    )


def key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report primary key violations (nulls and duplicates) for each of the CANDIDATE_KEYS."""
    tables = Tables(spark, source)
    reports = []
    for table_name, (key, scope) in CANDIDATE_KEYS.items():
        violations = find_key_violations(
            tables.read(table_name).selectExpr(key, f"{scope} AS key_scope"),
            key,
            ["key_scope"],
        )
        columns = (
            f"{quote(table_name)} AS table_name",
            "key_scope",
            f"string({key}) AS key_value",
            "problem",
            "n_rows",
        )
        reports.append(violations.selectExpr(*columns))
    return union_all(*reports)


def columns_to_rows(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot each area's attributes into rows of attribute name and string value, e.g. for an infobox."""
    areas = Tables(spark, source).read("admin_areas")
    attributes = columns_except(areas, "wkb_geometry")
    unpivoted = unpivot(
        areas,
        ["fid", "name"],
        attributes,
        "attribute_name",
        "attribute_value",
        "string",
    )
    return unpivoted.selectExpr("fid", "attribute_name", "name", "attribute_value")


def measure_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Explode the geometries of the physical layers into their members and measure each one, in degrees."""
    return explode_members(
        Tables(spark, source).valid("world_layers", "true", "fid")
    ).selectExpr(
        "fid",
        "member_no",
        "upper(geo_kind(geom)) AS kind",
        "geo_n_vertices(geom) AS n_vertices",
        "geo_area(geom) AS area",
        "geo_length(geom) AS outline_length",
        "inline(array(geo_centroid(geom)))",
        *planar.BOUNDS,
        "geo_wkt(geom) AS wkt",
    )
