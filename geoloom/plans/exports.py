"""Jobs that export layers as GeoJSON, SVG and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions import markup, planar
from geoloom.functions.geometry import POLYGONS
from geoloom.functions.projections import WGS84_SRID, MERCATOR
from geoloom.functions.sql import double, let, evaluate_once, quote
from geoloom.functions.tags import parse_tags
from geoloom.functions.text import round_to_decimal, row_json, parse_unsigned_int
from geoloom.operators.dissolve import dissolve_parts
from geoloom.operators.layers import explode_points, reproject
from geoloom.operators.ranking import add_row_number
from geoloom.operators.spatial_join import excerpt_join, points_in_polygons
from geoloom.operators.tables import aggregate, columns_except, union_all
from geoloom.plans.boundaries import LABELLED_AREAS_FILTER
from geoloom.session import materialize
from geoloom.sources.exports import (
    FEATURE_COLLECTION,
    SVG_ELEMENTS,
    read_delimited,
    read_geojson_lines,
    write_delimited,
    write_documents,
    write_geojson_lines,
)
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

# West, south, east and north, in degrees.
DEFAULT_WINDOW = (
    -79.40926551818849,
    43.65087315871548,
    -79.38926696777345,
    43.660405303140934,
)
FEATURES_PER_FILE = 10_000
COUNTY_POPULATION_THRESHOLD = 100_000
CONTINENT_LAYERS = ("places", "river", "ecoregion")
SHEET_PIXELS = (1920, 960)

_PROPERTIES_EXPR = row_json("name", "tags AS other_tags")


def export_geojson_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window: tuple[float, ...] = DEFAULT_WINDOW,
) -> DataFrame:
    """Export the named, tagged OSM polygons that intersect a bounding box as unclipped WGS84 GeoJSON.

    Writes ``window_geojson``: numbered FeatureCollections of up to FEATURES_PER_FILE features each, ordered by fid.
    """
    west, south, east, north = map(double, window)
    min_corner = MERCATOR.forward(west, south)
    max_corner = MERCATOR.forward(east, north)
    bbox = planar.box(
        f"{min_corner}.x", f"{min_corner}.y", f"{max_corner}.x", f"{max_corner}.y"
    )
    attribute_filter = (
        "layer = 'polygons' AND name IS NOT NULL AND other_tags IS NOT NULL"
    )
    bbox_filter = let(
        planar.bboxes_intersect("_bounds", bbox), _bounds="geo_try_bounds(wkb_geometry)"
    )
    candidates = Tables(spark, source).valid(
        "map_features", f"{attribute_filter} AND {bbox_filter}"
    )
    polygons = reproject(
        candidates.filter(f"geo_intersects(geom, geo_rectangle({bbox}))"), WGS84_SRID
    )
    features = materialize(
        polygons.selectExpr(
            "*", evaluate_once(parse_tags("other_tags"), "tags")
        ).selectExpr(
            "fid",
            "name",
            "size(tags) AS n_tags",
            "bbox.xmin AS lon_min",
            "bbox.ymin AS lat_min",
            f"{markup.geojson_feature('geom', _PROPERTIES_EXPR)} AS feature",
        )
    )
    numbered = add_row_number(features.select("fid", "feature"), "serial", ["fid"])
    file_index = f"(serial - 1) div {FEATURES_PER_FILE}"
    file_name = f"format_string('window_%08d.geojson', {file_index})"
    store = Store(spark, output)
    write_documents(
        store,
        "window_geojson",
        numbered,
        file_name,
        "feature",
        file_index,
        "fid",
        FEATURE_COLLECTION,
    )
    return features


def export_geojson_by_county(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export one GeoJSON file of Wikipedia-tagged amenities per county above the population threshold.

    Writes ``county_geojson``.
    """
    tables = Tables(spark, source)
    geoid, name = (
        f"regexp_replace(coalesce({column}, ''), '[^A-Za-z0-9_]', '')"
        for column in ("geoid", "name")
    )
    counties = tables.valid(
        "admin_areas",
        f"layer = 'county' AND {parse_unsigned_int('popestimate2023')} > {COUNTY_POPULATION_THRESHOLD}",
        "fid",
        f"concat({geoid}, '_', {name}, '_amenity_wikipedia.geojson') AS file_name",
    )
    wikipedia_points = tables.street_points(
        "other_tags RLIKE '(?i)wikipedia'"
    ).selectExpr(
        "fid AS point_fid",
        "osm_id",
        "name",
        "geom",
        evaluate_once(parse_tags("other_tags"), "tags"),
    )
    amenities = reproject(
        wikipedia_points.filter("map_contains_key(tags, 'amenity')"), WGS84_SRID
    )
    feature_expr = (
        f"{markup.geojson_feature('geom', _PROPERTIES_EXPR, 'osm_id')} AS feature"
    )
    amenity_points = explode_points(
        amenities.selectExpr("point_fid", feature_expr, "geom", "bbox")
    )
    features_by_county = aggregate(
        points_in_polygons(amenity_points, counties.drop("file_name"))
        .select("fid", "point_fid", "feature")
        .distinct(),
        ["fid"],
        "count(*) AS n_features",
        "sort_array(collect_list(point_fid)) AS point_fids",
        "listagg(feature, ',') WITHIN GROUP (ORDER BY point_fid) AS features",
    )
    documents = materialize(
        counties.join(features_by_county, "fid", "left").selectExpr(
            "fid",
            "file_name",
            "coalesce(n_features, 0) AS n_features",
            "coalesce(point_fids, array()) AS point_fids",
            f"{markup.feature_collection('features')} AS geojson",
        )
    )
    write_documents(
        Store(spark, output), "county_geojson", documents, "file_name", "geojson", "fid"
    )
    return documents


def export_geojson_areas(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all valid areas to ``area_geojson`` as newline-delimited GeoJSON for other tools, and read it back."""
    store = Store(spark, output)
    areas = Tables(spark, source).valid(
        "admin_areas", "true", "fid", "layer", "geoid", "name"
    )
    path = write_geojson_lines(store, "area_geojson", areas)
    exported = read_geojson_lines(
        spark, path, "fid bigint, layer string, geoid string, name string"
    )
    return exported.selectExpr("* EXCEPT (geom, bbox)", "geo_wkt(geom) AS wkt")


def export_svg_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Render each named country, state and county as a separate SVG file. Writes ``area_svg``."""
    areas = Tables(spark, source).valid(
        "admin_areas", f"{LABELLED_AREAS_FILTER} AND name IS NOT NULL"
    )
    areas_with_view_box = areas.selectExpr(
        "fid",
        "concat(translate(name, ' .', '_'), '.svg') AS file_name",
        *markup.view_box("bbox"),
        "geom",
    )
    svg_expr = markup.svg_document(
        markup.svg_area("fid", "geom"), width=960, height=1920
    )
    documents = materialize(
        areas_with_view_box.selectExpr("* EXCEPT (geom)", f"{svg_expr} AS svg")
    )
    write_documents(
        Store(spark, output), "area_svg", documents, "file_name", "svg", "fid"
    )
    return documents


def _build_continent_elements(
    places: DataFrame, features: DataFrame, continents: DataFrame
) -> DataFrame:
    """Build one SVG ``element`` per place or feature and intersecting continent. Rivers become straight segments."""
    intersections = excerpt_join(features, continents).selectExpr(
        "*", evaluate_once("geo_intersection(geom, other_geom)", "shared")
    )
    paths = "flatten(geo_coordinates(IF(layer = 'ecoregion', NULL, shared)))"
    endpoints = (
        f"flatten(transform({paths}, path -> array(path[0], element_at(path, -1))))"
    )
    endpoints_with_distance = f"transform({endpoints}, vertex -> struct(geo_distance_along(geom, vertex.x, vertex.y), vertex AS at))"
    clipped = aggregate(
        intersections.selectExpr("*", evaluate_once(endpoints_with_distance, "stops")),
        ["continent", "layer", "fid"],
        "min(array_min(stops)).at AS entry",
        "max(array_max(stops)).at AS exit",
        f"geo_collect(sort_array(collect_list(IF(layer = 'ecoregion', shared, NULL))), {POLYGONS}) AS area",
    )
    element_expr = f"IF(layer = 'river', {markup.svg_line_segment('fid', 'entry', 'exit')}, {markup.svg_area('fid', 'area')})"
    matched_places = points_in_polygons(places, continents).distinct()
    return union_all(
        clipped.selectExpr("continent", "layer", "fid", f"{element_expr} AS element"),
        matched_places.selectExpr(
            "continent",
            "'places' AS layer",
            "fid",
            f"{markup.svg_circle('fid', 'x', 'y')} AS element",
        ),
    )


def export_svg_continents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clip places, rivers and ecoregions to each continent and render one SVG file per layer and continent.

    A continent's files share a viewBox, so they can be overlaid. Writes ``continent_svg`` element by element, so file
    size is not limited; a full document is only aggregated into one row if the result's ``svg`` column is read.
    """
    tables = Tables(spark, source)
    subunits = tables.valid(
        "admin_areas", "layer = 'subunit' AND continent IS NOT NULL"
    )
    continents = materialize(dissolve_parts(subunits, ["continent"]))
    features = tables.valid(
        "world_layers", "layer IN ('river', 'ecoregion')", "fid", "layer"
    )
    elements = materialize(
        _build_continent_elements(
            tables.located("places", "true", "fid"), features, continents
        )
    )
    view_boxes = materialize(
        aggregate(
            continents, ["continent"], f"{planar.extent('bbox')} AS bbox"
        ).selectExpr(
            "continent",
            f"explode(array({', '.join(map(quote, CONTINENT_LAYERS))})) AS layer",
            *markup.view_box("bbox"),
        )
    )
    open_tags = view_boxes.selectExpr(
        "continent",
        "layer",
        "NULL AS fid",
        f"{markup.svg_open_tag(*SHEET_PIXELS)} AS element",
    )
    file_name = "concat(layer, '_', replace(continent, ' ', ''), '.svg')"
    partition_key = "xxhash64(continent)"
    fragments = union_all(open_tags, elements)
    write_documents(
        Store(spark, output),
        "continent_svg",
        fragments,
        file_name,
        "element",
        partition_key,
        "fid",
        SVG_ELEMENTS,
    )
    elements_agg = "listagg(element) WITHIN GROUP (ORDER BY fid) AS elements"
    svg_bodies = aggregate(
        elements, ["continent", "layer"], "count(*) AS n_elements", elements_agg
    )
    return view_boxes.join(svg_bodies, ["continent", "layer"], "left").selectExpr(
        "continent",
        "layer",
        "coalesce(n_elements, 0) AS n_elements",
        *columns_except(view_boxes, "continent", "layer"),
        f"{markup.svg_document('elements', *SHEET_PIXELS)} AS svg",
    )


def export_places_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export places as pipe-delimited ``places_csv``, with coordinates rounded to two decimals, and read it back."""
    store = Store(spark, output)
    coordinate_exprs = (
        f"IF(abs({axis}) <= 1e6, {round_to_decimal(axis, 2, 9)}, NULL) AS {axis}"
        for axis in ("longitude", "latitude")
    )
    places = (
        Tables(spark, source)
        .read("places")
        .selectExpr("fid", "scalerank", "name", "adm1name", *coordinate_exprs)
    )
    write_delimited(store, "places_csv", places, "|")
    return read_delimited(store, "places_csv", places.schema, "|")
