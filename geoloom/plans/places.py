"""Jobs that enrich, connect and symbolise populated places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.geometry import circle
from geoloom.functions.sql import double, quote
from geoloom.functions.text import remove_first, parse_unsigned_int
from geoloom.operators.layers import geocode, point_layer, with_shape
from geoloom.operators.nearest import nearest, with_nearest_vertex
from geoloom.operators.rasters import get_raster_grids, sample_raster
from geoloom.operators.skew import join_back
from geoloom.operators.spatial_join import join_points_within_distance
from geoloom.operators.tables import aggregate, first_per_key, lookup, lookup_any
from geoloom.operators.triangulation import delaunay_edges, voronoi_cells
from geoloom.plans.gazetteer import IS_TERRAIN, with_local_names
from geoloom.session import run_concurrently, materialize, repartition_small_scan
from geoloom.sources.exports import write_json_arrays
from geoloom.sources.schemas import ARTICLE_COLUMNS
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables
from geoloom.sources.text import parse_by_header

LANGUAGES_PER_COUNTRY = 3
BASIN_MAX_DISTANCE_DEGREES = 1
TERRAIN_MAX_DISTANCE_DEGREES = 0.1
SNAP_TOLERANCE_DEGREES = 0.2
SITE_TOLERANCE_DEGREES = 0.001
CIRCLE_STEP_DEGREES = 0.05


def article_links_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the article index using each file's header, and join each place to its article by title.

    Writes ``articles``, ``articles_bad_lines`` and ``places_with_articles``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    parsed = parse_by_header(tables.feed_lines("articles"), "\t", ARTICLE_COLUMNS)
    articles, _ = run_concurrently(
        spark,
        lambda: store.write("articles", parsed.records),
        lambda: store.write("articles_bad_lines", parsed.bad_lines),
    )
    article_exprs = (
        "item",
        "label AS article_label",
        f"{parse_unsigned_int('article_offset', 18)} AS article_offset",
    )
    joined = lookup(
        tables.read("places"),
        articles,
        {"article_title": "article_title"},
        *article_exprs,
        first_by="line_id",
    )
    stored = store.write("places_with_articles", joined)
    return stored.selectExpr(
        "fid", "article_title", "item", "article_label", "article_offset"
    )


def enrich_places(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Enrich each place with its local name, continent, ecoregion and basin, and merge into the stored ``places``.

    The local name is looked up in the gazetteer by id, falling back to name and country. Coastlines differ between
    layers, so a place outside every zone gets the nearest: an ecoregion at any distance, or a level-12 basin within
    one degree.
    """
    tables = Tables(spark, source)
    places = tables.read("places")
    points = point_layer(tables.located("places", "true", "fid")).drop("x", "y")
    ecoregions = tables.valid(
        "world_layers", "layer = 'ecoregion'", "fid AS zone", "eco_name"
    )
    basins = tables.valid(
        "world_layers",
        "layer = 'basin' AND basin_level = 12",
        "fid AS zone",
        "hybas_id",
    )
    features = tables.read("gazetteer").selectExpr(
        "geonameid", "asciiname", "countrycode"
    )
    local_names, nearest_ecoregions, nearest_basins = run_concurrently(
        spark,
        lambda: materialize(with_local_names(features, tables)),
        lambda: materialize(nearest(points, ecoregions)),
        lambda: materialize(
            nearest(points, basins, max_distance=BASIN_MAX_DISTANCE_DEGREES)
        ),
    )
    subunits = tables.read("admin_areas").filter("layer = 'subunit'")
    name_join_keys = {"nameascii": "asciiname", "iso_a2": "countrycode"}

    enriched = lookup(
        places,
        subunits,
        {"adm0_a3": "adm0_a3"},
        "continent",
        first_by="fid",
        join=join_back,
    )
    enriched = lookup(
        enriched,
        local_names,
        {"geonamesid": "geonameid"},
        "localname AS by_id",
        join=join_back,
    )
    enriched = lookup(
        enriched,
        local_names,
        name_join_keys,
        "localname AS by_name",
        first_by="geonameid",
    )
    enriched = lookup(
        enriched, nearest_ecoregions, {"fid": "fid"}, "eco_name AS ecoregion"
    )
    enriched = lookup(enriched, nearest_basins, {"fid": "fid"}, "hybas_id")
    enriched = enriched.selectExpr(
        "fid",
        "coalesce(by_id, by_name) AS localname",
        "continent",
        "ecoregion",
        "hybas_id",
    )
    return (
        Store(spark, output)
        .merge("places", places, enriched, "fid")
        .selectExpr(*enriched.columns)
    )


def _with_languages(countries: DataFrame, language_codes: DataFrame) -> DataFrame:
    """Add ``languagenames``, the cleaned names of a country's first languages, and the column name ``lang1_label``."""
    positions = range(LANGUAGES_PER_COUNTRY)
    entries = countries.selectExpr(
        "line_id",
        "iso",
        f"posexplode(slice(split(languages, ','), 1, {len(positions)})) AS (slot, entry)",
    )
    alternative_join_keys = {
        "replace(entry, concat('-', iso), '')": "iso_639_1",
        "entry": "iso_639_3",
    }
    matched = lookup_any(
        entries, language_codes, alternative_join_keys, "code", first_by="line_id"
    )
    cleaned_name = remove_first(
        remove_first("code.languagename", r" \(.*\)"), "Modern "
    )
    country_languages = aggregate(
        matched.selectExpr("*", f"{cleaned_name} AS plain_name"),
        ["line_id"],
        *(f"max(IF(slot = {pos}, plain_name, NULL)) AS name{pos}" for pos in positions),
        "concat('name_', max(IF(slot = 0, code.iso_639_1, NULL))) AS lang1_label",
    )
    name_columns = ", ".join(f"name{pos}" for pos in positions)
    return countries.join(country_languages, "line_id", "left").selectExpr(
        f"* EXCEPT ({name_columns})", f"array({name_columns}) AS languagenames"
    )


def place_languages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Look up the first three languages of each place's country, and select the place's name in the first language.

    Writes the table ``countries`` and its export ``countries_json``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    enriched_countries = _with_languages(
        tables.lookup("country_info.txt"), tables.lookup("language_codes.tsv")
    )
    countries = store.write("countries", enriched_countries)
    write_json_arrays(
        store, "countries_json", countries, "line_id", stem="'countries'", indented=True
    )
    places = tables.read("places")
    name_map_args = ", ".join(
        f"{quote(column)}, {column}"
        for column in places.columns
        if column.startswith("name_")
    )
    enriched_places = lookup(
        places,
        countries,
        {"iso_a2": "iso"},
        "languagenames",
        "lang1_label",
        first_by="line_id",
    )
    return enriched_places.selectExpr(
        "fid",
        f"coalesce(languagenames, array_repeat(string(NULL), {LANGUAGES_PER_COUNTRY})) AS languagenames",
        "lang1_label",
        f"map({name_map_args})[lang1_label] AS localname",
    )


def places_near_terrain(spark: SparkSession, source: str) -> DataFrame:
    """Join each place to every terrain feature within 0.1 degrees."""
    tables = Tables(spark, source)
    terrain = tables.located("gazetteer", IS_TERRAIN, "geonameid", "featurecode")
    pairs = join_points_within_distance(
        terrain,
        tables.located("places", "true", "fid AS place_fid"),
        TERRAIN_MAX_DISTANCE_DEGREES,
    )
    return pairs.selectExpr("place_fid", "geonameid", "featurecode", "distance")


def snap_places(spark: SparkSession, source: str) -> DataFrame:
    """Snap each place to the nearest river vertex, if one is less than 0.2 degrees away."""
    tables = Tables(spark, source)
    rivers = tables.valid("world_layers", "layer = 'river'")
    places = tables.located("places", "true", "fid", "name")
    nearest_vertices = with_nearest_vertex(
        places, rivers, "fid", max_distance=SNAP_TOLERANCE_DEGREES
    )
    should_snap = f"(distance < {double(SNAP_TOLERANCE_DEGREES)}) IS TRUE"
    return nearest_vertices.selectExpr(
        "fid",
        "name",
        f"IF({should_snap}, vertex_x, x) AS x",
        f"IF({should_snap}, vertex_y, y) AS y",
        f"{should_snap} AS snapped",
    )


def sample_elevation(spark: SparkSession, source: str) -> DataFrame:
    """Sample the elevation raster at each place, without interpolation."""
    tables = Tables(spark, source)
    places = geocode(tables.read("places"), "longitude", "latitude")
    strips = tables.strips("dem")
    grid = get_raster_grids(strips, ["dem"]).get("dem")
    if grid is None:
        return places.selectExpr(
            "fid", "int(NULL) AS px", "int(NULL) AS py", "double(NULL) AS dem"
        )
    return sample_raster(places, strips, grid).selectExpr(
        "fid", "px", "py", "value AS dem"
    )


def place_delaunay_edges(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Connect all places to their natural neighbours with a single Delaunay triangulation. Writes ``place_links``.

    Places are deduplicated per 0.001-degree cell, keeping the lowest fid.
    """
    places = Tables(spark, source).located("places", "true", "fid")
    cell_keys = [f"floor({axis} / {double(SITE_TOLERANCE_DEGREES)})" for axis in "xy"]
    edges = delaunay_edges(first_per_key(places, cell_keys, "fid"), "fid")
    links = edges.selectExpr(
        "id_a AS fid_a",
        "id_b AS fid_b",
        "geo_length(geom) AS edge_length",
        "geom",
        "bbox",
    )
    return (
        Store(spark, output)
        .write_layer("place_links", links)
        .selectExpr("fid_a", "fid_b", "edge_length")
    )


def place_catchments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each place's Voronoi cell, the area nearer to it than to any other place. Writes ``place_cells``."""
    cells = voronoi_cells(
        Tables(spark, source).located("places", "true", "fid", "name")
    )
    stored = Store(spark, output).write_layer("place_cells", cells)
    return stored.selectExpr(
        "fid", "name", "x", "y", "geo_area(geom) AS cell_area", "geo_wkt(geom) AS wkt"
    )


def graduated_circles(spark: SparkSession, source: str) -> DataFrame:
    """Build a 32-vertex circle around each place, with a larger radius for more important places."""
    places = geocode(
        repartition_small_scan(Tables(spark, source).read("places")),
        "longitude",
        "latitude",
    )
    size_class = "IF(scalerank IS NULL, NULL, 11 - least(greatest(scalerank, 0), 11))"
    places_with_radius = places.selectExpr(
        "*",
        f"{size_class} AS size_class",
        f"{size_class} * {double(CIRCLE_STEP_DEGREES)} AS radius",
    )
    symbol_geom = f"""CASE WHEN x IS NULL THEN NULL WHEN radius = 0 THEN geo_from_wkt('POLYGON EMPTY')
        WHEN radius > 0 THEN {circle('x', 'y', 'radius')} END"""
    return with_shape(places_with_radius, symbol_geom).selectExpr(
        "fid",
        "size_class",
        "radius",
        "geo_area(geom) AS area",
        "bbox.xmax AS x_max",
        "geo_wkt(geom) AS wkt",
    )
