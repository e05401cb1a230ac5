"""Jobs that process census geographies: states, counties, districts, blocks and towns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from geoloom.functions import planar
from geoloom.functions.geometry import POLYGONS, empty
from geoloom.functions.projections import WGS84_SRID, MERCATOR, MERCATOR_SRID
from geoloom.functions.sql import double, evaluate_once
from geoloom.functions.tags import tag
from geoloom.functions.text import guarded_cast, collect_sorted, parse_unsigned_int
from geoloom.operators.dissolve import dissolve
from geoloom.operators.layers import (
    deduplicate_shapes,
    explode_points,
    transform_points,
    shapes_to_points,
    reproject,
    with_shape,
)
from geoloom.operators.ranking import (
    add_rank,
    exact_quantiles,
    top_k_per_group,
    top_k_with_ties,
)
from geoloom.operators.spatial_join import (
    count_features_in_polygons,
    points_in_polygons,
)
from geoloom.operators.tables import (
    aggregate,
    assign,
    first_per_key,
    join_groups,
    lookup,
)
from geoloom.session import run_concurrently, materialize
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

LARGE_COUNTY_POPULATION = 1_000_000
TOWNS_PER_COUNTY = 3
TOP_TOWN_RANKS = 100
PROFILE_POSITION = (-79.40, 43.67)


def _load_census_areas(tables: Tables) -> DataFrame:
    """Load one Mercator MultiPolygon per block and district that has both a valid geometry and an attribute record."""
    keys = ["layer", "geoid"]
    attributes = tables.feed("attributes").records.selectExpr(
        "*", "stack(2, 'block', DBUID_IDIDU, 'district', DAUID_ADIDU) AS (layer, geoid)"
    )
    boundaries = tables.valid("admin_areas", "layer IN ('block', 'district')")
    joined = first_per_key(boundaries, keys, "fid").join(
        first_per_key(attributes, keys, "line_id"), keys
    )
    return assign(reproject(joined), geom=f"geo_multi(geom, {POLYGONS})")


def census_boundaries_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Transcode the census attribute files and join them to the block and district boundaries, in Mercator.

    Writes ``census_areas``, partitioned by layer, and ``census_bad_lines``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    stored, _ = run_concurrently(
        spark,
        lambda: store.write_layer(
            "census_areas", _load_census_areas(tables), MERCATOR_SRID, ["layer"]
        ),
        lambda: store.write("census_bad_lines", tables.feed("attributes").bad_lines),
    )
    return stored.selectExpr(
        "layer",
        "geoid",
        "fid",
        "PRNAME_PRNOM AS province",
        "POPCTRRANAME_CTRPOPRRNOM AS city",
        "DBPOP2021_IDPOP2021 AS block_population",
        "geo_area(geom) AS area",
        "geo_wkt(geom) AS wkt",
    )


def census_point_tagging(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tag the OpenStreetMap points in every city with their census block and district.

    Writes the point layer ``census_points``, partitioned by census layer (block or district).
    """
    tables = Tables(spark, source)
    areas = _load_census_areas(tables).selectExpr(
        "layer AS census_layer",
        "geoid",
        "POPCTRRANAME_CTRPOPRRNOM AS city",
        "geom",
        "bbox",
    )
    points = explode_points(tables.street_points().selectExpr("*", "geom AS shape"))
    matched = points_in_polygons(points, areas.filter("city IS NOT NULL")).drop(
        "x", "y"
    )
    tagged = with_shape(matched.distinct(), "shape").drop("shape")
    stored = Store(spark, output).write_layer(
        "census_points", tagged, MERCATOR_SRID, ["census_layer"]
    )
    return stored.selectExpr("fid", "census_layer AS layer", "geoid", "osm_id", "city")


def _with_state(areas: DataFrame, tables: Tables, *state_exprs: str) -> DataFrame:
    """Join areas to states on the geoid prefix, adding ``state_exprs`` and dropping unmatched areas."""
    states = tables.read("admin_areas").filter("layer = 'state'")
    joined = lookup(
        areas,
        states,
        {"left(geoid, 2)": "geoid"},
        "true AS has_state",
        *state_exprs,
        first_by="fid",
    )
    return joined.filter("has_state").drop("has_state")


def county_growth_report(spark: SparkSession, source: str) -> DataFrame:
    """Report year-over-year growth, state growth and largest towns for counties of over a million people.

    Counties and states are ranked among the reported rows only.
    """
    tables = Tables(spark, source)
    pop_2022 = parse_unsigned_int("popestimate2022")
    pop_2023 = parse_unsigned_int("popestimate2023")
    growth = f"try_divide(cast(100 * ({pop_2023} - {pop_2022}) AS decimal(18, 0)), cast({pop_2022} AS decimal(16, 0)))"
    counties = tables.valid(
        "admin_areas",
        f"layer = 'county' AND {pop_2023} > {LARGE_COUNTY_POPULATION}",
        "fid",
        "geoid",
        "name AS county_name",
        f"{pop_2023} AS population",
        f"{growth} AS county_growth",
    )
    towns = tables.valid(
        "admin_areas",
        "layer = 'town'",
        "fid AS town_fid",
        "name",
        f"{pop_2022} AS size",
    )
    matched = points_in_polygons(
        shapes_to_points(towns, "geo_centroid(geom)"),
        counties.selectExpr("fid", "geom", "bbox"),
    )
    largest = top_k_per_group(
        matched, "place", "size DESC NULLS FIRST, town_fid", ["fid"], TOWNS_PER_COUNTY
    )
    with_towns = counties.join(
        aggregate(largest, ["fid"], f"{collect_sorted('name', 'place')} AS top_towns"),
        "fid",
    )
    report = _with_state(
        with_towns.drop("geom", "bbox"),
        tables,
        "name AS state_name",
        f"{growth} AS state_growth",
    )
    report = materialize(report)
    county_ranks, state_ranks = run_concurrently(
        spark,
        lambda: add_rank(report, "county_rank", "county_growth"),
        lambda: add_rank(
            report.selectExpr("fid", "state_growth"),
            "state_rank",
            "state_growth",
            dense=True,
        ),
    )
    return county_ranks.join(state_ranks.drop("state_growth"), "fid").selectExpr(
        "fid",
        "state_name",
        "county_name",
        "population",
        "top_towns",
        "cast(county_growth AS decimal(20, 2)) AS county_growth",
        "int(county_rank) AS county_rank",
        "cast(state_growth AS decimal(20, 2)) AS state_growth",
        "int(state_rank) AS state_rank",
    )


def top_towns(spark: SparkSession, source: str) -> DataFrame:
    """List the top 100 towns by population, including ties, with their states."""
    tables = Tables(spark, source)
    towns = tables.read("admin_areas").filter("layer = 'town'")
    parsed = towns.selectExpr(
        "fid",
        "geoid",
        "name",
        "indicator",
        f"{parse_unsigned_int('popestimate2022')} AS population",
    )
    eligible = _with_state(
        parsed.filter("population IS NOT NULL"), tables, "name AS state_name"
    )
    ranked = top_k_with_ties(eligible, "town_rank", "population", TOP_TOWN_RANKS)
    return ranked.selectExpr(
        "fid", "town_rank", "name", "state_name", "population", "indicator"
    )


def brands_by_county(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the OpenStreetMap points in each county by brand, most frequent first.

    A point's county is derived from its census block. ``brand_json`` is merged into the output table ``counties``.
    """
    tables = Tables(spark, source)
    tagged = explode_points(tables.street_points("other_tags IS NOT NULL"))
    branded = tagged.selectExpr(
        "fid", "x", "y", evaluate_once(tag("other_tags", "brand"), "brand")
    ).filter("brand IS NOT NULL")
    blocks = tables.valid("admin_areas", "layer = 'block'", "fid AS block_fid", "geoid")
    matched = points_in_polygons(
        transform_points(branded, MERCATOR.inverse), deduplicate_shapes(blocks)
    )
    outlets = aggregate(
        matched, ["fid", "brand"], "left(min_by(geoid, block_fid), 5) AS geoid"
    )
    brand_counts = aggregate(outlets, ["geoid", "brand"], "count(*) AS n")
    ranking = aggregate(
        brand_counts,
        ["geoid"],
        f"{collect_sorted('struct(brand, n)', '-n')} AS ranking",
    )

    counties = tables.read("admin_areas").filter("layer = 'county'")
    json_expr = "to_json(transform(ranking, entry -> map(entry.brand, string(entry.n)))) AS brand_json"
    select_exprs = ("ranking.brand AS brands", "ranking.n AS counts", json_expr)
    brands = lookup(
        counties.selectExpr("fid", "geoid"), ranking, {"geoid": "geoid"}, *select_exprs
    )
    return (
        Store(spark, output)
        .merge("counties", counties, brands.drop("geoid"), "fid")
        .selectExpr(*brands.columns)
    )


def worship_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count places of worship in states, counties, towns and districts with one join, repairing boundaries first.

    The count, null for areas with no matches, overwrites any previous value in the output table ``census_geographies``.
    """
    tables = Tables(spark, source)
    layer_filter = "layer IN ('state', 'county', 'town', 'district')"
    sites = reproject(
        tables.street_points("contains(other_tags, 'place_of_worship')", "fid"),
        WGS84_SRID,
    )
    totals = count_features_in_polygons(
        sites,
        tables.repaired("admin_areas", layer_filter, "fid"),
        "fid",
        "worship_count",
    )
    areas = tables.read("admin_areas").filter(layer_filter)
    counts = areas.selectExpr("fid").join(totals, "fid", "left")
    stored = Store(spark, output).merge("census_geographies", areas, counts, "fid")
    return stored.selectExpr("fid", "layer", "geoid", "worship_count")


def quartile_regions(spark: SparkSession, source: str) -> DataFrame:
    """Bin counties by the exact quartiles of their indicator and dissolve each bin into one geometry."""
    tables = Tables(spark, source)
    share_expr = guarded_cast("indicator", r"[0-9]+(\.[0-9]+)?", "double")
    county_filter = f"layer = 'county' AND {share_expr} <= 100"
    shares = (
        tables.read("admin_areas")
        .filter(county_filter)
        .selectExpr("fid", f"{share_expr} AS share")
    )
    quartiles = exact_quantiles(shares, "share", "fid", [0.25, 0.5, 0.75])
    threshold_terms = "".join(
        f" + int({share_expr} >= {double(threshold)})" for threshold in quartiles
    )
    quartile_expr = f"concat('q', 1{threshold_terms}) AS quartile"

    quartile_stats = aggregate(
        tables.read("admin_areas")
        .filter(county_filter)
        .selectExpr(quartile_expr, f"{share_expr} AS share"),
        ["quartile"],
        "count(*) AS n_counties",
        "min(share) AS min_value",
        "max(share) AS max_value",
    )
    regions = dissolve(
        tables.repaired("admin_areas", county_filter, quartile_expr),
        ["quartile"],
        "sum(geo_area(geom)) AS area",
    )
    return join_groups(quartile_stats, regions, ["quartile"], "left").selectExpr(
        *quartile_stats.columns,
        "coalesce(area, 0) AS area",
        f"geo_wkt(coalesce(geom, {empty(POLYGONS)})) AS wkt",
    )


def nearest_county_profile(
    spark: SparkSession, source: str, position: tuple[float, float] = PROFILE_POSITION
) -> DataFrame:
    """Return the block records of the county whose centroid is nearest to ``position`` (longitude, latitude)."""
    tables = Tables(spark, source)
    centroids = shapes_to_points(
        tables.valid("admin_areas", "layer = 'county'", "fid", "geoid"),
        "geo_centroid(geom)",
    )
    distance_expr = planar.distance("x", "y", *map(double, position))
    distances = materialize(
        centroids.selectExpr("fid", "geoid", f"{distance_expr} AS distance")
    )
    min_distance = distances.selectExpr("min(distance) + 1e-9").scalar()
    county = distances.filter(col("distance") <= min_distance).orderBy("fid").limit(1)
    blocks = tables.feed("attributes").records.join(
        broadcast(county), expr("CDUID_DRIDU = geoid")
    )
    return blocks.selectExpr(
        "line_id",
        "geoid",
        "distance",
        "DBUID_IDIDU AS block_geoid",
        "DBPOP2021_IDPOP2021 AS block_population",
    )
