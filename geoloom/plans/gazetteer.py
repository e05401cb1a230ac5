"""Jobs that process the gazetteer of named geographic features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.projections import ProjectionRegistry
from geoloom.operators import sampling
from geoloom.operators.clustering import cluster_single_linkage
from geoloom.operators.layers import geocode, point_layer
from geoloom.operators.medians import geometric_medians
from geoloom.operators.ranking import add_rank, add_row_number, top_k_per_group
from geoloom.operators.rasters import zonal_statistics
from geoloom.operators.spatial_join import points_in_polygons
from geoloom.operators.tables import (
    aggregate,
    assign,
    join_groups,
    lookup,
    require_unique_key,
    union_all,
    unpivot,
)
from geoloom.operators.triangulation import delaunay_triangles
from geoloom.session import run_concurrently, materialize, repartition_small_scan
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

TOP_TOWNS = 5
TOP_PEAKS = 3
SAMPLE_SIZES = (100_000, 100)
CLUSTER_RADIUS_DEGREES = 2

IS_TERRAIN = "featureclass = 'T'"
_IS_TOWN = "startswith(featurecode, 'PPL')"
_IS_PEAK = "featurecode = 'MT'"


def with_feature_names(features: DataFrame, tables: Tables) -> DataFrame:
    """Add ``fcode_en_name`` and ``fcode_en_desc``, looked up by feature class and code."""
    join_key = "concat(coalesce(featureclass, ''), '.', coalesce(featurecode, ''))"
    value_exprs = ("name AS fcode_en_name", "notes AS fcode_en_desc")
    return lookup(
        features,
        tables.lookup("feature_codes.txt"),
        {join_key: "featurecode"},
        *value_exprs,
        first_by="line_id",
    )


def with_local_names(features: DataFrame, tables: Tables) -> DataFrame:
    """Add the country's first listed language (``languagename``) and the feature's name in it (``localname``)."""
    language_expr = "regexp_extract(languages, '^[^-,]*', 0) AS languagename"
    with_language = lookup(
        features,
        tables.lookup("country_info.txt"),
        {"countrycode": "iso"},
        language_expr,
        first_by="line_id",
    )
    join_keys = {"geonameid": "geonameid", "languagename": "isolanguage"}
    return lookup(
        with_language,
        tables.read("alt_names"),
        join_keys,
        "alternatename AS localname",
        first_by="alternatenameid",
    )


def gazetteer_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store the gazetteer as a point layer with feature descriptions and local names.

    Double quotes in names are replaced with single quotes to simplify downstream text exports. Writes ``gazetteer``,
    spatially clustered, and ``gazetteer_bad_lookup_lines``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    features = geocode(
        assign(tables.read("gazetteer"), name="""replace(name, '"', "'")"""),
        "lon",
        "lat",
    )
    enriched = with_local_names(with_feature_names(features, tables), tables)
    bad_lines = union_all(
        *(
            tables.lookup_file(name).bad_lines
            for name in ("feature_codes.txt", "country_info.txt")
        )
    )
    stored, _ = run_concurrently(
        spark,
        lambda: store.write_layer(
            "gazetteer", point_layer(add_row_number(enriched, "fid")), cluster_key="fid"
        ),
        lambda: store.write("gazetteer_bad_lookup_lines", bad_lines),
    )
    return stored.selectExpr(
        "geonameid",
        "name",
        "x",
        "y",
        "fcode_en_name",
        "fcode_en_desc",
        "languagename",
        "localname",
    )


def enrich_gazetteer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Enrich each feature with its scale rank from ``places`` and the mean terrain aspect of its level-6 basin.

    The columns are merged into the stored table ``gazetteer``.
    """
    tables = Tables(spark, source)
    gazetteer = tables.read("gazetteer")
    basins = materialize(
        tables.valid(
            "world_layers", "layer = 'basin' AND basin_level = 6", "fid AS basin_fid"
        )
    )
    basin_matches = points_in_polygons(
        tables.located("gazetteer", "true", "geonameid"), basins
    )
    basin_by_feature = aggregate(
        basin_matches, ["geonameid"], "min(basin_fid) AS basin_fid"
    )
    aspect_stats = zonal_statistics(
        basins, ["basin_fid"], tables.read("raster_strips"), circular=["aspect"]
    )

    updates = gazetteer.selectExpr("geonameid")
    updates = lookup(
        updates,
        tables.read("places"),
        {"geonameid": "geonamesid"},
        "scalerank",
        first_by="fid",
    )
    updates = lookup(updates, basin_by_feature, {"geonameid": "geonameid"}, "basin_fid")
    updates = lookup(
        updates, aspect_stats, {"basin_fid": "basin_fid"}, "aspect_mean AS aspect_lev06"
    )
    return (
        Store(spark, output)
        .merge("gazetteer", gazetteer, updates, "geonameid")
        .selectExpr(*updates.columns)
    )


def _select_towns_and_peaks(gazetteer: DataFrame) -> DataFrame:
    """Select towns and peaks with their ranking metric, ``figure``: population for towns, elevation for peaks."""
    return gazetteer.filter(f"{_IS_TOWN} OR {_IS_PEAK}").selectExpr(
        "*", f"{_IS_TOWN} AS is_town", f"IF({_IS_TOWN}, population, dem) AS figure"
    )


def gazetteer_top_ranks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank towns by population and peaks by elevation within each country, to select labels for an overview map.

    Nulls rank first. Writes ``gazetteer_ranked`` and the point layer ``gazetteer_top``, which holds the top five
    towns, the top three peaks and the capitals.
    """
    gazetteer = Tables(spark, source).read("gazetteer")
    store = Store(spark, output)
    ranked = add_rank(
        _select_towns_and_peaks(gazetteer),
        "place",
        "figure",
        ["countrycode", "is_town"],
    )
    rank_exprs = (
        "int(IF(is_town, place, NULL)) AS pop_rank",
        "int(IF(is_town, NULL, place)) AS mt_rank",
    )
    is_top = f"(pop_rank <= {TOP_TOWNS} OR mt_rank <= {TOP_PEAKS} OR featurecode = 'PPLC') IS TRUE AS is_top"
    unranked = gazetteer.filter(f"({_IS_TOWN} OR {_IS_PEAK}) IS NOT TRUE")
    all_features = ranked.selectExpr(*gazetteer.columns, *rank_exprs).unionByName(
        unranked, allowMissingColumns=True
    )
    stored = store.write("gazetteer_ranked", all_features.selectExpr("*", is_top))
    store.write_layer(
        "gazetteer_top", point_layer(geocode(stored.filter("is_top"), "lon", "lat"))
    )
    return stored.selectExpr(
        "geonameid", "countrycode", "pop_rank", "mt_rank", "is_top"
    )


def province_height_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank all features by descending elevation within each province. Nulls rank first."""
    features = (
        Tables(spark, source)
        .read("gazetteer")
        .selectExpr("geonameid", "countrycode", "admin1", "name", "dem")
    )
    return add_rank(features, "height_rank", "dem", ["countrycode", "admin1"])


def country_highlights(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Format each country's five largest towns and three highest peaks, including ties, as display text.

    Writes ``country_top_towns`` and ``country_top_peaks``.
    """
    candidates = _select_towns_and_peaks(Tables(spark, source).read("gazetteer"))
    top_features = top_k_per_group(
        candidates,
        "place",
        "figure DESC NULLS FIRST",
        ["countrycode", "is_town"],
        TOP_TOWNS,
    )

    def build_listagg_expr(condition: str, metric: str, unit: str) -> str:
        entry_expr = (
            f"concat_ws('', name, '.....', format_number({metric}, 0), '{unit}')"
        )
        return f"listagg(IF({condition}, {entry_expr}, NULL), ';') WITHIN GROUP (ORDER BY place, geonameid)"

    towns_agg = build_listagg_expr("is_town", "population", "")
    peaks_agg = build_listagg_expr(
        f"NOT is_town AND place <= {TOP_PEAKS}", "coalesce(elevation, dem)", "m"
    )
    highlights = materialize(
        aggregate(
            top_features,
            ["countrycode"],
            f"{towns_agg} AS pop_ranks",
            f"{peaks_agg} AS mt_ranks",
        )
    )
    store = Store(spark, output)
    run_concurrently(
        spark,
        lambda: store.write(
            "country_top_towns",
            highlights.filter("pop_ranks IS NOT NULL").drop("mt_ranks"),
        ),
        lambda: store.write(
            "country_top_peaks",
            highlights.filter("mt_ranks IS NOT NULL").drop("pop_ranks"),
        ),
    )
    return highlights


def gazetteer_subsets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split the gazetteer by country and by feature class, renumbering the rows within each subset.

    Writes ``gazetteer_subsets`` with one partition per subset, so each can be read independently.
    """
    gazetteer = Tables(spark, source).read("gazetteer")
    unpivoted = unpivot(
        gazetteer,
        ["*"],
        ["countrycode", "featureclass"],
        "split_by",
        "subset",
        "string",
    )
    numbered = add_row_number(
        unpivoted.filter("subset IS NOT NULL"),
        "new_fid",
        ["geonameid"],
        ["split_by", "subset"],
    )
    require_unique_key(numbered, "new_fid", ["split_by", "subset"])
    # Partition paths do not distinguish empty strings from null, so keep the original value in the data files too.
    with_partition_column = numbered.selectExpr("*", "subset AS folder")
    stored = Store(spark, output).write(
        "gazetteer_subsets", with_partition_column, ["split_by", "folder"]
    )
    return stored.selectExpr("split_by", "geonameid", "subset", "new_fid", "name")


def gazetteer_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster features of the same type by single linkage with a two-degree radius. Singletons are treated as noise."""
    tables = Tables(spark, source)
    features = geocode(
        with_feature_names(tables.read("gazetteer"), tables), "lon", "lat"
    )
    points = materialize(features.selectExpr("geonameid", "fcode_en_name", "x", "y"))
    return cluster_single_linkage(
        points, "geonameid", CLUSTER_RADIUS_DEGREES, ["fcode_en_name"]
    ).selectExpr(
        "geonameid",
        "fcode_en_name",
        "IF(cluster_size > 1, cluster_id, NULL) AS cluster_id",
        "nullif(cluster_size, 1) AS cluster_size",
    )


def feature_code_medians(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and geometric median of geocoded features per feature code, for placing legend symbols."""
    return geometric_medians(
        Tables(spark, source).located("gazetteer"), ["featurecode"]
    )


def reproject_points(
    spark: SparkSession, source: str, registry: ProjectionRegistry | None = None
) -> DataFrame:
    """Reproject every geocoded feature into each coordinate system in the registry."""
    registry = registry or ProjectionRegistry()
    projection_exprs = [
        f"{srid}, {registry[srid].forward('x', 'y')}" for srid in registry.srids()
    ]
    points = repartition_small_scan(Tables(spark, source).located("gazetteer"))
    projected = points.selectExpr(
        "geonameid",
        f"stack({len(projection_exprs)}, {', '.join(projection_exprs)}) AS (srid, image)",
    )
    return projected.selectExpr("geonameid", "srid", "image.x", "image.y")


def sample_exact(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Draw an exact-size random sample of the gazetteer for each size in SAMPLE_SIZES."""
    features = (
        Tables(spark, source)
        .read("gazetteer")
        .selectExpr("geonameid", "name", "lon", "lat")
    )
    row_count = features.count()
    samples = (
        sampling.sample_exact(
            features, ["geonameid"], size, row_count, seed + size
        ).selectExpr(f"{size} AS sample_size", "*")
        for size in SAMPLE_SIZES
    )
    return union_all(*samples)


def terrain_delaunay(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Triangulate each country's terrain features and compute the mean elevation and aspect of each triangle.

    Writes the layer ``terrain_triangles``, the mesh for a low-poly relief map.
    """
    tables = Tables(spark, source)
    sites = tables.located("gazetteer", IS_TERRAIN)
    keys = ["id_a", "id_b", "id_c"]
    vertex_id_exprs = (
        f"sort_array(corners.id)[{index}] AS {key}" for index, key in enumerate(keys)
    )
    triangles = materialize(
        delaunay_triangles(sites, "geonameid", ["countrycode"]).selectExpr(
            *vertex_id_exprs, "countrycode", "geo_area(geom) AS area", "geom", "bbox"
        )
    )
    terrain_stats = zonal_statistics(
        triangles, keys, tables.read("raster_strips"), ["dem"], ["aspect"]
    )
    enriched = join_groups(
        triangles,
        terrain_stats.selectExpr(*keys, "dem_mean", "aspect_mean"),
        keys,
        "left",
    )
    stored = Store(spark, output).write_layer("terrain_triangles", enriched)
    return stored.selectExpr(*keys, "countrycode", "area", "dem_mean", "aspect_mean")
