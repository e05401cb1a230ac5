"""Jobs that process rivers and drainage basins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.geometry import LINES, buffer
from geoloom.functions.text import nan_to_null
from geoloom.operators.dissolve import buffer_dissolve, dissolve_parts, erase
from geoloom.operators.layers import (
    attributes,
    shapes_to_points,
    filter_valid_shapes,
    with_shape,
)
from geoloom.operators.network import count_networks, merge_noded_lines, node_lines
from geoloom.operators.ranking import add_row_number
from geoloom.operators.rasters import zonal_statistics
from geoloom.operators.spatial_join import (
    overlay,
    transfer_attributes,
    spatial_anti_join,
)
from geoloom.operators.tables import (
    aggregate,
    assign,
    explode_range,
    join_groups,
    unpivot,
)
from geoloom.operators.triangulation import voronoi_cells
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

RIVER_GROUPINGS = ("hybas_l12", "tec_cl_cmj", "ord_clas")
SIZE_CLASSES = 11

_RIVERS_FILTER = "layer = 'river'"


def _min_upstream_area_filter(min_area_km2: int) -> str:
    return f"{_RIVERS_FILTER} AND upland_skm >= {min_area_km2} AND {nan_to_null('upland_skm')} IS NOT NULL"


def _size_class_expr(bucket_width: int) -> str:
    """Build an expression that buckets upstream area by ``bucket_width`` into classes from 1 to SIZE_CLASSES."""
    return f"(floor(least(upland_skm / {bucket_width}, {SIZE_CLASSES - 1})) + 1)"


def _with_terrain(
    tables: Tables, layer_filter: str, rasters: list[str], *stat_columns: str
) -> DataFrame:
    """Return all rows of a layer with the first raster's ``n_pixels``, the ``stat_columns`` and the mean aspect."""
    features = tables.inspected("world_layers", layer_filter)
    zonal_stats = zonal_statistics(
        filter_valid_shapes(features),
        ["fid"],
        tables.read("raster_strips"),
        rasters,
        ["aspect"],
    )
    terrain_stats = zonal_stats.selectExpr(
        "fid", f"{rasters[0]}_count AS n_pixels", *stat_columns, "aspect_mean"
    )
    return assign(
        features.join(terrain_stats, "fid", "left"), n_pixels="coalesce(n_pixels, 0)"
    )


def basin_terrain(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise elevation, flow accumulation and aspect for all twelve basin levels in one pass over the rasters.

    Writes ``basin_terrain``, partitioned by basin level.
    """
    stat_columns = ("dem_min", "dem_max", "dem_mean", "dem_stddev", "accum_mean")
    basins = _with_terrain(
        Tables(spark, source), "layer = 'basin'", ["dem", "accum"], *stat_columns
    )
    stored = Store(spark, output).write_layer(
        "basin_terrain", basins, partition_by=["basin_level"]
    )
    return stored.selectExpr(
        "fid", "basin_level", "hybas_id", "n_pixels", *stat_columns, "aspect_mean"
    )


def river_terrain(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the mean flow accumulation and aspect of the pixels each river crosses. Writes ``river_terrain``."""
    rivers = _with_terrain(
        Tables(spark, source), _RIVERS_FILTER, ["accum"], "accum_mean"
    )
    stored = Store(spark, output).write_layer("river_terrain", rivers)
    return stored.selectExpr("fid", "n_pixels", "accum_mean", "aspect_mean")


def river_map(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Simplify large rivers, buffer them by size class, dissolve the buffers and erase them from the level-1 basins.

    Writes each stage: ``rivers_simplified``, ``river_bands`` and ``basins_cut_by_rivers``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    rivers = tables.valid(
        "world_layers", _min_upstream_area_filter(500), "fid", "upland_skm"
    )
    simplified = store.write_layer(
        "rivers_simplified", with_shape(rivers, "geo_simplify_by_area(geom, 1)")
    )
    buffered = with_shape(
        simplified, buffer("geom", f"0.005D * {_size_class_expr(100)}")
    )
    dissolved_buffers = store.write_layer("river_bands", dissolve_parts(buffered))
    basins = tables.valid("world_layers", "layer = 'basin' AND basin_level = 1")
    difference = erase(
        basins.selectExpr("*", "geo_area(geom) AS area_before"),
        dissolved_buffers,
        "fid",
    )
    stored = store.write_layer("basins_cut_by_rivers", difference)
    return stored.selectExpr("fid", "area_before", "cut_area", "geo_wkt(geom) AS wkt")


def river_buffer_scales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Buffer and dissolve large rivers at two map scales, with the buffer distance based on upstream area.

    Writes the polygon layer ``river_bands_by_scale``.
    """
    rivers = Tables(spark, source).valid(
        "world_layers", _min_upstream_area_filter(1000), "fid", "upland_skm"
    )
    rivers_by_scale = explode_range(
        rivers, "unit_width", "0.005", "0.010", Decimal("0.005")
    )
    dissolved_buffers = buffer_dissolve(
        rivers_by_scale,
        f"double({_size_class_expr(1000)} * unit_width)",
        "fid",
        ["unit_width"],
    ).selectExpr(
        "cast(unit_width AS decimal(4, 3)) AS unit_width",
        "first_key AS first_fid",
        "n_features AS n_rivers",
        "geom",
        "bbox",
    )
    stored = Store(spark, output).write_layer("river_bands_by_scale", dissolved_buffers)
    return stored.selectExpr(
        "unit_width",
        "first_fid",
        "n_rivers",
        "geo_area(geom) AS area",
        "geo_wkt(geom) AS wkt",
    )


def rivers_by_subunit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split rivers at country borders, keeping river and country attributes. Writes the layer ``rivers_by_subunit``."""
    tables = Tables(spark, source)
    rivers = tables.valid("world_layers", _RIVERS_FILTER).withColumnRenamed(
        "fid", "river_fid"
    )
    subunits = tables.valid(
        "admin_areas",
        "layer = 'subunit'",
        "fid AS subunit_fid",
        "name",
        "iso_a2",
        "adm0_a3",
    )
    stored = Store(spark, output).write_layer(
        "rivers_by_subunit", add_row_number(overlay(rivers, subunits), "fid")
    )
    return stored.selectExpr(
        "river_fid",
        "subunit_fid",
        "iso_a2",
        "upland_skm",
        "ord_clas",
        "geo_length(geom) AS clipped_length",
        "geo_wkt(geom) AS wkt",
    )


def basins_without_rivers(spark: SparkSession, source: str) -> DataFrame:
    """Find the level-12 basins that intersect no river, which indicates dry land or gaps in the river layer."""
    tables = Tables(spark, source)
    basins = tables.valid(
        "world_layers", "layer = 'basin' AND basin_level = 12", "fid", "hybas_id"
    )
    unmatched_basins = spatial_anti_join(
        basins, tables.valid("world_layers", _RIVERS_FILTER), "fid"
    )
    return unmatched_basins.selectExpr("fid", "hybas_id", "geo_area(geom) AS area")


def river_ecoregions(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each river with the name of the intersecting ecoregion with the lowest fid, for map colouring."""
    tables = Tables(spark, source)
    ecoregions = tables.valid(
        "world_layers", "layer = 'ecoregion'", "fid AS ecoregion_fid", "eco_name"
    )
    return attributes(
        transfer_attributes(
            tables.valid("world_layers", _RIVERS_FILTER, "fid"), ecoregions, "fid"
        )
    )


def dissolve_rivers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Dissolve rivers by basin, by habitat class and by stream order, and count the connected components per group.

    Writes ``river_pieces``, simple lines that intersect only at their endpoints, partitioned by ``grouped_by``.
    """
    group_keys = ["grouped_by", "group_value"]
    rivers = Tables(spark, source).valid("world_layers", _RIVERS_FILTER)
    unpivoted = unpivot(
        rivers, ["geom", "bbox"], RIVER_GROUPINGS, *group_keys, "bigint"
    )
    noded_lines = Store(spark, output).write_layer(
        "river_pieces", node_lines(unpivoted, group_keys), partition_by=["grouped_by"]
    )
    counts = join_groups(
        aggregate(unpivoted, group_keys, "count(*) AS n_rivers"),
        count_networks(noded_lines, group_keys),
        group_keys,
    )
    return join_groups(
        merge_noded_lines(noded_lines, group_keys), counts, group_keys, "left"
    ).selectExpr(
        *group_keys, "n_rivers", "total_length", "n_networks", "geo_wkt(geom) AS wkt"
    )


def simplify_rivers(spark: SparkSession, source: str) -> DataFrame:
    """Simplify rivers with the Visvalingam-Whyatt algorithm at a coarse and a fine area threshold."""
    rivers = Tables(spark, source).valid("world_layers", _RIVERS_FILTER)
    rivers_by_threshold = rivers.selectExpr(
        "*",
        "geo_n_vertices(geom) AS n_before",
        "explode(array(1.0000, 0.0001)) AS threshold",
    )
    return with_shape(
        rivers_by_threshold,
        f"geo_multi(geo_simplify_by_area(geom, threshold), {LINES})",
    ).selectExpr(
        "fid",
        "threshold",
        "upland_skm",
        "n_before",
        "geo_n_vertices(geom) AS n_after",
        "geo_length(geom) AS simplified_length",
        "geo_wkt(geom) AS wkt",
    )


def basin_voronoi(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replace level-6 basins with the Voronoi cells of their centroids, for an abstract map. Writes ``basin_cells``."""
    basins = Tables(spark, source).valid(
        "world_layers", "layer = 'basin' AND basin_level = 6"
    )
    stored = Store(spark, output).write_layer(
        "basin_cells", voronoi_cells(shapes_to_points(basins, "geo_centroid(geom)"))
    )
    return stored.selectExpr(
        "fid",
        "hybas_id",
        "up_area",
        "x AS site_x",
        "y AS site_y",
        "geo_area(geom) AS cell_area",
        "geo_wkt(geom) AS wkt",
    )
