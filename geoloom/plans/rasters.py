"""Jobs that process the elevation, aspect, flow and population rasters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.geometry import POLYGONS, register
from geoloom.functions.projections import WGS84_SRID
from geoloom.functions.sql import double, quote
from geoloom.functions.text import nan_to_null
from geoloom.operators import rasters
from geoloom.operators.bands import Levels, ExplicitLevels, band_patches
from geoloom.operators.dissolve import dissolve, dissolve_parts, gather_parts
from geoloom.operators.grids import Grid
from geoloom.operators.isolines import contour_lines
from geoloom.operators.regridding import regrid
from geoloom.operators.resampling import smooth
from geoloom.operators.spatial_join import overlay
from geoloom.operators.tables import aggregate, join_groups, union_all
from geoloom.session import run_concurrently, materialize
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

SMOOTHING_FACTOR = 10
QUANTILE_ACCURACY = 10_000
DENSITY_LEVELS = Levels(step=100, lowest=0, highest=10)
ELEVATION_LEVELS = Levels(step=1000)
CONTOUR_METRES = (-2000, -200, 0, 100, 250, 500, 1000, 1750)
REGRIDDED_RASTERS = ("dem", "population")
REGRIDDING_KERNELS = ("nearest", "bilinear", "cubic_spline")


def georeference_columns(grid: Grid, first_px: int = 0, first_py: int = 0) -> list[str]:
    """Return expressions that georeference a raster: its first pixel's north-west corner, pixel size and SRID."""
    return [
        f"{grid.x(str(first_px))} AS origin_x",
        f"{grid.y(str(first_py))} AS origin_y",
        f"{double(grid.dx)} AS pixel_size",
        f"{WGS84_SRID} AS srid",
    ]


def raster_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest raster scan lines as one row per pixel.

    Fails before writing anything if a raster has mixed pixel sizes or duplicate pixels. Writes ``pixels``,
    partitioned by raster, and ``raster_catalog`` with each raster's origin, pixel size, extent and SRID.
    """
    store = Store(spark, output)
    scan_lines = Tables(spark, source).read("raster_strips")
    catalog, _ = run_concurrently(
        spark,
        lambda: materialize(rasters.describe_rasters(scan_lines)),
        lambda: rasters.require_disjoint(scan_lines),
    )
    pixels = rasters.explode_pixels(rasters.deduplicate_strips(scan_lines)).selectExpr(
        "raster",
        "px",
        "py",
        "file_name",
        f"{rasters.WEST} + (px + 0.5D) * pixel_size AS x",
        f"{rasters.NORTH} - (py + 0.5D) * pixel_size AS y",
        "value AS pixel_value",
    )
    stored, _ = run_concurrently(
        spark,
        lambda: store.write("pixels", pixels, ["raster"]),
        lambda: store.write("raster_catalog", catalog),
    )
    return stored.selectExpr(*pixels.columns)


def raster_quartiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles of every raster with a quantile sketch, for use as class breaks for map colours."""
    pixels = rasters.explode_pixels(
        rasters.deduplicate_strips(Tables(spark, source).read("raster_strips"))
    )
    summary = aggregate(
        pixels.filter(f"{nan_to_null('value')} IS NOT NULL"),
        ["raster"],
        "count(*) AS n_pixels",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"percentile_approx(value, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS breaks",
    )
    return summary.selectExpr(
        "* EXCEPT (breaks)", "breaks[0] AS q1", "breaks[1] AS q2", "breaks[2] AS q3"
    )


def clip_raster(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clip the elevation raster to the top-level basins and crop its grid to the clipped extent.

    Writes ``dem_clipped`` with its new origin, width and height.
    """
    tables = Tables(spark, source)
    strips = tables.strips("dem")
    grid = rasters.get_grid_for_raster(strips, "dem")
    basins = tables.valid("world_layers", "layer = 'basin' AND basin_level = 1")
    pixels = materialize(rasters.clip_raster(strips, grid, basins))
    bounds = pixels.selectExpr(
        "min(px)", "min(py)", "max(px) - min(px) + 1", "max(py) - min(py) + 1"
    ).first()
    first_px, first_py, width, height = (bound or 0 for bound in bounds)
    cropped = pixels.selectExpr(
        "px",
        "py",
        f"px - ({first_px}) AS crop_px",
        f"py - ({first_py}) AS crop_py",
        "value AS pixel_value",
    )
    georeferenced = cropped.selectExpr(
        "*",
        *georeference_columns(grid, first_px, first_py),
        f"{width} AS width",
        f"{height} AS height",
    )
    return (
        Store(spark, output)
        .write("dem_clipped", georeferenced)
        .selectExpr(*cropped.columns)
    )


def _write_smoothed_population(tables: Tables, store: Store) -> tuple[DataFrame, Grid]:
    strips = tables.strips("population")
    grid = rasters.get_grid_for_raster(strips, "population")
    pixels = smooth(strips, SMOOTHING_FACTOR).selectExpr(
        "*", *georeference_columns(grid)
    )
    return store.write("population_smoothed", pixels), grid


def smooth_population(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Smooth the population raster by downsampling 10x, then upsampling to its grid. Writes ``population_smoothed``."""
    pixels, _ = _write_smoothed_population(Tables(spark, source), Store(spark, output))
    return pixels.selectExpr("px", "py", "value AS smoothed")


def population_bands(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Smooth the population raster and polygonize it into density bands with breaks at 100, 200, ... 1,000.

    Writes ``population_smoothed`` and the layer ``population_bands``, which has one row per connected polygon.
    """
    store = Store(spark, output)
    pixels, grid = _write_smoothed_population(Tables(spark, source), store)
    bands = dissolve_parts(band_patches(pixels, grid, DENSITY_LEVELS), ["band"])
    stored = store.write_layer(
        "population_bands",
        bands.selectExpr(*DENSITY_LEVELS.limits("band"), "geom", "bbox"),
    )
    multipart_bands = gather_parts(
        stored, ["amin", "amax"], "sum(geo_area(geom)) AS area"
    )
    return multipart_bands.selectExpr("amin", "amax", "area", "geo_wkt(geom) AS wkt")


def elevation_bands_by_subunit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Polygonize the elevation raster into 1,000-metre bands and clip them by country. Writes ``elevation_bands``.

    Bands are clipped as small patches and dissolved afterwards, so no geometry spans a continent.
    """
    tables = Tables(spark, source)
    strips = tables.strips("dem")
    pixels = rasters.explode_pixels(rasters.deduplicate_strips(strips))
    patches = materialize(
        band_patches(
            pixels, rasters.get_grid_for_raster(strips, "dem"), ELEVATION_LEVELS
        )
    )
    clipped = overlay(
        patches, tables.repaired("admin_areas", "layer = 'subunit'", "fid"), POLYGONS
    )
    bands = dissolve(clipped, ["fid", "band"]).selectExpr(
        "fid", *ELEVATION_LEVELS.limits("band"), "geom", "bbox"
    )
    subunits = (
        tables.read("admin_areas").filter("layer = 'subunit'").drop("wkb_geometry")
    )
    stored = Store(spark, output).write_layer(
        "elevation_bands", join_groups(bands, subunits, ["fid"], "left")
    )
    return stored.selectExpr(
        "fid", "amin", "amax", "name", "geo_area(geom) AS area", "geo_wkt(geom) AS wkt"
    )


def regrid_rasters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    target: Grid = Grid(0.3, 0.05, 2.5, 0.4),
) -> DataFrame:
    """Resample the elevation and population rasters to a different pixel size and origin, using three kernels.

    ``target`` is in each raster's pixel units. Writes ``regridded``: strips with their grids, partitioned by
    raster and kernel. Returns one row per raster and target pixel ``tx, ty``, with one column per kernel.
    """
    tables, results = Tables(spark, source), []
    for raster in REGRIDDED_RASTERS:
        strips = tables.strips(raster)
        grid = rasters.get_grid_for_raster(strips, raster)
        for kernel in REGRIDDING_KERNELS:
            metadata_exprs = (
                f"{quote(raster)} AS raster",
                f"{quote(kernel)} AS kernel",
                f"{WGS84_SRID} AS srid",
            )
            results.append(
                regrid(strips, grid, target.within(grid), kernel).selectExpr(
                    "*", *metadata_exprs
                )
            )
    stored = Store(spark, output).write(
        "regridded", union_all(*results), ["raster", "kernel"]
    )
    pivot_exprs = (
        f"max(IF(kernel = {quote(kernel)}, value, NULL)) AS {kernel}"
        for kernel in REGRIDDING_KERNELS
    )
    pixels = rasters.explode_pixels(stored).withColumnsRenamed({"px": "tx", "py": "ty"})
    return aggregate(pixels, ["raster", "tx", "ty"], *pivot_exprs)


def write_contour_map(
    store: Store,
    strips: DataFrame,
    grid: Grid,
    levels: Sequence[float],
    srid: int = WGS84_SRID,
) -> DataFrame:
    """Contour a raster at any ascending levels. Writes and returns ``contour_lines``, and writes ``contour_bands``.

    Bands are the connected polygons between those levels. Their ``amin`` and ``amax`` are null where unbounded.
    """
    register(store.spark)
    pixels, levels = rasters.explode_pixels(
        rasters.deduplicate_strips(strips)
    ), ExplicitLevels(levels)

    def write_bands() -> None:
        bands = dissolve_parts(band_patches(pixels, grid, levels), ["band"])
        store.write_layer(
            "contour_bands",
            bands.selectExpr(*levels.limits("band"), "geom", "bbox"),
            srid,
        )

    def write_lines() -> DataFrame:
        return store.write_layer(
            "contour_lines", contour_lines(pixels, grid, levels), srid
        )

    return run_concurrently(store.spark, write_lines, write_bands)[0]


def trace_contour_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Contour the elevation raster at unevenly spaced levels, producing complete lines and the bands between them.

    Writes ``contour_lines`` and ``contour_bands``. See :func:`geoloom.operators.isolines.contour_lines` for the result.
    """
    strips = Tables(spark, source).strips("dem")
    lines = write_contour_map(
        Store(spark, output),
        strips,
        rasters.get_grid_for_raster(strips, "dem"),
        CONTOUR_METRES,
    )
    geometry_exprs = ("geo_length(geom) AS line_length", "geo_wkt(geom) AS wkt")
    return lines.selectExpr(
        "int(elev) AS elev",
        "px",
        "py",
        "heading",
        "n_crossings",
        "is_closed",
        *geometry_exprs,
    )
