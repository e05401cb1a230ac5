"""Jobs that derive shaded relief, drainage and line elevations from the elevation raster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.geometry import POLYGONS
from geoloom.functions.projections import MERCATOR_SRID
from geoloom.functions.text import nan_to_null
from geoloom.functions.vertices import densify
from geoloom.operators import rasters
from geoloom.operators.dissolve import dissolve, dissolve_parts
from geoloom.operators.grids import (
    Grid,
    find_intersecting_cells,
    runs_to_layer,
    cells_to_runs,
)
from geoloom.operators.layers import explode_vertices, reproject, with_shape
from geoloom.operators.ranking import add_row_number
from geoloom.operators.redrawing import drape
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, union_all
from geoloom.operators.terrain import compute_flow_accumulation, hillshade
from geoloom.plans.rasters import georeference_columns
from geoloom.session import run_concurrently, materialize
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

METRES_PER_DEGREE = 111_120
TOUCH_TOLERANCE_DEGREES = 1e-9
MAX_SEGMENT_DEGREES = 0.2


def _read_elevation_pixels(tables: Tables) -> tuple[DataFrame, Grid]:
    strips = tables.strips("dem")
    return rasters.explode_pixels(
        rasters.deduplicate_strips(strips)
    ), rasters.get_grid_for_raster(strips, "dem")


def basin_hillshade(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the hillshade and vectorize it into one polygon per level-8 basin and shade, with its mean aspect.

    Writes the polygon layer ``basin_hillshade``, with all basin attributes and a sequential ``fid``.
    """
    tables = Tables(spark, source)
    zone_keys = ["basin_fid", "shade"]
    pixels, grid = _read_elevation_pixels(tables)
    level8_basins = tables.valid("world_layers", "layer = 'basin' AND basin_level = 8")
    basins = materialize(level8_basins.withColumnRenamed("fid", "basin_fid"))
    shades = hillshade(pixels, METRES_PER_DEGREE * grid.dx).selectExpr(
        "px AS i", "py AS j", "shade"
    )
    cells = find_intersecting_cells(
        basins.select("basin_fid", "geom", "bbox"), grid
    ).join(shades.hint("merge"), ["i", "j"])
    dissolved = dissolve(
        runs_to_layer(cells_to_runs(cells, zone_keys), grid), zone_keys
    ).selectExpr(*zone_keys, "geom AS squares")
    clipped = with_shape(
        dissolved.join(basins, "basin_fid"),
        f"geo_multi(geo_intersection(squares, geom), {POLYGONS})",
    )
    zones = add_row_number(clipped.filter("geo_area(geom) > 0").drop("squares"), "fid")
    strips = tables.strips("aspect")
    aspect_stats = rasters.zonal_statistics(
        zones, zone_keys, strips, circular=["aspect"], margin=TOUCH_TOLERANCE_DEGREES
    )
    stored = Store(spark, output).write_layer(
        "basin_hillshade", zones.join(aspect_stats, zone_keys, "left")
    )
    return stored.selectExpr(
        *zone_keys,
        "hybas_id",
        "geo_area(geom) AS area",
        "aspect_mean",
        "geo_wkt(geom) AS wkt",
    )


def ocean_drainage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute sea-floor flow accumulation and drainage basins, with the mean depth and accumulation of each basin.

    Writes the raster ``ocean_flow`` and the layer ``ocean_basins``, with one row per connected polygon of a basin.
    """
    store = Store(spark, output)
    sink_keys = ["sink_px", "sink_py"]
    pixels, grid = _read_elevation_pixels(Tables(spark, source))
    flow = compute_flow_accumulation(pixels.filter("value < 0")).selectExpr(
        "* EXCEPT (sink)", "sink.px AS sink_px", "sink.py AS sink_py"
    )
    basin_stats = materialize(
        aggregate(
            flow,
            sink_keys,
            "count(*) AS basin_pixels",
            "avg(value) AS dem_mean",
            "avg(accum) AS accum_mean",
        )
    )

    def write_basins() -> None:
        run_polygons = runs_to_layer(
            cells_to_runs(flow.selectExpr(*sink_keys, "px AS i", "py AS j"), sink_keys),
            grid,
        )
        store.write_layer(
            "ocean_basins",
            join_back(
                dissolve_parts(run_polygons, sink_keys),
                basin_stats,
                sink_keys,
                sample_from=flow,
            ),
        )

    raster = flow.selectExpr(
        "px", "py", *sink_keys, "accum", *georeference_columns(grid)
    )
    stored, _ = run_concurrently(
        spark, lambda: store.write("ocean_flow", raster), write_basins
    )
    return join_back(
        stored.select("px", "py", *sink_keys, "accum"), basin_stats, sink_keys
    )


def terrain_lines_3d(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build 3-D Mercator lines from contours at their elevation and from rivers and railroads draped over the terrain.

    Missing elevations default to 0. Lines are densified to segments of at most 0.2 degrees before reprojection, and
    the Z of each new vertex is interpolated from the segment's endpoints. Writes ``terrain_lines``, excluding lines
    that reach a pole, and returns the vertices read back from it.
    """
    tables = Tables(spark, source)
    strips = tables.strips("dem")
    contours = tables.valid("world_layers", "layer = 'contour'")
    rivers_and_railroads = tables.valid(
        "world_layers", "layer IN ('river', 'railroad')"
    )
    lines_3d = union_all(
        with_shape(contours, f"geo_with_z(geom, coalesce({nan_to_null('elev')}, 0))"),
        drape(
            rivers_and_railroads,
            "fid",
            strips,
            rasters.get_grid_for_raster(strips, "dem"),
        ),
    )
    projected = reproject(
        with_shape(lines_3d, densify("geom", MAX_SEGMENT_DEGREES)), MERCATOR_SRID
    )
    stored = Store(spark, output).write_layer(
        "terrain_lines", projected.filter("geom IS NOT NULL"), MERCATOR_SRID
    )
    return explode_vertices(stored, "xyz").select(
        "fid", "member_no", "vertex_no", "layer", "x", "y", "z"
    )
