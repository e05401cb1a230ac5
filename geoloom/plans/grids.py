"""Jobs that build grids over the world or an extract, and convert areas to grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions import planar
from geoloom.functions.geometry import circle
from geoloom.functions.projections import MERCATOR, MERCATOR_SRID
from geoloom.functions.sql import double
from geoloom.operators import grids
from geoloom.operators.grids import WORLD_GRID, Grid
from geoloom.operators.layers import point_layer, with_shape
from geoloom.operators.rasters import zonal_statistics
from geoloom.operators.tables import aggregate, union_all
from geoloom.plans.boundaries import LABELLED_AREAS_FILTER
from geoloom.session import materialize
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

HECTARE_GRID = Grid(0, 0, 100, 100)
CORNER_GRID_DEGREES = 0.001
RING_DEGREES = 0.1
TOUCH_TOLERANCE_DEGREES = 1e-9

_CELL_COLUMNS = ("i AS cell_i", "j AS cell_j")


def cells_without_rivers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the land cells of the world grid that intersect no river. Writes the polygon layer ``dry_cells``."""
    tables = Tables(spark, source)
    land_cells = grids.find_intersecting_cells(
        tables.valid("admin_areas", "layer = 'subunit'", "fid AS subunit_fid"),
        WORLD_GRID,
    )
    river_cells = grids.find_intersecting_cells(
        tables.valid("world_layers", "layer = 'river'", "bigint(NULL) AS subunit_fid"),
        WORLD_GRID,
    )
    cells = aggregate(
        union_all(land_cells, river_cells),
        ["i", "j"],
        "min(subunit_fid) AS subunit_fid",
        "every(subunit_fid IS NOT NULL) AS dry",
    )
    dry_cells = grids.cells_to_layer(cells.filter("dry").drop("dry"), WORLD_GRID)
    return (
        Store(spark, output)
        .write_layer("dry_cells", dry_cells)
        .selectExpr(*_CELL_COLUMNS, "subunit_fid")
    )


def land_cell_terrain(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the country, mean elevation and aspect of each land cell in the world grid, for gridded relief maps.

    Writes the polygon layer ``land_cells``.
    """
    tables = Tables(spark, source)
    subunit_cells = grids.find_intersecting_cells(
        tables.valid("admin_areas", "layer = 'subunit'", "fid"), WORLD_GRID
    )
    cell_assignments = materialize(
        aggregate(subunit_cells, ["i", "j"], "min(fid) AS subunit_fid")
    )
    land_cells = grids.cells_to_layer(cell_assignments, WORLD_GRID).selectExpr(
        *_CELL_COLUMNS, "subunit_fid", "geom", "bbox"
    )
    cell_keys = ["cell_i", "cell_j"]
    terrain_stats = zonal_statistics(
        land_cells, cell_keys, tables.read("raster_strips"), ["dem"], ["aspect"]
    )
    enriched = land_cells.join(
        terrain_stats.selectExpr(*cell_keys, "dem_mean", "aspect_mean"),
        cell_keys,
        "left",
    )
    stored = Store(spark, output).write_layer("land_cells", enriched)
    return stored.selectExpr(*cell_keys, "subunit_fid", "dem_mean", "aspect_mean")


def names_per_cell(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the place names in each cell of the world grid, ordered by scale rank (most important first).

    Writes ``world_grid``: every cell with its ``bbox``. Names are null for cells with no places.
    """
    places = point_layer(
        Tables(spark, source).located("places", "true", "fid", "name", "scalerank")
    )
    names_by_cell = aggregate(
        grids.find_intersecting_cells(places, WORLD_GRID),
        ["i", "j"],
        "count(*) AS n_places",
        "listagg(name, ',') WITHIN GROUP (ORDER BY scalerank NULLS LAST, fid) AS place_names",
    )
    all_cells = grids.generate_cells(spark, WORLD_GRID).join(
        names_by_cell, ["i", "j"], "left"
    )
    stored = Store(spark, output).write(
        "world_grid", all_cells.selectExpr("*", f"{WORLD_GRID.box('i', 'j')} AS bbox")
    )
    return stored.filter("n_places > 0").selectExpr(
        *_CELL_COLUMNS, "n_places", "place_names"
    )


def place_ring_cells(spark: SparkSession, source: str) -> DataFrame:
    """For each place name, list the world grid cells that intersect its point ('0') or 0.1-degree buffer ('01')."""
    places = Tables(spark, source).located("places", "true", "name").distinct()
    places_by_radius = places.selectExpr(
        "*", "explode(array('0', '01')) AS radius_label"
    )
    shapes = with_shape(
        places_by_radius,
        f"IF(radius_label = '0', geo_point(x, y), {circle('x', 'y', double(RING_DEGREES))})",
    )
    return (
        grids.find_cells_within_distance(shapes, WORLD_GRID, TOUCH_TOLERANCE_DEGREES)
        .selectExpr("name", "radius_label", *_CELL_COLUMNS)
        .distinct()
    )


def extent_grid_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a 100-metre grid over each extract's polygons and count the polygons that intersect each cell.

    Writes the polygon layer ``extract_grid``.
    """
    grid = HECTARE_GRID
    cell_keys = ["extract_name", "i", "j"]
    polygons = Tables(spark, source).valid(
        "map_features", "layer = 'polygons'", "extract_name"
    )
    cell_ranges = aggregate(
        polygons,
        ["extract_name"],
        f"{grid.column('min(bbox.xmin)')} AS i_first",
        f"{grid.column('max(bbox.xmax)')} AS i_last",
        f"{grid.row('min(bbox.ymin)')} AS j_first",
        f"{grid.row('max(bbox.ymax)')} AS j_last",
    )
    counts = aggregate(
        grids.find_intersecting_cells(polygons, grid),
        cell_keys,
        "count(*) AS n_polygons",
    )
    all_cells = (
        grids.explode_cell_ranges(cell_ranges)
        .join(counts, cell_keys, "left")
        .fillna(0, ["n_polygons"])
    )
    stored = Store(spark, output).write_layer(
        "extract_grid", grids.cells_to_layer(all_cells, grid), MERCATOR_SRID
    )
    return stored.selectExpr("extract_name", *_CELL_COLUMNS, "n_polygons")


def corner_grid(spark: SparkSession, source: str) -> DataFrame:
    """Build a 0.001-degree grid over each extract's polygons, anchored at the south-west corner of their extent."""
    cell_size = double(CORNER_GRID_DEGREES)
    extents = aggregate(
        Tables(spark, source).valid("map_features", "layer = 'polygons'"),
        ["extract_name"],
        f"{MERCATOR.inverse('min(bbox.xmin)', 'min(bbox.ymin)')} AS origin",
        f"{MERCATOR.inverse('max(bbox.xmax)', 'max(bbox.ymax)')} AS opposite",
    )
    cell_ranges = extents.selectExpr(
        "extract_name",
        "origin",
        "1 AS i_first",
        f"int(round((opposite.x - origin.x) / {cell_size})) AS i_last",
        "1 AS j_first",
        f"int(round((opposite.y - origin.y) / {cell_size})) AS j_last",
    )
    west = f"origin.x + {cell_size} * (i - 1)"
    south = f"origin.y + {cell_size} * (j - 1)"
    cell_bbox = planar.box(
        west, south, f"origin.x + {cell_size} * i", f"origin.y + {cell_size} * j"
    )
    return grids.explode_cell_ranges(cell_ranges).selectExpr(
        "extract_name",
        "i AS grid_col",
        "j AS grid_row",
        f"{west} AS x_min",
        f"{south} AS y_min",
        f"geo_wkt(geo_rectangle({cell_bbox})) AS wkt",
    )


def _write_gridded_areas(
    store: Store, layer_name: str, tables: Tables, cell_runs: DataFrame
) -> DataFrame:
    """Dissolve each area's cell runs into one geometry and write it with all of the area's attributes."""
    gridded_areas = (
        tables.read("admin_areas")
        .drop("wkb_geometry")
        .join(grids.dissolve_runs(cell_runs, ["fid"], WORLD_GRID), "fid")
    )
    return store.write_layer(layer_name, gridded_areas).selectExpr(
        "fid",
        "layer",
        "name",
        "n_cells",
        "geo_n_members(geom) AS n_polygons",
        "n_outline_edges",
        "geo_wkt(geom) AS wkt",
    )


def gridify_shared(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert each area to the union of the world grid cells it intersects, so adjacent areas overlap.

    Writes the polygon layer ``areas_as_cells``.
    """
    tables = Tables(spark, source)
    cell_runs = grids.cell_runs(
        tables.valid("admin_areas", LABELLED_AREAS_FILTER, "fid"), WORLD_GRID
    )
    return _write_gridded_areas(
        Store(spark, output), "areas_as_cells", tables, cell_runs
    )


def gridify_exclusive(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign each world grid cell to at most one country and one county, then dissolve the cells by area.

    A cell is assigned to the intersecting area with the lowest fid. Writes ``owned_cells`` and
    ``areas_as_owned_cells``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    area_cells = grids.find_intersecting_cells(
        tables.valid("admin_areas", "layer IN ('subunit', 'county')", "fid", "layer"),
        WORLD_GRID,
    )
    cell_assignments = aggregate(area_cells, ["layer", "i", "j"], "min(fid) AS fid")
    stored_cells = store.write_layer(
        "owned_cells", grids.cells_to_layer(cell_assignments, WORLD_GRID)
    )
    return _write_gridded_areas(
        store,
        "areas_as_owned_cells",
        tables,
        grids.cells_to_runs(stored_cells, ["fid"]),
    )
