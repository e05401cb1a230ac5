"""Regular grids: generate cells, rasterize geometries, and convert cells back to polygons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions import planar
from geoloom.functions.geometry import POLYGONS
from geoloom.functions.sql import double
from geoloom.operators.layers import with_shape
from geoloom.operators.tables import aggregate
from geoloom.session import get_parallelism

ROWS_PER_BAND = 256
BLOCK_SIDE = 256


@dataclass(frozen=True)
class Grid:
    """A regular grid of rectangular cells.

    Cell (i, j) is the closed rectangle from (x0 + i*dx, y0 + j*dy) to (x0 + (i + 1)*dx, y0 + (j + 1)*dy).
    ``dy`` is negative if rows run from north to south. A grid without ``columns`` and ``rows`` is unbounded.
    """

    x0: float
    y0: float
    dx: float
    dy: float
    columns: range | None = None
    rows: range | None = None

    def column(self, x: str) -> str:
        return f"int(floor(({x} - {double(self.x0)}) / {double(self.dx)}))"

    def row(self, y: str) -> str:
        return f"int(floor(({y} - {double(self.y0)}) / {double(self.dy)}))"

    def x(self, i: str) -> str:
        return f"({double(self.x0)} + ({i}) * {double(self.dx)})"

    def y(self, j: str) -> str:
        return f"({double(self.y0)} + ({j}) * {double(self.dy)})"

    def box(self, i: str, j: str) -> str:
        """Return a SQL expression for the bounding box of a cell."""
        return planar.segment_bbox(
            self.x(i), self.y(j), self.x(f"{i} + 1"), self.y(f"{j} + 1")
        )

    def within(self, other: Grid) -> Grid:
        """Convert this grid, defined in cell units of ``other``, to the coordinate system of ``other``."""
        x0 = other.x0 + self.x0 * other.dx
        y0 = other.y0 + self.y0 * other.dy
        return Grid(
            x0, y0, self.dx * other.dx, self.dy * other.dy, self.columns, self.rows
        )

    def holds(self, i: str, j: str) -> str:
        """Return a SQL predicate that checks whether a cell is within the grid's bounds."""
        bounds = ((i, self.columns), (j, self.rows))
        return (
            " AND ".join(
                f"{index} BETWEEN {span[0]} AND {span[-1]}"
                for index, span in bounds
                if span
            )
            or "true"
        )


WORLD_GRID = Grid(0, 0, 0.2, 0.2, columns=range(-900, 900), rows=range(-450, 450))


def generate_cells(spark: SparkSession, grid: Grid) -> DataFrame:
    """Generate ``i`` and ``j`` for every cell of a bounded grid."""
    width = len(grid.columns)
    cell_ids = spark.range(width * len(grid.rows))
    return cell_ids.selectExpr(
        f"int(id % {width}) + {grid.columns[0]} AS i",
        f"int(id div {width}) + {grid.rows[0]} AS j",
    )


def explode_cell_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each range from ``i_first, j_first`` to ``i_last, j_last`` into one row per cell ``i, j``.

    Grid rows are repartitioned across all tasks before being exploded, so a large range does not skew a single task.
    """
    rows = ranges.filter("i_first <= i_last AND j_first <= j_last").selectExpr(
        "* EXCEPT (j_first, j_last)", "explode(sequence(j_first, j_last)) AS j"
    )
    return explode_runs(rows.repartition(get_parallelism(ranges), "j", "i_first"))


def cells_to_layer(cells: DataFrame, grid: Grid) -> DataFrame:
    """Convert cells ``i, j`` to a layer of rectangles."""
    return cells.selectExpr(
        "*",
        f"geo_rectangle({grid.box('i', 'j')}) AS geom",
        f"{grid.box('i', 'j')} AS bbox",
    )


def cell_runs(
    layer: DataFrame, grid: Grid, by_centre: bool = False, margin: float = 0
) -> DataFrame:
    """Rasterize each geometry to runs ``j, i_first, i_last`` of intersecting cells, keeping its attributes.

    With ``by_centre``, the geometry must intersect the cell's centre. The cost scales with a geometry's perimeter,
    not its area. ``margin`` pads every cell and must be smaller than a cell.
    """
    runs = rasterize_to_runs(
        layer,
        [double(value) for value in (grid.x0, grid.y0, grid.dx, grid.dy)],
        by_centre,
        margin,
    )
    if grid.columns:
        runs = runs.selectExpr(
            "* EXCEPT (i_first, i_last)",
            f"greatest(i_first, {grid.columns[0]}) AS i_first",
            f"least(i_last, {grid.columns[-1]}) AS i_last",
        )
    return runs.filter(f"i_first <= i_last AND {grid.holds('i_first', 'j')}")


def rasterize_to_runs(
    layer: DataFrame,
    grid_exprs: Sequence[str],
    by_centre: bool = False,
    margin: float = 0,
) -> DataFrame:
    """Compute :func:`cell_runs` for the grid rows spanned by ``bbox``, given x0, y0, dx and dy as SQL expressions."""
    row_bounds = ", ".join(
        f"int(floor((bbox.{bound} - {grid_exprs[1]}) / {grid_exprs[3]}))"
        for bound in ("ymin", "ymax")
    )
    bands = layer.filter("bbox IS NOT NULL").selectExpr(
        "*",
        f"explode(sequence(least({row_bounds}) - 1, greatest({row_bounds}) + 1, {ROWS_PER_BAND})) AS _band",
    )
    grid_spec = f"struct({', '.join(grid_exprs)}, {double(margin)})"
    runs_expr = f"geo_cell_runs(geom, {grid_spec}, _band, _band + {ROWS_PER_BAND - 1}, {by_centre})"
    return bands.selectExpr("* EXCEPT (geom, bbox, _band)", f"inline({runs_expr})")


def explode_runs(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per cell, with column index ``i``."""
    return runs.selectExpr(
        "* EXCEPT (i_first, i_last)", "explode(sequence(i_first, i_last)) AS i"
    )


def find_intersecting_cells(layer: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per geometry and cell ``i, j`` that it intersects, including on the cell's boundary."""
    return explode_runs(cell_runs(layer, grid))


def find_cells_within_distance(
    layer: DataFrame, grid: Grid, distance: float
) -> DataFrame:
    """Return one row per geometry and cell ``i, j`` within ``distance``. Meant for geometries spanning a few cells."""
    search_bbox = planar.expand_bbox("bbox", double(2 * distance))
    search_areas = with_shape(
        layer.selectExpr("*", "geom AS _near"), f"geo_rectangle({search_bbox})"
    )
    distance_expr = f"geo_distance(_near, geo_rectangle({grid.box('i', 'j')}))"
    return (
        find_intersecting_cells(search_areas, grid)
        .filter(f"{distance_expr} <= {double(distance)}")
        .drop("_near")
    )


def cells_to_runs(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run-length encode each group's distinct cells ``i, j``. Each window partition contains at most one grid row."""
    run_id = f"i - row_number() OVER (PARTITION BY {', '.join([*by, 'j'])} ORDER BY i)"
    labelled = cells.selectExpr("*", f"{run_id} AS _run")
    return aggregate(
        labelled, [*by, "j", "_run"], "min(i) AS i_first", "max(i) AS i_last"
    ).drop("_run")


def runs_to_layer(runs: DataFrame, grid: Grid) -> DataFrame:
    """Convert runs to a layer of rectangles."""
    bbox = planar.segment_bbox(
        grid.x("i_first"), grid.y("j"), grid.x("i_last + 1"), grid.y("j + 1")
    )
    return runs.selectExpr(
        "* EXCEPT (j, i_first, i_last)",
        f"geo_rectangle({bbox}) AS geom",
        f"{bbox} AS bbox",
    )


def dissolve_runs(runs: DataFrame, by: Sequence[str], grid: Grid) -> DataFrame:
    """Dissolve each group's cells into one geometry, adding ``n_cells`` and ``n_outline_edges``.

    Cells are merged block by block in integer coordinates, so the union and both counts are exact.
    """
    rectangle_expr = (
        f"geo_rectangle({planar.box('i_first', 'j', 'i_last + 1', 'j + 1')})"
    )
    block_expr = (
        f"struct(floor(i_first / {BLOCK_SIDE}), floor(j / {BLOCK_SIDE})) AS _block"
    )
    union_expr = (
        f"geo_multi(geo_union_all(sort_array(collect_list(geom))), {POLYGONS}) AS geom"
    )
    rectangles = runs.selectExpr(*by, block_expr, f"{rectangle_expr} AS geom")
    dissolved = aggregate(
        aggregate(rectangles, [*by, "_block"], union_expr), by, union_expr
    )
    with_counts = dissolved.selectExpr(
        "*",
        "bigint(geo_area(geom)) AS n_cells",
        "bigint(geo_length(geom)) AS n_outline_edges",
    )
    return with_shape(
        with_counts,
        f"geo_affine(geom, {', '.join(map(double, (grid.dx, grid.dy, grid.x0, grid.y0)))})",
    )
