"""Operators for rasters stored as DataFrames.

*Strips* are sections of scan lines: ``raster, py, px0`` and a ``cells`` array, where null means nodata. They include
the GRID_COLUMNS, or only ``pixel_size`` if they are aligned to a global raster grid.
*Pixels* have one row each: ``px, py, value``. Joins shuffle whole strips and explode them afterwards. They use
sort-merge join hints because Spark underestimates the size of exploded rows and might otherwise broadcast them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geoloom.functions.planar import box, circular_mean
from geoloom.functions.projections import WGS84_SRID
from geoloom.functions.sql import double, evaluate_once, is_in, quote
from geoloom.functions.text import nan_to_null
from geoloom.operators.grids import Grid, cell_runs, rasterize_to_runs
from geoloom.operators.skew import join_back
from geoloom.operators.spatial_join import box_join
from geoloom.operators.tables import aggregate, columns_except, union_all
from geoloom.session import materialize

WEST, NORTH = -180, 90
CHUNK_SIZE = 64
# The north-west corner of pixel (0, 0), and the pixel size.
GRID_COLUMNS = ("origin_x", "origin_y", "pixel_width", "pixel_height")

# A raster without strips has no pixels, so any grid works for it.
_PLACEHOLDER_GRID = Grid(WEST, NORTH, 1, -1)
_STATISTICS = {
    "count": "count",
    "sum": "sum",
    "min": "min",
    "max": "max",
    "mean": "avg",
    "stddev": "stddev_pop",
}


def raster_grid(pixel_size: float) -> Grid:
    """Return the global raster grid, with the north-west corner of pixel (0, 0) at (-180, 90)."""
    return Grid(WEST, NORTH, pixel_size, -pixel_size)


def grid_columns(grid: Grid) -> list[str]:
    """Return select expressions for the GRID_COLUMNS."""
    return [
        f"{double(value)} AS {name}"
        for name, value in zip(GRID_COLUMNS, (grid.x0, grid.y0, grid.dx, -grid.dy))
    ]


def with_grid(strips: DataFrame) -> DataFrame:
    """Add the GRID_COLUMNS if they are missing, using the global grid for ``pixel_size``."""
    if GRID_COLUMNS[0] in strips.columns:
        return strips
    values = (double(WEST), double(NORTH), "pixel_size", "pixel_size")
    return strips.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in zip(GRID_COLUMNS, values))
    )


def get_raster_grids(strips: DataFrame, rasters: Sequence[str]) -> dict[str, Grid]:
    """Return the grid of each named raster that has strips. Raise ValueError if a raster has multiple grids."""
    min_max_exprs = (
        f"{func}(struct({', '.join(GRID_COLUMNS)})) AS {func}"
        for func in ("min", "max")
    )
    selected_strips = with_grid(strips.filter(is_in("raster", rasters)))
    grids = {}
    for raster, min_grid, max_grid in aggregate(
        selected_strips, ["raster"], *min_max_exprs
    ).collect():
        if min_grid != max_grid:
            raise ValueError(
                f"Raster {raster} has origins and pixel sizes from {min_grid[:]} to {max_grid[:]}"
            )
        grids[raster] = Grid(
            min_grid.origin_x,
            min_grid.origin_y,
            min_grid.pixel_width,
            -min_grid.pixel_height,
        )
    return grids


def get_grid_for_raster(strips: DataFrame, raster: str) -> Grid:
    """Return a raster's grid, or a placeholder if it has no strips."""
    return get_raster_grids(strips, [raster]).get(raster, _PLACEHOLDER_GRID)


def describe_rasters(strips: DataFrame) -> DataFrame:
    """Return each raster's origin, ``pixel_size``, ``bbox`` and ``srid``. Fails if a raster mixes pixel sizes."""
    extent = box(
        f"{WEST} + min(px0) * min(pixel_size)",
        f"{NORTH} - (max(py) + 1) * min(pixel_size)",
        f"{WEST} + max(px0 + size(cells)) * min(pixel_size)",
        f"{NORTH} - min(py) * min(pixel_size)",
    )
    mixed_size_error = (
        "raise_error(concat('Raster ', raster, ' has several pixel sizes'))"
    )
    return aggregate(
        strips,
        ["raster"],
        f"double({WEST}) AS origin_x",
        f"double({NORTH}) AS origin_y",
        f"IF(min(pixel_size) = max(pixel_size), min(pixel_size), {mixed_size_error}) AS pixel_size",
        f"{extent} AS bbox",
        f"{WGS84_SRID} AS srid",
    )


def require_disjoint(strips: DataFrame) -> None:
    """Raise ValueError if distinct strips of a raster overlap. Each window partition holds one scan line."""
    spans = strips.filter("size(cells) > 0").selectExpr(
        "raster", "py", "px0", "px0 + size(cells) AS stop", "hash(cells)"
    )
    next_start = "lead(px0) OVER (PARTITION BY raster, py ORDER BY px0) AS px"
    overlaps = (
        spans.distinct()
        .selectExpr("raster", "py", "stop", next_start)
        .filter("px < stop")
        .drop("stop")
        .take(3)
    )
    if overlaps:
        raise ValueError(
            f"Pixels occur twice, for example: {[row.asDict() for row in overlaps]}"
        )


def deduplicate_strips(strips: DataFrame) -> DataFrame:
    """Deduplicate strips by raster and start position."""
    return strips.dropDuplicates(["raster", "py", "px0"])


def explode_pixels(strips: DataFrame) -> DataFrame:
    """Explode strips into one row per pixel, including nodata, and keep the other columns."""
    exploded = strips.selectExpr(
        "* EXCEPT (cells)", "posexplode(cells) AS (_offset, _cell)"
    )
    return exploded.selectExpr(
        "* EXCEPT (px0, _offset, _cell)",
        "px0 + _offset AS px",
        "double(_cell) AS value",
    )


def with_chunk(pixels: DataFrame) -> DataFrame:
    """Add each pixel's ``_chunk`` index within its scan line and its ``_bit`` mask within that chunk."""
    return pixels.selectExpr(
        "*",
        f"{_chunk('px')} AS _chunk",
        f"shiftleft(1L, int(pmod(px, {CHUNK_SIZE}))) AS _bit",
    )


def pack_pixels(
    pixels: DataFrame,
    group_keys: Sequence[str] = (),
    extra_cols: Sequence[str] = (),
    scattered: bool = False,
) -> DataFrame:
    """Collect ``px``, ``value`` and ``extra_cols`` into a sorted ``_pixels`` array per group, ``py`` and ``_chunk``.

    Set ``scattered`` if a chunk's pixels span many partitions. Map-side aggregation then gains nothing and is skipped.
    """
    chunk_keys = [*group_keys, "py", "_chunk"]
    fields = ", ".join(["px", "value", *extra_cols])
    # Spark sorts fastest when the leading key distinguishes the groups.
    keyed = with_chunk(pixels).selectExpr(
        "*", f"hash({', '.join(chunk_keys)}) AS _lead"
    )
    partitioned = keyed.repartition("_lead") if scattered else keyed
    grouped = aggregate(
        partitioned, ["_lead", *chunk_keys], f"collect_list(struct({fields})) AS _all"
    )
    return grouped.selectExpr(*chunk_keys, evaluate_once("sort_array(_all)", "_pixels"))


def assemble_strips(pixels: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Build a strip (``group_keys``, ``py``, ``px0``, ``cells``) from each run of distinct, adjacent pixels in a chunk.

    Accepts either individual pixels or the output of :func:`pack_pixels`.
    """
    packed = pixels if "_pixels" in pixels.columns else pack_pixels(pixels, group_keys)
    chunks = packed.selectExpr(
        *group_keys, "py", "_pixels.px AS _px", "_pixels.value AS _values"
    )
    run_boundaries = "filter(sequence(0, size(_px)), _k -> NOT get(_px, _k) - get(_px, _k - 1) <=> 1)"
    run = "struct(_px[_cuts[_k - 1]] AS px0, slice(_values, _cuts[_k - 1] + 1, _cuts[_k] - _cuts[_k - 1]) AS cells)"
    runs = f"inline(transform(sequence(1, size(_cuts) - 1), _k -> {run}))"
    return chunks.selectExpr("*", evaluate_once(run_boundaries, "_cuts")).selectExpr(
        *group_keys, "py", runs
    )


def sample_raster(points: DataFrame, strips: DataFrame, grid: Grid) -> DataFrame:
    """Add ``px``, ``py`` and ``value`` of the pixel containing each point. ``strips`` must hold a single raster."""
    indexed_points = points.selectExpr(
        "*", f"{grid.column('x')} AS px", f"{grid.row('y')} AS py"
    )
    chunks = aggregate(
        _explode_strip_chunks(strips),
        ["py", "_chunk"],
        "collect_list(struct(px0, cells)) AS _strips",
    )
    joined = join_back(
        indexed_points.selectExpr("*", f"{_chunk('px')} AS _chunk"),
        chunks,
        ["py", "_chunk"],
    )
    value_expr = "double(array_max(transform(_strips, _strip -> get(_strip.cells, px - _strip.px0))))"
    return joined.selectExpr("* EXCEPT (_chunk, _strips)", f"{value_expr} AS value")


def clip_raster(strips: DataFrame, grid: Grid, polygons: DataFrame) -> DataFrame:
    """Return one raster's distinct pixels whose centres intersect a polygon. Polygons are rasterized to bitmasks."""
    runs = _explode_run_chunks(
        cell_runs(polygons.selectExpr("geom", "bbox"), grid, by_centre=True)
    )
    first_bit = f"greatest(i_first - _chunk * {CHUNK_SIZE}, 0)"
    last_bit = f"least(i_last - _chunk * {CHUNK_SIZE}, {CHUNK_SIZE - 1})"
    run_mask = f"shiftleft(-1L, {first_bit}) & shiftrightunsigned(-1L, {CHUNK_SIZE - 1} - {last_bit})"
    masks = aggregate(runs, ["py", "_chunk"], f"bit_or({run_mask}) AS _mask")
    pixels = explode_pixels(
        _explode_strip_chunks(strips).join(masks.hint("merge"), ["py", "_chunk"])
    )
    clipped = pixels.filter(
        f"{_chunk('px')} = _chunk AND bit_get(_mask, pmod(px, {CHUNK_SIZE})) = 1"
    )
    return clipped.selectExpr("px", "py", "value")


def zonal_statistics(
    zones: DataFrame,
    keys: Sequence[str],
    strips: DataFrame,
    linear: Sequence[str] = (),
    circular: Sequence[str] = (),
    margin: float = 0,
) -> DataFrame:
    """Aggregate the pixels whose bounds, expanded by ``margin``, intersect each zone. Rasters on one grid share a join.

    A ``linear`` raster r yields ``r_count``, ``r_sum``, ``r_min``, ``r_max``, ``r_mean`` and ``r_stddev``. A
    ``circular`` raster holds angles in degrees and yields the circular mean ``r_mean``. Nodata is ignored, and zones
    without pixels are omitted.
    """
    grids = get_raster_grids(strips, [*linear, *circular])
    geometries = zones.selectExpr(*keys, "geom", "bbox")
    zone_values = [
        _extract_zone_values(
            geometries,
            strips.filter(
                strips["raster"].isin([r for r in grids if grids[r] == grid])
            ),
            grid,
            margin,
        )
        for grid in dict.fromkeys(grids.values()) or [_PLACEHOLDER_GRID]
    ]
    value_exprs = {
        raster: f"IF(raster = {quote(raster)}, value, NULL)"
        for raster in (*linear, *circular)
    }
    agg_exprs = [
        f"{circular_mean(value_exprs[raster])} AS {raster}_mean" for raster in circular
    ]
    for raster in linear:
        agg_exprs += [
            f"{func}({value_exprs[raster]}) AS {raster}_{name}"
            for name, func in _STATISTICS.items()
        ]
    return aggregate(union_all(*zone_values), keys, *agg_exprs)


def join_zones_to_pixels(zones: DataFrame, strips: DataFrame) -> DataFrame:
    """Join zone attributes to ``raster``, ``px``, ``py`` and ``value`` of every intersecting pixel, including nodata.

    Supports any number of rasters, each on its own grid. A zone is rasterized only for those whose extent it intersects.
    """
    x_template = "origin_x + ({}) * pixel_width"
    y_template = "origin_y - ({}) * pixel_height"
    extent = box(
        x_template.format("min(px0)"),
        y_template.format("max(py) + 1"),
        x_template.format("max(px0 + size(cells))"),
        y_template.format("min(py)"),
    )
    extents = materialize(
        aggregate(with_grid(strips), ["raster", *GRID_COLUMNS], f"{extent} AS bbox")
    )
    clipped_bbox = box(
        "bbox.xmin",
        "greatest(bbox.ymin, other_bbox.ymin)",
        "bbox.xmax",
        "least(bbox.ymax, other_bbox.ymax)",
    )
    joined = box_join(zones, extents).selectExpr(
        "* EXCEPT (bbox, other_bbox)", f"{clipped_bbox} AS bbox"
    )
    runs = rasterize_to_runs(
        joined, ["origin_x", "origin_y", "pixel_width", "(-pixel_height)"]
    ).drop(*GRID_COLUMNS)
    pixels = _join_runs_to_pixels(runs, strips, ["raster"])
    return pixels.select(
        *columns_except(zones, "geom", "bbox"), "raster", "px", "py", "value"
    )


def _extract_zone_values(
    zones: DataFrame, strips: DataFrame, grid: Grid, margin: float
) -> DataFrame:
    """Join zone attributes to the ``raster`` and ``value`` of every intersecting pixel, excluding nodata."""
    return _join_runs_to_pixels(cell_runs(zones, grid, margin=margin), strips).filter(
        f"{nan_to_null('value')} IS NOT NULL"
    )


def _join_runs_to_pixels(
    runs: DataFrame, strips: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    candidates = _explode_run_chunks(runs).join(
        _explode_strip_chunks(strips).hint("merge"), [*join_keys, "py", "_chunk"]
    )
    first = "greatest(i_first, px0)"
    last = "least(i_last, px0 + size(cells) - 1)"
    # A run and a strip may share several chunks. To avoid duplicates, emit the overlap only in its first chunk.
    overlap_cells = candidates.filter(
        f"{first} <= {last} AND {_chunk(first)} = _chunk"
    ).selectExpr(
        "* EXCEPT (cells)",
        f"posexplode(slice(cells, {first} - px0 + 1, {last} - {first} + 1)) AS (_offset, _cell)",
    )
    return overlap_cells.selectExpr(
        "*", f"{first} + _offset AS px", "double(_cell) AS value"
    )


def _chunk(px: str) -> str:
    return f"int(floor(({px}) / {CHUNK_SIZE}))"


def _explode_strip_chunks(strips: DataFrame) -> DataFrame:
    """Deduplicate strips and emit one row for each scan line chunk that a strip overlaps."""
    deduplicated = deduplicate_strips(
        strips.filter("size(cells) > 0").selectExpr("raster", "py", "px0", "cells")
    )
    return deduplicated.selectExpr(
        "*",
        f"explode(sequence({_chunk('px0')}, {_chunk('px0 + size(cells) - 1')})) AS _chunk",
    )


def _explode_run_chunks(runs: DataFrame) -> DataFrame:
    chunks = f"explode(sequence({_chunk('i_first')}, {_chunk('i_last')})) AS _chunk"
    return runs.selectExpr("* EXCEPT (j)", "j AS py", chunks)
