"""Extract complete contour lines from a raster using marching squares.

An *edge* (``side`` in the SQL) connects two adjacent pixel centres. Edge IDs sort by the row of the northern or
western pixel, then by its column, then east before south. Segments are oriented with higher values consistently on
one side, so each edge has at most one incoming and one outgoing segment. Lines are therefore chained by edge ID,
without comparing coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoloom.functions.geometry import position
from geoloom.operators.bands import CORNERS, Levels, ExplicitLevels, banded_squares
from geoloom.operators.components import connected_components
from geoloom.operators.grids import Grid
from geoloom.operators.tables import aggregate, union_all
from geoloom.session import materialize

_ARC_COLUMNS = ("src", "dst", "least", "geom")
_CHAINS_EXPR = f"geo_chain(collect_list(struct({', '.join(_ARC_COLUMNS)}))) AS _chains"
_COLUMN_OFFSET = 2**31


def contour_lines(
    pixels: DataFrame, grid: Grid, levels: Levels | ExplicitLevels
) -> DataFrame:
    """Return a layer with one row per level ``elev`` and complete contour line of positive length.

    Squares and saddles are handled as in :func:`geoloom.operators.bands.band_patches`, so the lines match the band
    boundaries. A line has one vertex per edge crossed, even if vertices coincide, and ``n_crossings`` counts them.
    ``is_closed`` marks loops. Each line is identified by its minimum edge ID, decoded into ``px``, ``py`` and
    ``heading`` ('E' or 'S').

    Segments are chained within each block without an extra shuffle. Only open arcs are then merged using connected
    components, so a task holds either a block or a single line.
    """
    segments = _build_segments(banded_squares(pixels, levels), grid, levels)
    arcs = materialize(
        aggregate(segments, ["_bx", "_by", "elev"], _CHAINS_EXPR).selectExpr(
            "elev", "inline(_chains)"
        )
    )
    endpoint_exprs = (
        f"struct(elev, {endpoint} AS side) AS {endpoint}" for endpoint in ("src", "dst")
    )
    open_arcs = arcs.filter("src <> dst")
    labelled_arcs = open_arcs.selectExpr("*", "struct(elev, src AS side) AS node").join(
        connected_components(open_arcs.selectExpr(*endpoint_exprs)), "node"
    )
    merged_arcs = aggregate(
        labelled_arcs, ["elev", "component"], _CHAINS_EXPR
    ).selectExpr("elev", "inline(_chains)")
    lines = union_all(arcs.filter("src = dst"), merged_arcs).filter(
        "geo_length(geom) > 0"
    )
    return lines.selectExpr(
        "elev",
        f"int((shiftright(least, 1) & {2**32 - 1}) - {_COLUMN_OFFSET}) AS px",
        "int(shiftright(least, 33)) AS py",
        "IF(least & 1 = 0, 'E', 'S') AS heading",
        "geo_n_vertices(geom) - bigint(src = dst) AS n_crossings",
        "src = dst AS is_closed",
        "geom",
        "geo_bounds(geom) AS bbox",
    )


def _build_segments(
    squares: DataFrame, grid: Grid, levels: Levels | ExplicitLevels
) -> DataFrame:
    """Return one row per contour segment.

    Edge k runs from corner k to the next corner. A segment starts on each edge that crosses the level from high to low.
    """
    crossed_squares = squares.filter("_low < _high").selectExpr(
        "*", "explode(sequence(_low + 1, _high)) AS _band"
    )
    crossed_squares = crossed_squares.selectExpr(
        "*", f"double({levels.floor('_band')}) AS elev"
    )
    is_high = [f"{name} >= elev" for name, _, _ in CORNERS] * 2
    is_centre_high = f"({' + '.join(name for name, _, _ in CORNERS)}) / 4 >= elev"
    exit_edges_expr = ", ".join(
        f"""CASE WHEN NOT {is_high[k]} OR {is_high[k + 1]} THEN NULL
            WHEN {is_high[k + 2]} AND ({is_high[k + 3]} OR {is_centre_high}) THEN {(k + 1) % 4}
            WHEN {is_high[k + 3]} THEN {(k + 2) % 4} ELSE {(k + 3) % 4} END"""
        for k in range(4)
    )
    edges = f"array({', '.join(_edge_crossing_expr(grid, CORNERS[k], CORNERS[(k + 1) % 4]) for k in range(4))}) AS _sides"
    edge_pairs = crossed_squares.selectExpr(
        "_bx",
        "_by",
        "elev",
        edges,
        f"posexplode(array({exit_edges_expr})) AS (_from, _to)",
    )
    return edge_pairs.filter("_to IS NOT NULL").selectExpr(
        "* EXCEPT (_sides, _from, _to)",
        "_sides[_from].side AS src",
        "_sides[_to].side AS dst",
        "least(_sides[_from].side, _sides[_to].side) AS least",
        "geo_line(array(_sides[_from].at, _sides[_to].at)) AS geom",
    )


def _edge_crossing_expr(grid: Grid, *corners: tuple[str, int, int]) -> str:
    """Build a SQL struct with the ID of the edge between two corners and the interpolated contour crossing."""
    (start, dx, dy), (end, end_dx, _) = sorted(corners, key=lambda corner: corner[1:])
    is_south = dx == end_dx
    fraction = f"try_divide(elev - {start}, {end} - {start})"
    edge_id = (
        f"(_sy + {dy}) * {2**33} + (_sx + {dx + _COLUMN_OFFSET}) * 2 + {int(is_south)}"
    )
    x_offset, y_offset = (dx, fraction) if is_south else (fraction, dy)
    crossing = position(
        grid.x(f"_sx + 0.5D + {x_offset}"), grid.y(f"_sy + 0.5D + {y_offset}")
    )
    return f"struct({edge_id} AS side, {crossing} AS at)"
