"""Contour band (isoband) polygons from a raster, computed with marching squares."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from geoloom.functions.geometry import POLYGONS, position
from geoloom.functions.sql import double, let
from geoloom.functions.text import nan_to_null
from geoloom.operators.grids import Grid
from geoloom.operators.layers import with_shape
from geoloom.operators.tables import aggregate
from geoloom.session import get_shuffle_partitions

BLOCK = 32

# A square's corners in ring order, as (value column, dx, dy). Offsets are relative to its top-left pixel.
CORNERS = (("_nw", 0, 0), ("_ne", 1, 0), ("_se", 1, 1), ("_sw", 0, 1))


@dataclass(frozen=True)
class Levels:
    """Contour levels at multiples of ``step``. Band n covers the interval ``[n * step, (n + 1) * step)``.

    The ``lowest`` and ``highest`` bands, if given, are open-ended and also include all values beyond them.
    """

    step: int
    lowest: int | None = None
    highest: int | None = None

    def band(self, value: str) -> str:
        """Return SQL for the index of the band containing ``value``."""
        lowest, highest = (
            "NULL" if band is None else band for band in (self.lowest, self.highest)
        )
        return (
            f"int(least(greatest(floor({value} / {self.step}), {lowest}), {highest}))"
        )

    def floor(self, band: str) -> str:
        """Return SQL for the lower bound of ``band``."""
        return f"({band}) * {self.step}"

    def limits(self, band: str) -> list[str]:
        """Return select expressions for the band bounds ``amin`` and ``amax``, which are null when unbounded."""
        lowest, highest = (
            "NULL" if band is None else band for band in (self.lowest, self.highest)
        )
        return [
            f"IF({band} <=> {lowest}, NULL, {band} * {self.step}) AS amin",
            f"IF({band} <=> {highest}, NULL, ({band} + 1) * {self.step}) AS amax",
        ]


@dataclass(frozen=True)
class ExplicitLevels:
    """Arbitrary contour levels in ascending order.

    Band n contains the values at or above exactly n levels, so the first and last bands are open-ended.
    """

    values: Sequence[float]

    def __post_init__(self):
        if not self.values or not all(
            low < high for low, high in pairwise([-math.inf, *self.values, math.inf])
        ):
            raise ValueError(f"Levels must be finite and ascend, unlike {self.values}")

    def band(self, value: str) -> str:
        """Return SQL that finds the index of the band containing ``value`` by binary search."""

        def bisect(low: int, high: int) -> str:
            if low == high:
                return str(low)
            mid = (low + high) // 2
            return f"IF({value} < {double(self.values[mid])}, {bisect(low, mid)}, {bisect(mid + 1, high)})"

        return bisect(0, len(self.values))

    def floor(self, band: str) -> str:
        """Return SQL for the lower bound of ``band``, which is null for the lowest band."""
        return f"get(array({', '.join(map(double, self.values))}), {band} - 1)"

    def limits(self, band: str) -> list[str]:
        """Return select expressions for the band bounds ``amin`` and ``amax``, which are null when unbounded."""
        return [f"{self.floor(band)} AS amin", f"{self.floor(f'{band} + 1')} AS amax"]


def band_patches(
    pixels: DataFrame, grid: Grid, levels: Levels | ExplicitLevels
) -> DataFrame:
    """Return a layer of polygons per ``band`` and raster block. Dissolve it to get complete bands.

    Every square of four adjacent pixel centres with data is included. Edge crossings are linearly interpolated, and
    a saddle's high corners are connected if the mean of all corners is at or above the level. Pixels are shuffled
    once to partition them by block; all later aggregations stay within a block.
    """
    squares = banded_squares(pixels, levels)
    banded = squares.selectExpr(
        "*", "_low = _high AS _plain", "explode(sequence(_low, _high)) AS band"
    )

    # Merge consecutive squares that lie entirely within one band into a single rectangle (gaps and islands).
    run_id = "_sx - row_number() OVER (PARTITION BY _bx, _by, band, _sy, _plain ORDER BY _sx)"
    square = _row_rectangle(grid, "_sx", "_sx")
    above_lower = (
        f"IF(band = _low, {square}, {_clip_at_or_above(grid, levels.floor('band'))})"
    )
    above_upper = _clip_at_or_above(grid, levels.floor("band + 1"))
    piece = let(
        f"IF(band = _high, _region, geo_difference(_region, {above_upper}))",
        _region=above_lower,
    )
    pieces = aggregate(
        banded.selectExpr(
            "*", f"{run_id} AS _run", f"IF(_plain, NULL, {piece}) AS _piece"
        ),
        ["_bx", "_by", "band", "_sy", "_plain", "_run"],
        f"IF(_plain, array({_row_rectangle(grid, 'min(_sx)', 'max(_sx)')}), collect_list(_piece)) AS _pieces",
    )
    blocks = aggregate(
        pieces,
        ["_bx", "_by", "band"],
        "sort_array(flatten(collect_list(_pieces))) AS _pieces",
    )
    patches = with_shape(blocks, f"geo_multi(geo_union_mosaic(_pieces), {POLYGONS})")
    return patches.filter("bbox IS NOT NULL").selectExpr("band", "geom", "bbox")


def banded_squares(pixels: DataFrame, levels: Levels | ExplicitLevels) -> DataFrame:
    """Return the squares with data at all four corners, partitioned by block ``_bx, _by``.

    Each row is keyed by its top-left pixel ``_sx, _sy`` and holds the CORNERS values, plus the band indices ``_low``
    and ``_high`` of their minimum and maximum.
    """
    block_exprs = (
        f"explode(sequence(floor((p{a} - 1) / {BLOCK}), floor(p{a} / {BLOCK}))) AS _b{a}"
        for a in "xy"
    )
    block_pixels = pixels.filter(f"{nan_to_null('value')} IS NOT NULL").selectExpr(
        "px", "py", "value", *block_exprs
    )
    corners = (
        block_pixels.repartition(get_shuffle_partitions(pixels), "_bx", "_by")
        .selectExpr(
            "*",
            "explode(array(px - 1, px)) AS _sx",
            "explode(array(py - 1, py)) AS _sy",
        )
        .filter(f"floor(_sx / {BLOCK}) = _bx AND floor(_sy / {BLOCK}) = _by")
    )
    values = (
        f"max(IF(px = _sx + {dx} AND py = _sy + {dy}, value, NULL)) AS {name}"
        for name, dx, dy in CORNERS
    )
    squares = aggregate(
        corners, ["_bx", "_by", "_sx", "_sy"], "count(*) AS _corners", *values
    )
    values = ", ".join(name for name, _, _ in CORNERS)
    return squares.filter(f"_corners = {len(CORNERS)}").selectExpr(
        "*",
        f"{levels.band(f'least({values})')} AS _low",
        f"{levels.band(f'greatest({values})')} AS _high",
    )


def _row_rectangle(grid: Grid, first_x: str, last_x: str) -> str:
    """Return SQL for the rectangle covering a row of squares.

    It has a vertex at every pixel so that its edges match those of the rows above and below.
    """
    upper, lower = (
        position(grid.x("_px + 0.5D"), grid.y(f"_sy + {offset}"))
        for offset in ("0.5D", "1.5D")
    )
    top_edge = f"transform(sequence({first_x}, {last_x} + 1), _px -> {upper})"
    bottom_edge = f"transform(sequence({last_x} + 1, {first_x}), _px -> {lower})"
    return let(
        "geo_polygon(concat(_ring, slice(_ring, 1, 1)))",
        _ring=f"concat({top_edge}, {bottom_edge})",
    )


def _clip_at_or_above(grid: Grid, level: str) -> str:
    """Return SQL that clips a square to the region at or above ``level``.

    Each high corner contributes its own position and the crossings on its two edges. The region is the convex hull
    of these points, except in a disconnected saddle, where each high corner gets a separate hull.
    """

    def point_at(dx: int | str, dy: int | str) -> str:
        return position(grid.x(f"_sx + 0.5D + {dx}"), grid.y(f"_sy + 0.5D + {dy}"))

    def interpolate(*edge: tuple[str, int, int]) -> str:
        # Always interpolate in ascending pixel order so that both squares sharing an edge get the same point.
        (start, dx, dy), (end, end_dx, _) = sorted(edge, key=lambda corner: corner[1:])
        fraction = f"(_level - {start}) / ({end} - {start})"
        return point_at(fraction, dy) if dx != end_dx else point_at(dx, fraction)

    fans = []
    for k, corner in enumerate(CORNERS):
        adjacent = (CORNERS[k - 1], CORNERS[(k + 1) % len(CORNERS)])
        ends = [
            f"IF({other[0]} < _level, {interpolate(corner, other)}, {point_at(*other[1:])})"
            for other in adjacent
        ]
        fans.append(
            f"IF({corner[0]} >= _level, array({point_at(*corner[1:])}, {', '.join(ends)}), array())"
        )
    is_disconnected = """(_nw >= _level) = (_se >= _level) AND (_ne >= _level) = (_sw >= _level)
        AND (_nw + _ne + _se + _sw) / 4 < _level"""
    hulls = f"transform(IF({is_disconnected}, _fans, array(flatten(_fans))), _fan -> geo_hull_of(_fan))"
    return let(
        f"geo_collect({hulls}, {POLYGONS})",
        _level=f"double({level})",
        _fans=f"array({', '.join(fans)})",
    )
