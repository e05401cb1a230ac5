"""Cubic B-spline resampling between a raster's native *fine* grid and a *coarse* grid with the same origin.

Each fine pixel maps to a 4x4 neighbourhood of coarse pixels, its *taps*. On each axis, taps are indexed relative to the
*base*: the last coarse pixel whose centre is at or before the fine pixel's centre.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from geoloom.functions.sql import double
from geoloom.functions.text import nan_to_null
from geoloom.operators.rasters import deduplicate_strips, explode_pixels
from geoloom.operators.tables import aggregate

_TAP_OFFSETS = (-1, 0, 1, 2)
_TAPS = list(product(_TAP_OFFSETS, _TAP_OFFSETS))


def smooth(strips: DataFrame, factor: int) -> DataFrame:
    """Return one raster's pixels smoothed by downsampling and then upsampling. This also fills gaps near valid data."""
    strips = deduplicate_strips(strips)
    return upsample(downsample(explode_pixels(strips), factor), strips, factor)


def downsample(pixels: DataFrame, factor: int) -> DataFrame:
    """Downsample by ``factor`` using a weighted mean of the surrounding valid pixels. Only partial sums are shuffled."""
    valid_pixels = pixels.filter(f"{nan_to_null('value')} IS NOT NULL")
    taps = valid_pixels.selectExpr(
        "*",
        f"explode(array{_TAP_OFFSETS}) AS step_x",
        f"explode(array{_TAP_OFFSETS}) AS step_y",
    )
    weighted = taps.selectExpr(
        f"{_base_index_expr('px', factor)} + step_x AS coarse_x",
        f"{_base_index_expr('py', factor)} + step_y AS coarse_y",
        f"{_weight('px', 'step_x', factor)} * {_weight('py', 'step_y', factor)} AS weight",
        "value",
    )
    means = aggregate(
        weighted.filter("weight > 0"),
        ["coarse_x", "coarse_y"],
        "sum(weight * value) / sum(weight)",
    )
    return means.toDF("px", "py", "value")


def upsample(coarse_pixels: DataFrame, strips: DataFrame, factor: int) -> DataFrame:
    """Interpolate each pixel of the strips as the weighted mean of its taps, or null if no tap has a value."""
    spans = _stretches(strips, factor).join(
        _collect_taps_by_base(coarse_pixels).hint("merge"), ["base_x", "base_y"], "left"
    )
    pixels = spans.selectExpr("*", "explode(sequence(first_px, last_px)) AS px")
    weighted = pixels.selectExpr(
        "*",
        *(
            f"{_weight('px', tap_offset, factor)} AS across{tap_offset + 1}"
            for tap_offset in _TAP_OFFSETS
        ),
        *(
            f"{_weight('py', tap_offset, factor)} AS down{tap_offset + 1}"
            for tap_offset in _TAP_OFFSETS
        ),
    )
    terms = [
        (f"across{dx + 1} * down{dy + 1}", f"tap{tap_index}")
        for tap_index, (dx, dy) in enumerate(_TAPS)
    ]
    weighted_sum = " + ".join(f"coalesce({weight} * {tap}, 0)" for weight, tap in terms)
    total_weight = " + ".join(
        f"IF({tap} IS NULL, 0, {weight})" for weight, tap in terms
    )
    return weighted.selectExpr(
        "px", "py", f"try_divide({weighted_sum}, {total_weight}) AS value"
    )


def _collect_taps_by_base(coarse_pixels: DataFrame) -> DataFrame:
    """Return one row per base, with the surrounding coarse pixel values pivoted into ``tap0`` to ``tap15``."""
    stack_args = ", ".join(
        f"{tap_index}, px - {dx}, py - {dy}" for tap_index, (dx, dy) in enumerate(_TAPS)
    )
    stacked = coarse_pixels.selectExpr(
        "value", f"stack({len(_TAPS)}, {stack_args}) AS (tap, base_x, base_y)"
    )
    pivot_exprs = (
        f"max(IF(tap = {tap_index}, value, NULL)) AS tap{tap_index}"
        for tap_index in range(len(_TAPS))
    )
    return aggregate(stacked, ["base_x", "base_y"], *pivot_exprs)


def _stretches(strips: DataFrame, factor: int) -> DataFrame:
    """Split strips into ranges of pixels (``first_px`` to ``last_px``) that share the same base."""
    spans = strips.filter("size(cells) > 0").selectExpr(
        "py", "px0", "px0 + size(cells) - 1 AS px1"
    )
    exploded = spans.selectExpr(
        "*",
        f"explode(sequence({_base_index_expr('px0', factor)}, {_base_index_expr('px1', factor)})) AS base_x",
    )
    start = f"base_x * {factor} + {factor // 2}"
    return exploded.selectExpr(
        "py",
        "base_x",
        f"{_base_index_expr('py', factor)} AS base_y",
        f"greatest(px0, {start}) AS first_px",
        f"least(px1, {start} + {factor - 1}) AS last_px",
    )


def _base_index_expr(index: str, factor: int) -> str:
    return f"int(floor(({index} - {factor // 2}) / {factor}))"


def _weight(index: str, tap_offset: int | str, factor: int) -> str:
    """Build an expression for a fine pixel's tap weight on one axis. Weights are periodic, so it uses a lookup table."""
    offsets_from_base = [
        (phase + factor // 2 + 0.5) / factor - 0.5 for phase in range(factor)
    ]
    lookup_table = ", ".join(
        double(_cubic_spline_weight(abs(offset - tap)))
        for offset in offsets_from_base
        for tap in _TAP_OFFSETS
    )
    return f"array({lookup_table})[pmod({index} - {factor // 2}, {factor}) * {len(_TAP_OFFSETS)} + {tap_offset} + 1]"


def _cubic_spline_weight(distance: float) -> float:
    return (
        (4 - 6 * distance**2 + 3 * distance**3) / 6
        if distance < 1
        else max(2 - distance, 0) ** 3 / 6
    )
