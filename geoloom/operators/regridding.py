"""Raster resampling to an arbitrary pixel width, height and origin.

Kernels are separable, so scan lines are convolved first, then columns. The cost per pixel is the sum of the kernel's
width and height rather than their product. Weighted values and weights are summed separately to normalize for nodata.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from geoloom.functions.sql import double
from geoloom.functions.text import nan_to_null
from geoloom.operators.grids import Grid
from geoloom.operators.rasters import assemble_strips, explode_pixels, grid_columns
from geoloom.operators.tables import aggregate
from geoloom.session import get_shuffle_partitions

BLOCK = 128
MAX_SOURCE_PIXELS_PER_BLOCK = 1_000_000
# Position differences below this fraction of a pixel are treated as rounding error.
ROUNDING_TOLERANCE = 1e-9


class ResamplingKernel(NamedTuple):
    """A kernel's support radius in source pixels and its weight at a distance, both given the target pixel size."""

    reach: Callable[[float], float]
    weight: Callable[[str, float], str]


def _overlap_weight(distance: str, size: float) -> str:
    return f"least({double((size + 1) / 2)} - {distance}, {double(min(size, 1))})"


def _bilinear_weight(distance: str, size: float) -> str:
    return f"1 - {distance} / {double(max(size, 1))}"


def _cubic_spline_weight(distance: str, size: float) -> str:
    t = f"({distance} / {double(max(size, 1))})"
    return f"IF({t} < 1, 4 - 6 * {t} * {t} + 3 * {t} * {t} * {t}, (2 - {t}) * (2 - {t}) * (2 - {t})) / 6"


KERNELS = {
    "nearest": ResamplingKernel(
        lambda size: 0.5 + 3 * ROUNDING_TOLERANCE,
        lambda distance, size: "double(_holds)",
    ),
    "average": ResamplingKernel(lambda size: (size + 1) / 2, _overlap_weight),
    "bilinear": ResamplingKernel(lambda size: max(size, 1), _bilinear_weight),
    "cubic_spline": ResamplingKernel(
        lambda size: 2 * max(size, 1), _cubic_spline_weight
    ),
}


def regrid(
    strips: DataFrame, source: Grid, target: Grid, kernel: str = "bilinear"
) -> DataFrame:
    """Resample one raster's strips to the target grid and add its grid columns. Duplicate strips are ignored.

    A target pixel is emitted if its centre lies in a source pixel, including nodata. The 'nearest' kernel copies that
    pixel's value. The other KERNELS take a weighted mean of the surrounding data, or nodata if the total weight is zero.
    Their support scales with the target pixel size, so downsampling skips no source pixels.

    Strips are shuffled once, before exploding, to the target blocks they contribute to. If a block covers too many
    source pixels, it is also partitioned by scan line, and the much smaller partial sums are shuffled again.
    """
    if kernel not in KERNELS:
        raise ValueError(f"The kernel must be one of {', '.join(KERNELS)}")
    x_axis = _AxisMapping(
        (target.x0 - source.x0) / source.dx, target.dx / source.dx, KERNELS[kernel]
    )
    y_axis = _AxisMapping(
        (target.y0 - source.y0) / source.dy, target.dy / source.dy, KERNELS[kernel]
    )
    if not (x_axis.size > 0 and y_axis.size > 0):
        raise ValueError("The columns and rows of both grids must run the same way")

    block_keys = ["_bx", "_by"]
    fits_in_partition = (
        BLOCK**2 * x_axis.size * y_axis.size <= MAX_SOURCE_PIXELS_PER_BLOCK
    )
    partition_keys = block_keys if fits_in_partition else [*block_keys, "py"]
    partitioned = _split_strips_by_block(strips, x_axis, y_axis).repartition(
        get_shuffle_partitions(strips), *partition_keys
    )
    value_expr = "value" if kernel == "nearest" else nan_to_null("value")
    sums = explode_pixels(
        partitioned.dropDuplicates([*block_keys, "py", "px0"])
    ).selectExpr(
        *block_keys,
        "px",
        "py",
        f"{value_expr} AS _sum",
        f"double({value_expr} IS NOT NULL) AS _total",
        "true AS _covered",
    )
    sums = y_axis.convolve(x_axis.convolve(sums, "px", "_bx"), "py", "_by")
    means = sums.filter("_covered").selectExpr(
        *block_keys, "px", "py", "try_divide(_sum, _total) AS value"
    )
    return assemble_strips(means, block_keys).selectExpr(
        "py", "px0", "cells", *grid_columns(target)
    )


@dataclass(frozen=True)
class _AxisMapping:
    """The target grid's origin offset and pixel size along one axis, measured in source pixels."""

    offset: float
    size: float
    kernel: ResamplingKernel

    def centre(self, target_index: str) -> str:
        return (
            f"({double(self.offset)} + {double(self.size)} * ({target_index} + 0.5D))"
        )

    def targets(self, first: str, last: str) -> tuple[str, str]:
        """Return the first and last target pixel that a range of source pixels contributes to."""
        radius = self.kernel.reach(self.size)
        size = double(self.size)
        return (
            f"ceil(({first} + {double(0.5 - radius - self.offset)}) / {size} - 0.5D)",
            f"floor(({last} + {double(0.5 + radius - self.offset)}) / {size} - 0.5D)",
        )

    def sources(self, block: str) -> tuple[str, str]:
        """Return the first and last source pixel that may contribute to a target block."""
        radius = double(self.kernel.reach(self.size))
        first, last = (
            self.centre(f"{block} * {BLOCK} + {pixel_offset}")
            for pixel_offset in (0, BLOCK - 1)
        )
        return f"floor({first} - {radius})", f"floor({last} + {radius})"

    def convolve(self, sums: DataFrame, index_col: str, block: str) -> DataFrame:
        """Convolve each block's sums along this axis, mapping ``index_col`` from source to target pixel indices."""
        first, last = self.targets(index_col, index_col)
        target_indices = _span(
            f"greatest({first}, {block} * {BLOCK})",
            f"least({last}, {block} * {BLOCK} + {BLOCK - 1})",
        )
        centre = self.centre("_target")
        taps = sums.selectExpr("*", f"{target_indices} AS _target").selectExpr(
            f"* EXCEPT ({index_col})",
            f"int(_target) AS {index_col}",
            f"abs({index_col} + 0.5D - {centre}) AS _distance",
            f"floor({centre} + {double(ROUNDING_TOLERANCE)}) = {index_col} AS _holds",
        )
        in_support = (
            f"_distance < {double(self.kernel.reach(self.size) - ROUNDING_TOLERANCE)}"
        )
        weighted = taps.selectExpr(
            "*",
            f"IF({in_support}, {self.kernel.weight('_distance', self.size)}, 0) AS _weight",
        )
        return aggregate(
            weighted.filter("_weight > 0"),
            ["_bx", "_by", "px", "py"],
            "sum(_weight * _sum) AS _sum",
            "sum(_weight * _total) AS _total",
            "any(_covered AND _holds) AS _covered",
        )


def _split_strips_by_block(
    strips: DataFrame, x_axis: _AxisMapping, y_axis: _AxisMapping
) -> DataFrame:
    """Split strips into the slices that contribute to each target block ``_bx, _by``."""
    spans = strips.filter("size(cells) > 0").selectExpr(
        "py", "px0", "cells", "px0 + size(cells) - 1 AS _px1"
    )
    for block_col, bounds in (
        ("_bx", x_axis.targets("px0", "_px1")),
        ("_by", y_axis.targets("py", "py")),
    ):
        blocks = _span(*(f"floor({bound} / {BLOCK})" for bound in bounds))
        spans = spans.filter(" <= ".join(bounds)).selectExpr(
            "*", f"{blocks} AS {block_col}"
        )
    first, last = x_axis.sources("_bx")
    clipped = spans.selectExpr(
        "*",
        f"int(greatest(px0, {first})) AS _first",
        f"int(least(_px1, {last})) AS _last",
    )
    slice_expr = (
        "slice(cells, _first - px0 + 1, greatest(_last - _first + 1, 0)) AS cells"
    )
    return clipped.filter("_first <= _last").selectExpr(
        "_bx", "_by", "py", "_first AS px0", slice_expr
    )


def _span(first: str, last: str) -> str:
    return f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL))"
