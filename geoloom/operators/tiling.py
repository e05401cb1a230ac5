"""Load-balanced spatial partitioning, for operations that need a whole neighbourhood in one task.

Like Spark's own range partitioning, tile boundaries are fitted to a sample of bounded size: the plane is recursively
split at the median (a k-d tree), so dense regions get small tiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, posexplode

from geoloom.functions.geometry import BBOX_TYPE
from geoloom.jvm import Kernel
from geoloom.operators.tables import aggregate, union_all
from geoloom.session import materialize, materialize_and_count, get_parallelism

ROWS_PER_TILE = 16_000
MIN_ROWS_PER_TILE = 1_000
SAMPLES_PER_TILE = 64
MAX_SAMPLES = 16_000_000
MAX_DEPTH = 20
LEVELS_PER_MERGE = 4

# Split at a transcendental fraction of the gap between two samples, so that split lines neither pass through the
# points of a regular grid nor are tangent to their circumcircles.
_CUT_FRACTION = 1 / math.e
# Samples within this relative tolerance differ only by rounding error and are never split apart.
_MIN_GAP = 1e-11


def shape_weight_expr(shape: str) -> str:
    """Return SQL for a geometry's weight in rows: one plus one per kilobyte, so tiles are also bounded in bytes."""
    return f"int(1 + octet_length({shape}) div 1024)"


class Tiling:
    """A k-d tree that splits the plane ``depth`` times. Tile 1 is the root, and tile t has children 2t and 2t + 1."""

    def __init__(self, samples: np.ndarray, depth: int):
        self.depth = depth
        splits = np.full(2**depth, np.inf)
        axes = np.zeros(2**depth, np.int8)
        stack = [(1, samples)]
        while stack:
            tile, points = stack.pop()
            if tile >= len(splits) or len(points) == 0:
                continue
            axes[tile] = np.ptp(points, axis=0).argmax()
            values = points[:, axes[tile]]
            splits[tile] = _median_cut(values)
            stack += [
                (2 * tile, points[values < splits[tile]]),
                (2 * tile + 1, points[values >= splits[tile]]),
            ]
        self.kernel = Kernel("Tiles", splits.astype(">f8").tobytes() + axes.tobytes())

    @classmethod
    def fit(
        cls, points: DataFrame, rows: int, rows_per_tile: int, weight_expr: str = "1"
    ) -> Tiling:
        """Fit a tiling to points weighted by ``weight_expr``, where ``rows`` is their total weight."""
        if rows <= rows_per_tile:
            return cls(np.empty((0, 2)), 0)
        depth = min(math.ceil(math.log2(rows / rows_per_tile)), MAX_DEPTH)
        replicated = points.selectExpr(
            f"inline(array_repeat(struct(x, y), {weight_expr}))"
        )
        sample = replicated.sample(
            min(1.0, min(SAMPLES_PER_TILE * 2**depth, MAX_SAMPLES) / rows), seed=0
        ).toArrow()
        return cls(
            np.column_stack([column.to_numpy() for column in sample.columns]), depth
        )

    @classmethod
    def for_items(cls, items: DataFrame, rows: int, weight_expr: str = "1") -> Tiling:
        """Fit a tiling to materialized rows with a ``bbox``, using every core and at most ROWS_PER_TILE per tile."""
        rows_per_tile = min(
            ROWS_PER_TILE,
            max(MIN_ROWS_PER_TILE, math.ceil(rows / (2 * get_parallelism(items)))),
        )
        return cls.fit(
            items.selectExpr("*", "bbox.xmin AS x", "bbox.ymin AS y"),
            rows,
            rows_per_tile,
            weight_expr,
        )

    def visits(self, items: DataFrame, depth: int | None = None) -> DataFrame:
        """Replicate each row to every ``_tile`` its bbox intersects. ``_visit`` is 0 in the first (primary) tile."""
        return items.select(
            "*",
            posexplode(self.tiles_near("bbox", depth=depth)).alias("_visit", "_tile"),
        )

    def solve(
        self, tiled: DataFrame, by: Sequence[str], step: str, fields: str, *args: str
    ) -> DataFrame:
        """Apply the Java function ``step`` per group and tile, returning the ``by`` columns and its ``fields``."""
        if self.depth:
            tiled = tiled.repartition(
                max(2 * get_parallelism(tiled), 2**self.depth // 4), *by, "_tile"
            )
        entries_expr = (
            "sort_array(collect_list(struct(item, bbox, _visit = 0))) AS _entries"
        )
        result_col = self.kernel.call(
            step, f"array<struct<{fields}>>", "_tile", "_entries", *args
        )
        return aggregate(tiled, [*by, "_tile"], entries_expr).select(
            *by, inline(result_col)
        )

    def tile_at(self, x: str, y: str) -> Column:
        """Return the leaf tile that contains a point."""
        return self.kernel.call("tile_at", "int", x, y, str(self.depth))

    def tiles_near(
        self, bbox: str, distance: str = "0", depth: int | None = None
    ) -> Column:
        """Return the tiles within ``distance`` of a bbox. At distance 0, the first contains its lower-left corner."""
        return self.kernel.call(
            "tiles_near",
            "array<int>",
            bbox,
            distance,
            str(self.depth if depth is None else depth),
        )


def _median_cut(values: np.ndarray) -> float:
    """Return the split between two distinct values that is closest to the median, or infinity if all are equal."""
    sorted_values = np.sort(values)
    gap_indices = np.flatnonzero(
        np.diff(sorted_values) > _MIN_GAP * np.maximum(np.abs(sorted_values[1:]), 1)
    )
    if len(gap_indices) == 0:
        return math.inf
    idx = gap_indices[np.abs(gap_indices + 1 - len(sorted_values) / 2).argmin()]
    return (
        sorted_values[idx]
        + (sorted_values[idx + 1] - sorted_values[idx]) * _CUT_FRACTION
    )


def tree_reduce_by_tiles(
    items: DataFrame, by: Sequence[str], step: str, result_type: str
) -> DataFrame:
    """Build a global spatial structure without collecting it: process leaf tiles, then merge across tile boundaries.

    ``items`` has the ``by`` columns, ``item`` and ``bbox``. Each item is replicated to the tiles its bbox intersects,
    the first of which is its primary tile. The Java function ``step`` returns the results that can be finalized within
    one tile and group, and the items near the tile boundary. Only those items are passed up to larger tiles, until the
    root is reached. Returns the ``by`` columns, ``result`` and ``on_seam``, which is false for leaf-tile results.
    """
    items, row_count = materialize_and_count(items)
    tiling = Tiling.for_items(items, row_count)
    fields = (
        f"result: {result_type}, item: {dict(items.dtypes)['item']}, bbox: {BBOX_TYPE}"
    )

    results, prev_depth = [], -1
    for depth in [*range(tiling.depth, 0, -LEVELS_PER_MERGE), 0]:
        step_output = tiling.solve(
            tiling.visits(items, depth), by, step, fields, str(prev_depth)
        )
        if depth > 0:
            step_output = materialize(step_output)
        finalized = step_output.filter("result IS NOT NULL")
        results.append(
            finalized.selectExpr(*by, "result", f"{depth < tiling.depth} AS on_seam")
        )
        items = step_output.filter("item IS NOT NULL").drop("result")
        prev_depth = depth
    return union_all(*results)
