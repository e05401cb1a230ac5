"""Find intersecting bounding boxes with an equi-join on grid cells (Patel and DeWitt 1996).

No single grid suits boxes of very different sizes, so several are chosen from the size statistics. A pair is matched
on the grid of its larger box, and only in the cell that contains the lower left corner of the boxes' intersection
(Dittrich and Seeger 2000), which avoids duplicates. A side is broadcast if its measured size is within the session's
broadcast threshold; otherwise both are shuffled, with skewed cells salted.

The longer side of a box in *size class* c is at most 2**c.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from copy import copy
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from geoloom.functions import planar
from geoloom.functions.sql import double, identifier
from geoloom.operators.layers import require_same_srid, get_srid
from geoloom.operators.skew import salted_join
from geoloom.operators.tables import aggregate
from geoloom.session import get_broadcast_threshold

MIN_SIZE_CLASS = -30
SPARSE_BOX_THRESHOLD = 32
REPLICATION_SLACK_BYTES = 1_000_000
ROW_OVERHEAD_BYTES = 80

_CELL_COLUMNS = ("_grid", "_size", "_i", "_j")


class _SizeClassStats(NamedTuple):
    rows: int
    bytes: float


class _JoinGrid(NamedTuple):
    """A grid's cell size and the size classes from each side that are joined on it."""

    cell: float
    left: list[int]
    right: list[int]


_SizeHistogram = dict[int, _SizeClassStats]


class MeasuredBoxes:
    """The rows of a DataFrame with a non-null ``bbox``, plus row and byte counts per size class.

    The DataFrame is evaluated again for the join, so it must be deterministic.
    """

    def __init__(self, df: DataFrame):
        self._rows = df.filter("bbox IS NOT NULL")
        row_sizes = self._rows.selectExpr(
            f"{size_class_expr('bbox')} AS size_class",
            f"{_row_bytes_expr(self._rows)} AS width",
        )
        class_stats = aggregate(
            row_sizes, ["size_class"], "count(*)", "sum(width)", "max(width) AS widest"
        ).collect()
        self._sizes = {
            size_class: _SizeClassStats(row_count, total_bytes)
            for size_class, row_count, total_bytes, _ in class_stats
        }
        self.count = sum(stats.rows for stats in self._sizes.values())
        self.largest_row_bytes = max((stats.widest for stats in class_stats), default=0)

    def side_of(self, quantile: float) -> float:
        """Return an upper bound on the given quantile of the boxes' longer side lengths."""
        classes = sorted(self._sizes) or [MIN_SIZE_CLASS]
        cumulative_counts = accumulate(
            self._sizes[size_class].rows for size_class in sorted(self._sizes)
        )
        return (
            2.0 ** classes[bisect_left(list(cumulative_counts), quantile * self.count)]
        )

    def with_column(self, expr: str) -> MeasuredBoxes:
        """Return a copy with one extra narrow column, without recomputing the statistics."""
        extended = copy(self)
        extended._rows = self._rows.selectExpr("*", expr)
        return extended

    def pairs_with(self, other: MeasuredBoxes, by: Sequence[str]) -> DataFrame:
        """Join on box intersection. The other side's geometry and box become ``other_geom`` and ``other_bbox``."""
        grids = _choose_grids(self._sizes, other._sizes)
        return _join_on_cells(
            self._rows, self._sizes, other._rows, other._sizes, grids, by
        )

    def pairs_within(self, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
        """Self-join on box intersection. The larger box is always on the right, so only half the grids are needed."""
        shared_columns = (*by, "geom", "bbox")
        right = self._rows.toDF(
            *(
                name if name in shared_columns else f"other_{name}"
                for name in self._rows.columns
            )
        )
        grids = [
            grid
            for grid in _choose_grids(self._sizes, self._sizes)
            if grid.left[-1] == grid.right[-1]
        ]
        left_keys, right_keys = (
            ", ".join(f"{prefix}{key} AS {key}" for key in keys)
            for prefix in ("", "other_")
        )
        size_diff = f"{_longer_side_expr('other_bbox')} - {_longer_side_expr('bbox')}"
        pairs = _join_on_cells(self._rows, self._sizes, right, self._sizes, grids, by)
        return pairs.filter(
            f"IF({size_diff} = 0, struct({left_keys}) <= struct({right_keys}), {size_diff} > 0)"
        )

    def holding(self, points: DataFrame, by: Sequence[str]) -> DataFrame:
        """Join points to the boxes that contain them.

        The point side is not measured. It is assumed to be large and is never broadcast.
        """
        point_boxes = points.filter("x IS NOT NULL AND y IS NOT NULL").selectExpr(
            "*", f"{planar.box('x', 'y', 'x', 'y')} AS bbox"
        )
        assumed_sizes = {
            MIN_SIZE_CLASS: _SizeClassStats(
                SPARSE_BOX_THRESHOLD + 1,
                sum(stats.bytes for stats in self._sizes.values()),
            )
        }
        pairs = _join_on_cells(
            point_boxes,
            None,
            self._rows,
            self._sizes,
            _choose_grids(assumed_sizes, self._sizes),
            by,
        )
        return pairs.drop("bbox", "other_bbox")


def _longer_side_expr(bbox: str) -> str:
    return f"greatest({bbox}.xmax - {bbox}.xmin, {bbox}.ymax - {bbox}.ymin)"


def size_class_expr(bbox: str) -> str:
    """Return a SQL expression for the size class of a bounding box."""
    return f"greatest(int(ceil(log2({_longer_side_expr(bbox)}))), {MIN_SIZE_CLASS})"


def _row_bytes_expr(df: DataFrame) -> str:
    size_exprs = [str(ROW_OVERHEAD_BYTES + 8 * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({identifier(name)}), 0)")
        elif "<" in dtype and name not in ("bbox", "_own_bbox"):
            size_exprs.append(f"coalesce(octet_length(string({identifier(name)})), 0)")
    return " + ".join(size_exprs)


def _estimate_replicated_bytes(
    sizes: _SizeHistogram, classes: Sequence[int], cell_size: float
) -> float:
    """Estimate an upper bound on the bytes in ``classes`` after each box is replicated to all its cells."""
    return sum(
        sizes[c].bytes * (1 + 2.0**c / cell_size) ** 2 for c in classes if c in sizes
    )


def _find_first_dense_class(sizes: _SizeHistogram) -> int:
    """Return the smallest class that needs cells of its own size. Smaller boxes are too few to cause skew."""
    row_count = 0
    for size_class in sorted(sizes):
        row_count += sizes[size_class].rows
        if row_count > SPARSE_BOX_THRESHOLD:
            return size_class
    return max(sizes, default=MIN_SIZE_CLASS)


def _choose_levels(
    left: _SizeHistogram, right: _SizeHistogram
) -> dict[float, list[int]]:
    """Assign size classes to grid levels, keyed by cell size.

    A class stays on a finer level while replicating it costs less than copying all smaller boxes to a new level.
    """
    cell_size = 2.0 ** max(
        _find_first_dense_class(left), _find_first_dense_class(right)
    )
    levels: dict[float, list[int]] = {}
    smaller_bytes = REPLICATION_SLACK_BYTES
    for size_class in sorted({*left, *right}):
        replicated_bytes = _estimate_replicated_bytes(
            left, [size_class], cell_size
        ) + _estimate_replicated_bytes(right, [size_class], cell_size)
        if 2.0**size_class > 2 * cell_size and replicated_bytes > smaller_bytes:
            cell_size = 2.0 ** (size_class + 1)
        levels.setdefault(cell_size, []).append(size_class)
        smaller_bytes += sum(
            sizes[size_class].bytes for sizes in (left, right) if size_class in sizes
        )
    return levels


def _choose_grids(left: _SizeHistogram, right: _SizeHistogram) -> list[_JoinGrid]:
    """Return up to two grids per level: one where the right box belongs to it, and one where only the left does."""
    grids, smaller_classes = [], []
    for cell_size, level_classes in _choose_levels(left, right).items():
        for left_classes, right_classes in (
            (smaller_classes + level_classes, level_classes),
            (level_classes, smaller_classes),
        ):
            grids.append(
                _JoinGrid(
                    cell_size,
                    [c for c in left_classes if c in left],
                    [c for c in right_classes if c in right],
                )
            )
        smaller_classes = smaller_classes + level_classes
    return [grid for grid in grids if grid.left and grid.right]


def _explode_to_cells(
    df: DataFrame, grids: list[tuple[float, list[int]]], by: Sequence[str]
) -> DataFrame:
    """Explode each box to one row per intersecting cell, on every grid where its size class is joined."""
    grids_by_class: dict[int, list[str]] = {}
    for grid_id, (cell_size, classes) in enumerate(grids):
        for size_class in classes:
            grids_by_class.setdefault(size_class, []).append(
                f"named_struct('_grid', {grid_id}, '_size', {double(cell_size)})"
            )
    when_clauses = " ".join(
        f"WHEN {size_class} THEN array({', '.join(structs)})"
        for size_class, structs in grids_by_class.items()
    )
    grids_expr = (
        f"CASE _class {when_clauses} END"
        if grids_by_class
        else "cast(NULL AS array<struct<_grid: int, _size: double>>)"
    )
    classified = df.selectExpr("*", f"{size_class_expr('bbox')} AS _class")
    exploded = classified.selectExpr(
        "* EXCEPT (_class)", f"inline({grids_expr})"
    ).selectExpr(
        "*",
        "explode(sequence(floor(bbox.xmin / _size), floor(bbox.xmax / _size))) AS _i",
        "explode(sequence(floor(bbox.ymin / _size), floor(bbox.ymax / _size))) AS _j",
    )
    return exploded.selectExpr(
        "*", f"xxhash64({', '.join([*by, '_grid', '_i', '_j'])}) AS _cell"
    )


def _join_on_cells(
    left: DataFrame,
    left_sizes: _SizeHistogram | None,
    right: DataFrame,
    right_sizes: _SizeHistogram,
    grids: list[_JoinGrid],
    by: Sequence[str],
) -> DataFrame:
    """Join on the hash of group and cell, then compare both exactly to rule out hash collisions."""
    require_same_srid(get_srid(left), get_srid(right))
    key_columns = [*by, *_CELL_COLUMNS]
    renames = {"geom": "other_geom", "bbox": "other_bbox"} | {
        name: f"_other_{name}" for name in key_columns
    }
    left_cells = _explode_to_cells(left, [(grid.cell, grid.left) for grid in grids], by)
    right_cells = _explode_to_cells(
        right, [(grid.cell, grid.right) for grid in grids], by
    )
    right_cells = right_cells.toDF(
        *(renames.get(name, name) for name in right_cells.columns)
    )

    left_bytes = (
        math.inf
        if left_sizes is None
        else sum(_estimate_replicated_bytes(left_sizes, g.left, g.cell) for g in grids)
    )
    right_bytes = sum(
        _estimate_replicated_bytes(right_sizes, grid.right, grid.cell) for grid in grids
    )
    if min(left_bytes, right_bytes) > get_broadcast_threshold(left):
        pairs = salted_join(left_cells, right_cells, "_cell")
    elif right_bytes <= left_bytes:
        pairs = left_cells.join(broadcast(right_cells), "_cell")
    else:
        pairs = broadcast(left_cells).join(right_cells, "_cell")

    predicates = [
        planar.bboxes_intersect("bbox", "other_bbox"),
        "floor(greatest(bbox.xmin, other_bbox.xmin) / _size) = _i",
        "floor(greatest(bbox.ymin, other_bbox.ymin) / _size) = _j",
        *(f"{name} <=> _other_{name}" for name in key_columns if name != "_size"),
    ]
    # Wrap the predicates in one expression so they do not become extra join keys, which would only slow the sort.
    matches = pairs.filter(f"({' AND '.join(predicates)}) IS TRUE")
    return matches.drop(
        "_cell", *_CELL_COLUMNS, *(f"_other_{name}" for name in key_columns)
    )
