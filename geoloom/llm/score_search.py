"""Executor-side logic for :mod:`geoloom.llm.score_index`: build a subtree, or search one for a batch of queries.

An extra dimension maps every row onto a sphere. Distance from a query then decreases as the inner product increases
(Bachrach et al. 2014), so a score window is an annulus around the query, and a GNAT can prune points outside it.
Distances are only used for pruning, with a rounding tolerance. Exact integer scores determine matches in the leaves.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoloom.llm.gnat import Gnat, groups

ROWS_PER_LEAF = 512
SCORES_PER_BATCH = 250_000
ROUNDING_SLACK = 1e-6


@dataclass(frozen=True)
class BoundingSphere:
    """Maximum dimensionality of the indexed vectors, and an upper bound on their squared norms and thus any score."""

    dimensions: int
    max_score: int

    def pack(self, vectors: pa.Array) -> pa.Array:
        """Zero-pad integer vectors and serialize them to bytes."""
        matrix = _pad_to_matrix(vectors, self.dimensions, 0).astype(self._stored_type)
        return pa.array([row.tobytes() for row in matrix], pa.binary())

    def unpack(self, packed: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(packed.to_pylist()), self._stored_type).reshape(
            -1, self.dimensions
        )

    def for_scoring(self, vectors: np.ndarray) -> np.ndarray:
        """Cast vectors to the fastest dtype that represents every partial sum of a score exactly."""
        return vectors.astype(
            "f4" if self.max_score < 2**24 else "f8" if self.max_score < 2**53 else "i8"
        )

    def centres(self, queries: np.ndarray) -> np.ndarray:
        return np.pad(queries.astype(float), ((0, 0), (0, 1)))

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        points = self.centres(rows)
        points[:, -1] = np.sqrt(
            np.maximum(self.max_score - np.vecdot(points, points), 0)
        )
        return points

    @property
    def _stored_type(self) -> np.dtype:
        return np.min_scalar_type(-math.isqrt(self.max_score) - 1)


class Subtree(NamedTuple):
    """A shard's local tree and its rows, sorted by id, with their leaf assignments."""

    tree: Gnat
    leaves: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def grow(cls, sphere: BoundingSphere, rows: pa.Table) -> Subtree:
        rows = rows.sort_by("id")
        vectors = sphere.unpack(rows["vector"])
        points = sphere.lifted(vectors)
        tree, leaves = Gnat.fit(points, ROWS_PER_LEAF).insert(points)
        return cls(
            tree, leaves, rows["id"].to_numpy(), rows["label"].to_numpy(), vectors
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Subtree:
        *tree, leaves, ids, labels, vectors = np.load(io.BytesIO(data)).values()
        return cls(Gnat(*tree), leaves, ids, labels, vectors)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, *self.tree, *self[1:])
        return buffer.getvalue()


class RangeQueries:
    """Query batch with score bounds ``floors`` and ``ceilings``, indexed by (query, window). Padding windows are empty."""

    def __init__(self, sphere: BoundingSphere, queries: pa.Table | pa.RecordBatch):
        self._sphere = sphere
        self.vectors = sphere.unpack(queries["vector"])
        self.centres = sphere.centres(self.vectors)
        self.counts = pc.list_value_length(queries["floors"]).to_numpy()
        width = self.counts.max(initial=1)
        max_score = sphere.max_score
        self.floors = _pad_to_matrix(queries["floors"], width, max_score + 1).clip(
            -max_score, max_score + 1
        )
        self.ceilings = _pad_to_matrix(queries["ceilings"], width, -max_score - 1).clip(
            -max_score - 1, max_score
        )
        self._square_at_zero = np.vecdot(self.centres, self.centres) + max_score

    def meet(
        self, indices: np.ndarray, nearest: np.ndarray, farthest: np.ndarray
    ) -> np.ndarray:
        """Return whether each query in ``indices`` has a score window that overlaps the given distance range."""
        tolerance = ROUNDING_SLACK * math.sqrt(self._sphere.max_score)
        max_scores, min_scores = (
            ((self._square_at_zero[indices] - np.maximum(distance, 0) ** 2) / 2)[
                :, None
            ]
            for distance in (nearest - tolerance, farthest + tolerance)
        )
        return (
            np.maximum(self.floors[indices], min_scores)
            <= np.minimum(self.ceilings[indices], max_scores)
        ).any(axis=1)


class TopK:
    """Top ``k`` rows of a subtree per window. Once a window is full, its lower bound becomes its k-th best score."""

    def __init__(
        self,
        sphere: BoundingSphere,
        subtree: Subtree,
        queries: pa.Table,
        k: int,
        same_label: bool,
    ):
        self._subtree = subtree
        self._queries = queries
        self._same_label = same_label
        self._ids = queries["id"].to_numpy()
        self._labels = queries["label"].to_numpy()
        self._annuli = range_queries = RangeQueries(sphere, queries)
        self._scores = np.repeat(range_queries.floors[:, :, None], k, axis=2)
        self._rows = np.full(self._scores.shape, len(subtree.ids))
        range_queries.floors = self._scores[:, :, -1]

        leaf_rows = dict(groups(subtree.leaves))
        query_vectors = sphere.for_scoring(range_queries.vectors)
        row_vectors = sphere.for_scoring(subtree.vectors)
        for leaf, query_indices in subtree.tree.visit(
            range_queries.centres, range_queries.meet
        ):
            for rows in np.array_split(
                leaf_rows[leaf],
                math.ceil(len(leaf_rows[leaf]) * len(query_indices) / SCORES_PER_BATCH),
            ):
                self._offer(
                    query_indices,
                    rows,
                    query_vectors[query_indices] @ row_vectors[rows].T,
                )

    def narrowed(self) -> pa.Table:
        """Return the queries with ``floors`` set to the tightened lower bounds."""
        floors = self._annuli.floors
        counts = self._annuli.counts
        offsets = np.cumulative_sum(counts, include_initial=True, dtype=np.int32)
        new_floors = pa.ListArray.from_arrays(
            offsets, floors[np.arange(floors.shape[1]) < counts[:, None]]
        )
        return self._queries.set_column(
            self._queries.column_names.index("floors"), "floors", new_floors
        )

    def matches(self) -> pa.Table:
        """Return the ``query``, ``window``, ``id`` and ``score`` of each match."""
        is_match = self._rows < len(self._subtree.ids)
        query_indices, windows, _ = np.nonzero(is_match)
        ids = self._subtree.ids[self._rows[is_match]]
        scores = self._scores[is_match]
        return pa.table(
            {
                "query": self._queries["query"].take(query_indices),
                "window": windows,
                "id": ids,
                "score": scores,
            }
        )

    def _offer(
        self, query_indices: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top-k results from a score matrix. Rows are sorted by id, so row indices break ties."""
        floors = self._annuli.floors
        ceilings = self._annuli.ceilings
        low = floors[query_indices].min(axis=1, keepdims=True)
        high = ceilings[query_indices].max(axis=1, keepdims=True)
        hits = np.flatnonzero(
            (scores >= low.astype(scores.dtype)) & (scores <= high.astype(scores.dtype))
        )
        query = query_indices[hits // len(rows)]
        row = rows[hits % len(rows)]
        eligible = (
            self._labels[query] == self._subtree.labels[row]
        ) == self._same_label
        if self._same_label:
            eligible &= self._ids[query] != self._subtree.ids[row]
        query = query[eligible]
        row = row[eligible, None]
        score = scores.ravel()[hits[eligible], None].astype(np.int64)
        thresholds = floors[query] + (row > self._rows[query, :, -1])
        accepted, windows = np.nonzero(
            (score >= thresholds) & (score <= ceilings[query])
        )
        if len(accepted):
            self._merge(
                query[accepted] * floors.shape[1] + windows,
                score[accepted, 0],
                row[accepted, 0],
            )

    def _merge(self, windows: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        k = self._scores.shape[2]
        affected_windows = np.unique(windows)
        top_scores = self._scores.reshape(-1, k)
        top_rows = self._rows.reshape(-1, k)
        windows = np.append(windows, np.repeat(affected_windows, k))
        scores = np.append(scores, top_scores[affected_windows])
        rows = np.append(rows, top_rows[affected_windows])
        order = np.lexsort((rows, -scores, windows))
        top_indices = order[
            np.searchsorted(windows[order], affected_windows)[:, None] + np.arange(k)
        ]
        top_scores[affected_windows], top_rows[affected_windows] = (
            scores[top_indices],
            rows[top_indices],
        )


def _pad_to_matrix(lists: pa.Array, width: int, fill_value: int) -> np.ndarray:
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists)
    )
    return matrix
