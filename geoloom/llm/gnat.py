"""The geometric near-neighbour access tree (GNAT, Brin 1995) over Euclidean points."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 8
CANDIDATES_PER_SPLIT = 3
MAX_DEPTH = 12

# Takes query indices and their lower and upper distance bounds to a subtree; returns a mask of those that must visit it.
RangePredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Gnat(NamedTuple):
    """Metric tree whose nodes assign each point to the nearest of FAN_OUT ``splits``. Node 0 is the root.

    ``children[node, branch]`` is the child node, or 0 for the leaf with id ``node * FAN_OUT + branch``.
    ``least[node, branch, split]`` and ``greatest[...]`` are the minimum and maximum distances from a branch's points
    to each split point of its node.
    """

    splits: np.ndarray
    children: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: float) -> Gnat:
        """Build a tree with empty distance ranges, splitting to at most ``leaf_size`` points per leaf if possible."""
        rng = np.random.default_rng(0)
        splits = []
        children = []
        nodes = [(np.arange(len(points)), 1)]
        for members, depth in nodes:
            splits.append(
                _select_farthest_points(
                    points[rng.choice(members, CANDIDATES_PER_SPLIT * FAN_OUT)]
                )
            )
            children.append(np.zeros(FAN_OUT, np.int64))
            for branch, indices in groups(
                _distances(points[members], splits[-1]).argmin(axis=1)
            ):
                if leaf_size < len(indices) < len(members) and depth < MAX_DEPTH:
                    children[-1][branch] = len(nodes)
                    nodes.append((members[indices], depth + 1))
        shape = (len(nodes), FAN_OUT, FAN_OUT)
        return cls(
            np.array(splits),
            np.array(children),
            np.full(shape, np.inf),
            np.full(shape, -np.inf),
        )

    def insert(self, points: np.ndarray) -> tuple[Gnat, np.ndarray]:
        """Return a new tree with its distance ranges extended to cover ``points``, and each point's leaf id."""
        min_dist = self.least.copy()
        max_dist = self.greatest.copy()
        leaf_ids = np.zeros(len(points), np.int64)
        nodes = [(0, np.arange(len(points)))]
        for node, members in nodes:
            distances = _distances(points[members], self.splits[node])
            for branch, indices in groups(distances.argmin(axis=1)):
                min_dist[node, branch] = np.minimum(
                    min_dist[node, branch], distances[indices].min(axis=0)
                )
                max_dist[node, branch] = np.maximum(
                    max_dist[node, branch], distances[indices].max(axis=0)
                )
                leaf_ids[members[indices]] = node * FAN_OUT + branch
                if child := self.children[node, branch]:
                    nodes.append((child, members[indices]))
        return self._replace(least=min_dist, greatest=max_dist), leaf_ids

    def visit(
        self, query_points: np.ndarray, should_visit: RangePredicate
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id of each leaf that cannot be pruned, with the indices of the queries that must search it.

        By the triangle inequality, every split point bounds the distance from a query point to each sibling branch.
        ``should_visit`` is evaluated lazily for each branch, so callers can tighten their bounds during traversal.
        """

        def traverse(
            node: int, queries: np.ndarray
        ) -> Iterator[tuple[int, np.ndarray]]:
            split_distances = _distances(query_points[queries], self.splits[node]).T
            for branch in np.argsort(split_distances.sum(axis=1)).tolist():
                min_dist = self.least[node, branch, :, None]
                max_dist = self.greatest[node, branch, :, None]
                lower_bounds = np.maximum(
                    split_distances - max_dist, min_dist - split_distances
                ).max(axis=0)
                active_queries = queries[
                    should_visit(
                        queries, lower_bounds, (split_distances + max_dist).min(axis=0)
                    )
                ]
                if len(active_queries) and self.children[node, branch]:
                    yield from traverse(self.children[node, branch], active_queries)
                elif len(active_queries):
                    yield node * FAN_OUT + branch, active_queries

        return traverse(0, np.arange(len(query_points)))


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (key, indices) pair for each distinct key, in sorted order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def _select_farthest_points(candidates: np.ndarray) -> np.ndarray:
    """Select FAN_OUT candidates by greedy farthest-point sampling."""
    distances = _distances(candidates, candidates)
    selected = [0]
    while len(selected) < FAN_OUT:
        selected.append(distances[selected].min(axis=0).argmax())
    return candidates[selected]


def _distances(points: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, indexed by point and split.

    Avoids matrix multiplication, whose batch-dependent rounding would assign tied points to branches inconsistently.
    """
    return np.sqrt([np.square(points - split).sum(axis=1) for split in splits]).T
