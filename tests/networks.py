"""Compute exact line segment arrangements using rational arithmetic."""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction

import numpy as np

from tests import shapes
from tests.shapes import Shape


def compute_noded_edges(lines: Iterable[Shape]) -> set[tuple]:
    """Split line segments at every intersection and return the edges as pairs of exact coordinates."""
    segments = shapes.geometry_collection(lines).segments
    segments = np.unique(segments[shapes.segment_lengths(segments) > 0], axis=0)
    exact_segments = [tuple(map(Fraction, segment)) for segment in segments]
    bbox_min, bbox_max = (
        ufunc(segments[:, :2], segments[:, 2:]) for ufunc in (np.minimum, np.maximum)
    )
    edges = set()
    for i, (x1, y1, x2, y2) in enumerate(exact_segments):
        candidates = np.flatnonzero(
            ((bbox_min <= bbox_max[i]) & (bbox_max >= bbox_min[i])).all(axis=1)
        )
        nodes = set()
        for j in candidates[
            shapes.segments_intersect(segments[[i]], segments[candidates])[0]
        ]:
            x3, y3, x4, y4 = exact_segments[j]
            cross = (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3)
            t = cross and ((x3 - x1) * (y4 - y3) - (y3 - y1) * (x4 - x3)) / cross
            nodes |= (
                {(x1 + t * (x2 - x1), y1 + t * (y2 - y1))}
                if cross
                else {(x3, y3), (x4, y4)}
            )
        start, end = sorted([(x1, y1), (x2, y2)])
        sorted_nodes = sorted(node for node in nodes if start <= node <= end)
        edges |= set(zip(sorted_nodes, sorted_nodes[1:]))
    return edges


def count_connected_components(edges: set[tuple]) -> int:
    return len(
        set(
            map(
                id,
                shapes.components(
                    {node for edge in edges for node in edge}, edges
                ).values(),
            )
        )
    )


def measure_faces(lines: Iterable[Shape]) -> list[tuple[float, float]]:
    """Return the area and perimeter of each bounded face, traced by taking the sharpest turn at every node."""
    adjacency = {}
    for a, b in compute_noded_edges(lines):
        adjacency.setdefault(a, []).append(b)
        adjacency.setdefault(b, []).append(a)
    for node, neighbours in adjacency.items():
        neighbours.sort(
            key=lambda neighbour: math.atan2(
                neighbour[1] - node[1], neighbour[0] - node[0]
            )
        )
    unvisited = {(a, b) for a in adjacency for b in adjacency[a]}
    shells = []
    holes = []
    while unvisited:
        half_edge, cycle = next(iter(unvisited)), []
        while half_edge in unvisited:
            unvisited.remove(half_edge)
            cycle.append(half_edge)
            half_edge = (
                half_edge[1],
                adjacency[half_edge[1]][
                    adjacency[half_edge[1]].index(half_edge[0]) - 1
                ],
            )
        area = sum(a[0] * b[1] - a[1] * b[0] for a, b in cycle) / 2
        boundary_edges = set(cycle) - {(b, a) for a, b in cycle}
        perimeter = sum(math.hypot(a[0] - b[0], a[1] - b[1]) for a, b in boundary_edges)
        (shells if area > 0 else holes).append(
            (area, perimeter, shapes.polygon(*(a for a, _ in cycle)))
        )
    shells.sort(key=lambda face: face[0])
    faces = [[float(area), perimeter] for area, perimeter, _ in shells]
    for area, perimeter, hole in holes:
        for face, (shell_area, _, shell) in zip(faces, shells):
            if shell_area > -area and shapes.intersects(
                shapes.point(*hole.vertices[0]), shell
            ):
                face[:] = face[0] + area, face[1] + perimeter
                break
    return list(map(tuple, faces))
