"""Brute-force planar geometry used as a test oracle. It shares no code or algorithms with the library."""

from __future__ import annotations

import ast
import math
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from functools import cached_property

import numpy as np

GEOMETRY_TYPES = (
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
    "GEOMETRYCOLLECTION",
)
EARTH_RADIUS = 6_378_137


class Shape:
    """A geometry whose ``members`` are (dimension, paths) pairs, where each path is an array of coordinates."""

    def __init__(self, kind: str, members: Iterable[tuple[int, Sequence]]):
        self.kind = kind
        self.members = [
            (dim, [np.array(path, float).reshape(-1, 2) for path in paths])
            for dim, paths in members
        ]
        self.paths = [path for _, paths in self.members for path in paths if len(path)]
        self.vertices = np.concatenate([np.empty((0, 2)), *self.paths])

    @cached_property
    def segments(self) -> np.ndarray:
        return _segments(self.paths)

    @cached_property
    def ring_segments(self) -> np.ndarray:
        return _segments(
            path
            for dim, paths in self.members
            if dim == 2
            for path in paths
            if len(path)
        )

    @cached_property
    def bounds(self) -> tuple[float, float, float, float]:
        return (
            *self.vertices.min(axis=0).tolist(),
            *self.vertices.max(axis=0).tolist(),
        )

    @cached_property
    def area(self) -> float:
        return sum(area for area, _ in self._ring_moments())

    @cached_property
    def length(self) -> float:
        return float(segment_lengths(self.segments).sum())

    @cached_property
    def centroid(self) -> tuple[float, float]:
        if self.area:
            return tuple(
                sum(area * centroid for area, centroid in self._ring_moments())
                / self.area
            )
        midpoints = (self.segments[:, :2] + self.segments[:, 2:]) / 2
        return tuple(
            np.average(
                midpoints,
                axis=0,
                weights=segment_lengths(self.segments) if self.length else None,
            )
        )

    def _ring_moments(self):
        for dim, paths in self.members:
            for ring_index, ring in enumerate(paths if dim == 2 else []):
                offsets = ring - ring[0]
                cross_products = cross(offsets[:-1], offsets[1:])
                if cross_products.sum():
                    centroid = ring[0] + (
                        cross_products @ (offsets[:-1] + offsets[1:])
                    ) / (3 * cross_products.sum())
                    yield float(abs(cross_products.sum())) / (
                        -2 if ring_index else 2
                    ), centroid

    def moved(self, transform: Callable[[float, float], tuple[float, float]]) -> Shape:
        return Shape(
            self.kind,
            [
                (dim, [[transform(*xy) for xy in path] for path in paths])
                for dim, paths in self.members
            ],
        )

    def parts(self) -> list[Shape]:
        return [Shape(GEOMETRY_TYPES[member[0]], [member]) for member in self.members]


def point(x: float, y: float) -> Shape:
    return Shape("POINT", [(0, [[(x, y)]])])


def line(*coords) -> Shape:
    return Shape("LINESTRING", [(1, [coords])])


def polygon(*vertices) -> Shape:
    return Shape("POLYGON", [(2, [[*vertices, vertices[0]]])])


def box(xmin: float, ymin: float, xmax: float, ymax: float) -> Shape:
    return polygon((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))


def regular_polygon(x: float, y: float, radius: float, num_vertices: int) -> Shape:
    angles = (math.tau * i / num_vertices for i in range(num_vertices))
    return polygon(
        *(
            (x + radius * math.cos(angle), y + radius * math.sin(angle))
            for angle in angles
        )
    )


def geometry_collection(shapes: Iterable[Shape]) -> Shape:
    return Shape(
        "GEOMETRYCOLLECTION", [member for shape in shapes for member in shape.members]
    )


def mercator(longitude: float, latitude: float) -> tuple[float, float]:
    return EARTH_RADIUS * math.radians(longitude), EARTH_RADIUS * math.asinh(
        math.tan(math.radians(latitude))
    )


def mercator_to_degrees(x: float, y: float) -> tuple[float, float]:
    return math.degrees(x / EARTH_RADIUS), math.degrees(
        2 * math.atan(math.exp(y / EARTH_RADIUS)) - math.pi / 2
    )


def from_wkt(wkt: str) -> Shape:
    kind, body = re.fullmatch(r"([A-Z]+)\s*(.*)", wkt.strip(), re.S).groups()
    if body == "EMPTY":
        return Shape(kind, [])
    if kind == "GEOMETRYCOLLECTION":
        return geometry_collection(
            from_wkt(part) for part in re.split(r",\s*(?=[LMP])", body[1:-1])
        )
    literal = re.sub(
        r"([-\d.e]+)\s+([-\d.e]+)",
        r"(\1, \2)",
        body.replace("(", "[").replace(")", "]"),
    )
    coords = ast.literal_eval(literal.replace("EMPTY", "[]"))
    dim = GEOMETRY_TYPES.index(kind) % 3
    members = coords if kind.startswith("MULTI") else [coords]
    return Shape(kind, [(dim, member if dim == 2 else [member]) for member in members])


def to_wkb(shape: Shape) -> bytes:
    type_code = GEOMETRY_TYPES.index(shape.kind) + 1
    header = struct.pack("<BI", 1, type_code)
    if type_code > 3:
        return (
            header
            + struct.pack("<I", len(shape.members))
            + b"".join(map(to_wkb, shape.parts()))
        )
    if type_code == 1:
        return header + shape.vertices.tobytes()
    paths = [struct.pack("<I", len(path)) + path.tobytes() for path in shape.paths]
    return (
        header
        + (struct.pack("<I", len(paths)) if type_code == 3 or not paths else b"")
        + b"".join(paths)
    )


def from_wkb(wkb: bytes) -> Shape:
    """Parse little-endian WKB as is, including unclosed rings. Raises struct.error if the input is truncated."""
    offset = 0

    def unpack(fmt: str) -> tuple:
        nonlocal offset
        values = struct.unpack_from(fmt, wkb, offset)
        offset += struct.calcsize(fmt)
        return values

    def read_path() -> tuple:
        return unpack(f"<{2 * unpack('<I')[0]}d")

    def read_shape() -> Shape:
        type_code = unpack("<BI")[1]
        if type_code > 3:
            return Shape(
                GEOMETRY_TYPES[type_code - 1],
                [
                    member
                    for _ in range(unpack("<I")[0])
                    for member in read_shape().members
                ],
            )
        paths = (
            [unpack("<2d")]
            if type_code == 1
            else [read_path() for _ in range(1 if type_code == 2 else unpack("<I")[0])]
        )
        return Shape(GEOMETRY_TYPES[type_code - 1], [(type_code - 1, paths)])

    return read_shape()


def _segments(paths: Iterable[np.ndarray]) -> np.ndarray:
    path_segments = [
        np.hstack([path[:-1], path[1:]] if len(path) > 1 else [path, path])
        for path in paths
    ]
    return np.concatenate([np.empty((0, 4)), *path_segments])


def segment_lengths(segments: np.ndarray) -> np.ndarray:
    return np.hypot(*(segments[:, 2:] - segments[:, :2]).T)


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def _orientation_signs(segments: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the exact orientation sign of each point relative to each segment."""
    directions = (segments[:, 2:] - segments[:, :2])[:, None]
    offsets = points[None] - segments[:, None, :2]
    determinants = cross(directions, offsets)
    for row, column in np.argwhere(
        np.abs(determinants) < 1e-13 * np.abs(directions[..., 0] * offsets[..., 1])
    ):
        x1, y1, x2, y2, x, y = map(Fraction, (*segments[row], *points[column]))
        determinants[row, column] = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return np.sign(determinants)


def segments_intersect(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    min_a, max_a, min_b, max_b = (
        op(s[:, :2], s[:, 2:]) for s in (a, b) for op in (np.minimum, np.maximum)
    )
    bbox_overlaps = (
        (min_a[:, None] <= max_b[None]) & (min_b[None] <= max_a[:, None])
    ).all(axis=2)
    if not bbox_overlaps.any():
        return bbox_overlaps
    return (
        bbox_overlaps
        & (_orientation_signs(a, b[:, :2]) * _orientation_signs(a, b[:, 2:]) <= 0)
        & (_orientation_signs(b, a[:, :2]) * _orientation_signs(b, a[:, 2:]) <= 0).T
    )


def is_simple_ring(ring: np.ndarray) -> bool:
    segments = _segments([ring])
    segments = segments[segment_lengths(segments) > 0]
    return len(segments) >= 3 and segments_intersect(
        segments, segments
    ).sum() == 3 * len(segments)


def points_in_polygon(points: np.ndarray, shape: Shape) -> np.ndarray:
    """Return a point-in-polygon mask using the even-odd rule. The result is undefined for boundary points."""
    x1, y1, x2, y2 = shape.ring_segments.T
    x, y = np.reshape(points, (-1, 2)).T[:, :, None]
    with np.errstate(all="ignore"):
        return (
            ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) / (y2 - y1) * (x2 - x1))
        ).sum(axis=1) % 2 == 1


def bbox_distance(a: Sequence[float], b: Sequence[float]) -> float:
    return math.hypot(
        max(0, a[0] - b[2], b[0] - a[2]), max(0, a[1] - b[3], b[1] - a[3])
    )


def intersects(a: Shape, b: Shape) -> bool:
    if bbox_distance(a.bounds, b.bounds) > 0:
        return False
    if segments_intersect(a.segments, b.segments).any():
        return True
    return any(
        points_in_polygon(np.array([path[0] for path in inner.paths]), outer).any()
        for inner, outer in ((a, b), (b, a))
    )


def vectors_to_segments(points: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Return the vector from each point to the closest point on each segment."""
    starts = segments[None, :, :2] - np.reshape(points, (-1, 1, 2))
    directions = (segments[:, 2:] - segments[:, :2])[None]
    fractions = np.clip(
        -(starts * directions).sum(axis=2)
        / np.maximum((directions**2).sum(axis=2), 1e-300),
        0,
        1,
    )
    return starts + fractions[..., None] * directions


def distances_to_shape(points: np.ndarray, shape: Shape) -> np.ndarray:
    boundary_distances = np.linalg.norm(
        vectors_to_segments(points, shape.segments), axis=2
    ).min(axis=1)
    return np.where(points_in_polygon(points, shape), 0, boundary_distances)


def distance(a: Shape, b: Shape) -> float:
    return (
        0.0
        if intersects(a, b)
        else float(
            min(
                distances_to_shape(a.vertices, b).min(),
                distances_to_shape(b.vertices, a).min(),
            )
        )
    )


def _cuts(segment: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the fractions along a segment where other segments cross or touch it, plus the endpoints 0 and 1."""
    direction = segment[2:] - segment[:2]
    other_directions = others[:, 2:] - others[:, :2]
    offsets = others[:, :2] - segment[:2]
    with np.errstate(all="ignore"):
        t = cross(offsets, other_directions) / cross(direction, other_directions)
        u = cross(offsets, direction) / cross(direction, other_directions)
    return np.unique([0, 1, *t[(t > 0) & (t < 1) & (u >= 0) & (u <= 1)]])


def clip_segments(lines: Shape, clip_polygon: Shape) -> np.ndarray:
    """Clip line segments to a polygon, including its boundary, and preserve their order."""
    clipped = [np.empty((0, 4))]
    for segment in lines.segments:
        nodes = segment[:2] + _cuts(segment, clip_polygon.segments)[:, None] * (
            segment[2:] - segment[:2]
        )
        clipped.append(
            np.hstack([nodes[:-1], nodes[1:]])[
                distances_to_shape((nodes[:-1] + nodes[1:]) / 2, clip_polygon) < 1e-12
            ]
        )
    return np.concatenate(clipped)


def union_of_lines(shapes: Iterable[Shape]) -> np.ndarray:
    """Return the union of the lines as non-overlapping segments."""
    intervals_by_line = {}
    for segment in geometry_collection(shapes).segments:
        start, end = sorted([tuple(segment[:2]), tuple(segment[2:])])
        x1, y1, x2, y2 = map(Fraction, (*start, *end))
        line_key = (
            (x1,)
            if x1 == x2
            else ((y2 - y1) / (x2 - x1), y1 - x1 * (y2 - y1) / (x2 - x1))
        )
        intervals_by_line.setdefault(line_key, []).append((start, end))
    segments = []
    for intervals in intervals_by_line.values():
        covered_end = min(intervals)[0]
        for start, end in sorted(intervals):
            if end > max(start, covered_end):
                segments.append((*max(start, covered_end), *end))
                covered_end = end
    return np.array(segments)


def region(
    shapes: Sequence[Shape],
    predicate: Callable[[np.ndarray], np.ndarray],
    winding: bool = False,
):
    """Return the area and centroid of the region whose containment flags, one per shape, satisfy ``predicate``.

    The plane is decomposed into vertical slabs at every vertex and intersection, and each slab into trapezoids.
    """
    segments = np.concatenate(
        [np.empty((0, 4)), *(shape.ring_segments for shape in shapes)]
    )
    if len(segments) == 0:
        return 0.0, None
    shape_indices = np.repeat(
        np.arange(len(shapes)), [len(shape.ring_segments) for shape in shapes]
    )
    origin = segments[0, :2].copy()
    segments = segments - np.tile(origin, 2)
    slab_bounds = np.unique(
        np.concatenate([s[0] + _cuts(s, segments) * (s[2] - s[0]) for s in segments])
    )
    area, moment = 0.0, np.zeros(2)
    for left, right in zip(slab_bounds[:-1], slab_bounds[1:]):
        middle = (left + right) / 2
        spans_slab = (segments[:, 0] < middle) != (segments[:, 2] < middle)
        x1, y1, x2, y2 = segments[spans_slab].T
        xs = np.array([[left], [middle], [right]])
        ys = y1 + (xs - x1) / (x2 - x1) * (y2 - y1)
        order = ys[1].argsort()
        crossing_signs = np.zeros((len(order), len(shapes)), int)
        crossing_signs[np.arange(len(order)), shape_indices[spans_slab][order]] = (
            np.sign(x2 - x1)[order]
        )
        winding_numbers = crossing_signs.cumsum(axis=0)[:-1]
        mask = predicate(winding_numbers != 0 if winding else winding_numbers % 2 == 1)
        lower = ys[:, order[:-1][mask]]
        upper = ys[:, order[1:][mask]]
        area_terms = (upper - lower) * np.array([[1], [4], [1]]) * (right - left) / 6
        area += area_terms.sum()
        moment += [(area_terms * xs).sum(), (area_terms * (lower + upper) / 2).sum()]
    return float(area), tuple(origin + moment / area) if area else None


def union_area(shapes: Sequence[Shape]) -> float:
    return region(shapes, lambda inside: inside.any(axis=1))[0]


def intersection_area(*shapes: Shape) -> float:
    return region(shapes, lambda inside: inside.all(axis=1))[0]


def symmetric_difference_area(result: Shape, shapes: Sequence[Shape]) -> float:
    """Return the area of the symmetric difference between ``result`` and the union of ``shapes``."""
    return region(
        [result, *shapes], lambda inside: inside[:, 0] != inside[:, 1:].any(axis=1)
    )[0]


def convex_hull(points: np.ndarray) -> Shape:
    sorted_points = sorted(set(map(tuple, points)))
    hull = []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for vertex in map(np.array, sweep):
            while (
                len(chain) > 1 and cross(chain[-1] - chain[-2], vertex - chain[-2]) <= 0
            ):
                chain.pop()
            chain.append(vertex)
        hull += chain[:-1]
    return polygon(*hull or sorted_points)


def find_intersecting_cells(
    shape: Shape, x0: float, y0: float, dx: float, dy: float
) -> set[tuple[int, int]]:
    """Return the closed grid cells that intersect a shape, testing every cell in and around its bounding box."""
    xmin, ymin, xmax, ymax = shape.bounds
    columns = np.arange(
        math.floor((xmin - x0) / dx) - 1, math.floor((xmax - x0) / dx) + 2
    )
    min_row, max_row = sorted(math.floor((y - y0) / dy) for y in (ymin, ymax))
    cells = set()
    for j in range(min_row - 1, max_row + 2):
        centres = np.column_stack(
            [x0 + (columns + 0.5) * dx, np.full(len(columns), y0 + (j + 0.5) * dy)]
        )
        for i, centre_distance in zip(
            columns.tolist(), distances_to_shape(centres, shape)
        ):
            cell_bounds = x0 + i * dx, y0 + j * dy, x0 + (i + 1) * dx, y0 + (j + 1) * dy
            if (
                centre_distance < 0.49 * dx
                or centre_distance < 0.71 * dx
                and intersects(box(*cell_bounds), shape)
            ):
                cells.add((i, j))
    return cells


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node
