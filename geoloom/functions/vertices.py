"""Vertex-level geometry transforms. Z values are preserved, and linearly interpolated for new vertices."""

from __future__ import annotations

from collections.abc import Callable

from geoloom.functions.geometry import position
from geoloom.functions.planar import distance
from geoloom.functions.sql import double, let


def map_paths(geometry: str, path_expr: str, predicate: str = "true") -> str:
    """Apply ``path_expr`` to each ring or line, bound as ``_path``, and filter the results by ``predicate``."""
    paths = f"filter(transform(_member, _path -> {path_expr}), _path -> {predicate})"
    return f"geo_with_coordinates({geometry}, transform(geo_coordinates({geometry}), _member -> {paths}))"


def map_vertices(geometry: str, transform: Callable[[str, str], str]) -> str:
    """Move each vertex to the position given by ``transform(x, y)``."""
    transformed = f"transform(_path, _vertex -> {transform('_vertex.x', '_vertex.y')})"
    with_original_z = "IF(_to IS NULL, NULL, struct(_to.x, _to.y, _from.z))"
    return map_paths(
        geometry, f"zip_with(_path, {transformed}, (_from, _to) -> {with_original_z})"
    )


def snap_to_grid(geometry: str, grid_size: float) -> str:
    """Snap vertices to multiples of ``grid_size``, rounding half to even. Rings may need ``geo_repair`` afterwards."""
    step = double(grid_size)
    return map_vertices(
        geometry,
        lambda x, y: position(
            f"rint({x} / {step}) * {step}", f"rint({y} / {step}) * {step}"
        ),
    )


def drop_repeated_vertices(lines: str) -> str:
    """Remove consecutive duplicate vertices from lines and drop members that collapse to a point."""
    return map_paths(lines, dedupe_consecutive_vertices("_path"), "size(_path) > 1")


def dedupe_consecutive_vertices(path: str) -> str:
    """Remove vertices from an array if they have the same x and y as the previous vertex."""
    return f"filter({path}, (_vertex, _k) -> _k = 0 OR {apart('_vertex', f'{path}[_k - 1]')})"


def apart(a: str, b: str) -> str:
    """Check whether two vertices differ in x or y, ignoring z."""
    return f"({a}.x <> {b}.x OR {a}.y <> {b}.y)"


def densify(geometry: str, max_length: float) -> str:
    """Split each segment into the fewest equal parts that are no longer than ``max_length``."""
    num_parts = f"greatest(1, ceil({distance('_a.x', '_a.y', '_b.x', '_b.y')} / {double(max_length)}))"
    vertices = let(
        f"transform(sequence(0, _pieces - 1), _piece -> {_interpolate_vertex('_piece / _pieces')})",
        _pieces=num_parts,
    )
    return map_paths(
        geometry, f"concat({_flat_map_segments(vertices)}, slice(_path, -1, 1))"
    )


def chaikin_smooth(polygons: str) -> str:
    """Apply one pass of Chaikin's (1974) smoothing, replacing each edge with its points at 1/4 and 3/4."""
    quarter_points = _flat_map_segments(
        f"array({_interpolate_vertex('0.25D')}, {_interpolate_vertex('0.75D')})"
    )
    return map_paths(
        polygons, let("concat(_ring, slice(_ring, 1, 1))", _ring=quarter_points)
    )


def corridor(lines: str, width: float) -> str:
    """Buffer lines by ``width`` on each side with flat caps and bevel joins, returning an array of convex parts.

    A standard buffer in this style is only approximate where segments are shorter than the width.
    """
    scale = f"{double(width)} / hypot(_s.x2 - _s.x1, _s.y2 - _s.y1)"
    segment = f"struct(_s.x1, _s.y1, _s.x2, _s.y2, (_s.y1 - _s.y2) * {scale} AS dx, (_s.x2 - _s.x1) * {scale} AS dy)"

    def offset_endpoint(segment: str, end: int, side: int | str) -> str:
        return position(
            f"{segment}.x{end} + {side} * {segment}.dx",
            f"{segment}.y{end} + {side} * {segment}.dy",
        )

    rectangle = ", ".join(
        offset_endpoint("_a", end, side) for end in (1, 2) for side in (1, -1)
    )
    outer_side = "sign(_a.dy * _b.dx - _a.dx * _b.dy)"
    bevel = ", ".join(
        [
            offset_endpoint("_a", 2, 0),
            offset_endpoint("_a", 2, outer_side),
            offset_endpoint("_b", 1, outer_side),
        ]
    )
    parts = let(
        f"""concat(transform(_legs, _a -> geo_hull_of(array({rectangle}))),
            zip_with({_adjacent_slices('_legs')}, (_a, _b) -> geo_hull_of(array({bevel}))))""",
        _legs=f"transform(geo_segments(_line), _s -> {segment})",
    )
    return f"flatten(transform(filter(geo_members({lines}), _line -> geo_length(_line) > 0), _line -> {parts}))"


def _flat_map_segments(segment_expr: str) -> str:
    """Evaluate ``segment_expr`` for each segment (``_a`` to ``_b``) of ``_path`` and flatten the resulting arrays."""
    return f"flatten(zip_with({_adjacent_slices('_path')}, (_a, _b) -> {segment_expr}))"


def _adjacent_slices(array: str) -> str:
    """Build the two ``zip_with`` arguments that pair each array element with the next."""
    return f"slice({array}, 1, size({array}) - 1), slice({array}, 2, size({array}) - 1)"


def _interpolate_vertex(fraction: str) -> str:
    return f"struct({', '.join(f'_a.{axis} + (_b.{axis} - _a.{axis}) * {fraction} AS {axis}' for axis in 'xyz')})"
