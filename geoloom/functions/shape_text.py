"""Parse GeoJSON and WKT without repairing them, so invalid geometries can be distinguished from malformed text.

In this module, a *geometry* is a struct with the string fields ``type`` and ``coordinates``, as in GeoJSON.
"""

from __future__ import annotations

from geoloom.functions.geometry import LINES, POINTS, POLYGONS
from geoloom.functions.sql import let, quote
from geoloom.functions.vertices import apart

# Geometry type -> (dimension, number of nesting levels to add to match a MultiPolygon's coordinates).
_GEOMETRY_TYPES = {
    "POINT": (POINTS, 3),
    "MULTIPOINT": (POINTS, 2),
    "LINESTRING": (LINES, 2),
    "MULTILINESTRING": (LINES, 1),
    "POLYGON": (POLYGONS, 1),
    "MULTIPOLYGON": (POLYGONS, 0),
}
_WKT = quote(r"(?s)\A\s*([A-Z]+?)\s*(ZM|Z|M|)\s*(\(.*\)|EMPTY)\s*\z")
_WKT_POSITION = quote(
    r"([^\s(),]++)\s++([^\s(),]++)(?:\s++([^\s(),]++))?(?:\s++[^\s(),]++)?"
)


def parse_wkt(text: str) -> str:
    """Parse case-insensitive WKT into a geometry, dropping M values. The type is empty if the text is not WKT."""
    unwrapped = "replace(replace(_body, '(', ''), ')', '')"
    normalized_body = f"""CASE _type WHEN 'POINT' THEN {unwrapped} WHEN 'MULTIPOINT' THEN concat('(', {unwrapped}, ')')
        ELSE _body END"""
    replacement = f"""IF(regexp_extract(_wkt, {_WKT}, 2) = 'M', '["$1","$2"]', '["$1","$2","$3"]')"""
    positions = f"regexp_replace({normalized_body}, {_WKT_POSITION}, {replacement})"
    coordinates = (
        f"replace(replace(replace({positions}, '(', '['), ')', ']'), 'EMPTY', '[]')"
    )
    return let(
        f"IF(_wkt IS NULL, NULL, struct(_type AS type, {coordinates} AS coordinates))",
        _wkt=f"upper({text})",
        _type=f"regexp_extract(_wkt, {_WKT}, 1)",
        _body=f"regexp_extract(_wkt, {_WKT}, 3)",
    )


def geometry_dimension(geometry: str) -> str:
    """Return the dimension of a single or multipart geometry, or null for any other type."""
    return _case_by_geometry_type(geometry, 0)


def geometry_coordinates(geometry: str) -> str:
    """Return the vertices in ``geo_coordinates`` format. Non-numeric values and invalid nesting become null."""
    missing_levels = _case_by_geometry_type(geometry, 1)
    padded_json = f"concat(repeat('[', {missing_levels}), {geometry}.coordinates, repeat(']', {missing_levels}))"
    vertex = ", ".join(
        f"try_cast(get(_numbers, {k}) AS double) AS {axis}"
        for k, axis in enumerate("xyz")
    )
    path = f"transform(filter(_path, _numbers -> NOT size(_numbers) <=> 0), _numbers -> struct({vertex}))"
    parsed = f"from_json({padded_json}, 'array<array<array<array<string>>>>')"
    return f"transform({parsed}, _member -> transform(_member, _path -> {path}))"


def geometry_validation_error(geometry: str, coordinates: str, dimension: str) -> str:
    """Validate a geometry and its :func:`geometry_coordinates` for ``dimension``, returning an error code or null.

    The first matching code is returned: missing (null or empty), wrong_kind, unreadable, unclosed (ring endpoints
    differ) or too_short (fewer than two vertices in a line or four in a ring). Self-intersections are allowed.
    """

    def any_path_matches(condition: str) -> str:
        return f"exists(flatten({coordinates}), _path -> {condition})"

    has_non_finite_vertex = "exists(_path, _vertex -> NOT abs(_vertex.x) + abs(_vertex.y) < double('Infinity'))"
    is_open = apart("get(_path, 0)", "try_element_at(_path, -1)")
    has_extra_parts = f"""CASE {_case_by_geometry_type(geometry, 1)} WHEN 0 THEN 1 WHEN 1 THEN size({coordinates})
        WHEN 2 THEN size(flatten({coordinates})) ELSE size(flatten(flatten({coordinates}))) END > 1"""
    min_vertices = f"CASE {dimension} WHEN {POLYGONS} THEN 4 WHEN {LINES} THEN 2 END"
    return f"""CASE WHEN {geometry} IS NULL THEN 'missing'
        WHEN upper({geometry}.type) = 'GEOMETRYCOLLECTION' THEN 'wrong_kind'
        WHEN size(flatten(flatten({coordinates}))) = 0 THEN 'missing'
        WHEN {geometry_dimension(geometry)} <> {dimension} THEN 'wrong_kind'
        WHEN {any_path_matches(has_non_finite_vertex)} IS NOT FALSE OR {has_extra_parts} THEN 'unreadable'
        WHEN {dimension} = {POLYGONS} AND {any_path_matches(is_open)} THEN 'unclosed'
        WHEN {any_path_matches(f"size(_path) < {min_vertices}")} THEN 'too_short' END"""


def _case_by_geometry_type(geometry: str, field_index: int) -> str:
    branches = " ".join(
        f"WHEN '{name}' THEN {type_info[field_index]}"
        for name, type_info in _GEOMETRY_TYPES.items()
    )
    return f"CASE upper({geometry}.type) {branches} END"
