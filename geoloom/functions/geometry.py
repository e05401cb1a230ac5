"""The ``geo_*`` SQL functions. Geometries are WKB, measurements are planar, and null arguments return null."""

from __future__ import annotations

import math
import struct
import threading
from typing import NamedTuple
from weakref import WeakSet

from pyspark.sql import SparkSession

from geoloom.functions.sql import double
from geoloom.jvm import Kernel

POINTS, LINES, POLYGONS = 0, 1, 2

GEOMETRY_TYPE = "binary"
POSITION_TYPE = "struct<x: double, y: double>"
VERTEX_TYPE = "struct<x: double, y: double, z: double>"
BBOX_TYPE = "struct<xmin: double, ymin: double, xmax: double, ymax: double>"
SEGMENT_TYPE = "struct<x1: double, y1: double, x2: double, y2: double>"

_WKB_POLYGON = 3
_CAP_STYLES = {"round": 1, "flat": 2, "square": 3}
_JOIN_STYLES = {"round": 1, "mitre": 2, "bevel": 3}


class FunctionSpec(NamedTuple):
    name: str
    parameters: str
    returns: str
    meaning: str


FUNCTIONS = {
    "Shapes": [
        FunctionSpec("point", "x, y", GEOMETRY_TYPE, "A point"),
        FunctionSpec(
            "line", "positions", GEOMETRY_TYPE, "A line through an array of positions"
        ),
        FunctionSpec(
            "polygon", "positions", GEOMETRY_TYPE, "A polygon with one closed ring"
        ),
        FunctionSpec("rectangle", "box", GEOMETRY_TYPE, "A box as a polygon"),
        FunctionSpec(
            "hull_of",
            "positions",
            GEOMETRY_TYPE,
            "The convex hull of an array of positions",
        ),
        FunctionSpec(
            "from_wkt", "text", GEOMETRY_TYPE, "Parsed WKT; null if it is malformed"
        ),
        FunctionSpec(
            "collect",
            "shapes, dimension",
            GEOMETRY_TYPE,
            "One multi shape of all members of that dimension",
        ),
        FunctionSpec(
            "multi",
            "shape, dimension",
            GEOMETRY_TYPE,
            "The shape's members of that dimension, as a multi shape",
        ),
        FunctionSpec("wkt", "shape", "string", "WKT that keeps every digit"),
        FunctionSpec(
            "vertices",
            "shape",
            f"array<{POSITION_TYPE}>",
            "All vertices, closing ones included",
        ),
        FunctionSpec(
            "members",
            "shape",
            f"array<{GEOMETRY_TYPE}>",
            "The single shapes in it, in stored order",
        ),
        FunctionSpec(
            "segments",
            "shape",
            f"array<{SEGMENT_TYPE}>",
            "Its segments of positive length",
        ),
        FunctionSpec(
            "stretches",
            "shape, max_segments",
            f"array<struct<geom: {GEOMETRY_TYPE}, bbox: {BBOX_TYPE}, x: double, y: double>>",
            "Its members, long lines cut at vertices, each with its box and first vertex",
        ),
        FunctionSpec("kind", "shape", "string", "'Point', 'MultiPolygon' and so on"),
        FunctionSpec(
            "bounds", "shape", BBOX_TYPE, "The bounding box; null if the shape is empty"
        ),
        FunctionSpec("area", "shape", "double", "The area, without holes"),
        FunctionSpec("length", "shape", "double", "The length of all lines or rings"),
        FunctionSpec(
            "n_vertices",
            "shape",
            "int",
            "The number of vertices, closing ones included",
        ),
        FunctionSpec(
            "n_members", "shape", "int", "The number of members; 1 for a single shape"
        ),
        FunctionSpec(
            "is_valid",
            "shape",
            "boolean",
            "Whether it follows the OGC simple-feature rules",
        ),
        FunctionSpec(
            "centroid",
            "shape",
            POSITION_TYPE,
            "The centre of its area, length or points",
        ),
        FunctionSpec(
            "interior_point",
            "shape",
            POSITION_TYPE,
            "A position that is sure to lie in it",
        ),
        FunctionSpec("first_vertex", "shape", POSITION_TYPE, "The first stored vertex"),
        FunctionSpec(
            "point_along",
            "line, fraction",
            POSITION_TYPE,
            "The position at that share of the line's length",
        ),
        FunctionSpec(
            "distance_along",
            "line, x, y",
            "double",
            "How far along the line it comes closest to a position",
        ),
        FunctionSpec(
            "intersects",
            "a, b",
            "boolean",
            "Whether they share a point, borders included",
        ),
        FunctionSpec(
            "contains",
            "a, b",
            "boolean",
            "Whether b lies in a, and not only on its border",
        ),
        FunctionSpec(
            "segments_cross",
            "a, b",
            "boolean",
            "Whether two arrays of two positions cross between their ends",
        ),
        FunctionSpec(
            "distance", "a, b", "double", "The least distance; 0 if they meet"
        ),
        FunctionSpec(
            "step_to",
            "shape, x, y, tolerance",
            "struct<distance: double, dx: double, dy: double>",
            "The step from a position to the closest of its lines or rings; of tied segments, to the first",
        ),
        FunctionSpec(
            "intersection", "a, b", GEOMETRY_TYPE, "The points that both share"
        ),
        FunctionSpec("difference", "a, b", GEOMETRY_TYPE, "a without b"),
        FunctionSpec(
            "union_all", "shapes", GEOMETRY_TYPE, "The union of an array of shapes"
        ),
        FunctionSpec(
            "union_mosaic",
            "polygons",
            GEOMETRY_TYPE,
            "The same, quickly, for pieces that share only whole edges",
        ),
        FunctionSpec("convex_hull", "shape", GEOMETRY_TYPE, "The convex hull"),
        FunctionSpec(
            "buffer",
            "shape, distance, style",
            GEOMETRY_TYPE,
            "The shape grown or shrunk; see geometry.buffer",
        ),
        FunctionSpec(
            "offset_curve",
            "line, distance",
            GEOMETRY_TYPE,
            "A parallel curve; positive is to the left",
        ),
        FunctionSpec(
            "simplify",
            "shape, tolerance",
            GEOMETRY_TYPE,
            "Douglas-Peucker that keeps the shape valid",
        ),
        FunctionSpec(
            "simplify_by_area",
            "shape, area",
            GEOMETRY_TYPE,
            "Visvalingam-Whyatt with an area threshold",
        ),
        FunctionSpec(
            "triangulate",
            "polygons",
            GEOMETRY_TYPE,
            "A collection of triangles that cover it exactly",
        ),
        FunctionSpec(
            "affine",
            "shape, fx, fy, dx, dy",
            GEOMETRY_TYPE,
            "The shape scaled about the origin, then shifted",
        ),
    ],
    "Paths": [
        FunctionSpec(
            "coordinates",
            "shape",
            f"array<array<array<{VERTEX_TYPE}>>>",
            "Vertices by member and ring, with any z",
        ),
        FunctionSpec(
            "from_coordinates",
            "coordinates, dimension",
            GEOMETRY_TYPE,
            "A multi shape from sound geo_coordinates",
        ),
        FunctionSpec(
            "with_coordinates",
            "shape, coordinates",
            GEOMETRY_TYPE,
            "The shape with new geo_coordinates",
        ),
        FunctionSpec(
            "with_vertices",
            "shape, vertices",
            GEOMETRY_TYPE,
            "The shape with as many other vertices, in stored order",
        ),
        FunctionSpec(
            "with_z",
            "shape, z",
            GEOMETRY_TYPE,
            "The shape in three dimensions, at one height",
        ),
        FunctionSpec(
            "outline",
            "shape",
            GEOMETRY_TYPE,
            "A collection of its points, its lines and the rings of its polygons",
        ),
        FunctionSpec(
            "chain",
            "arcs",
            f"array<struct<src: bigint, dst: bigint, least: bigint, geom: {GEOMETRY_TYPE}>>",
            "Such structs joined end to end, with the least of their marks; a node may begin and end one line each",
        ),
        FunctionSpec(
            "shortcuts",
            "line, tolerance, splits",
            f"array<{GEOMETRY_TYPE}>",
            "The runs that Douglas-Peucker would replace by one segment each, if made to split so many levels deep",
        ),
    ],
    "Validity": [
        FunctionSpec(
            "inspect",
            "bytes, dimension",
            f"struct<status: string, bbox: {BBOX_TYPE}>",
            "See layers.inspect_shapes",
        ),
        FunctionSpec(
            "try_bounds",
            "bytes",
            BBOX_TYPE,
            "The bounding box of untrusted WKB; null if it is unreadable or empty",
        ),
        FunctionSpec(
            "repair",
            "polygons",
            GEOMETRY_TYPE,
            "A valid MultiPolygon with every lobe of rings that cross themselves",
        ),
    ],
    "Polygons": [
        FunctionSpec(
            "subdivide",
            "polygons, max_corners",
            f"array<{GEOMETRY_TYPE}>",
            "Its triangles, glued up to so many vertices",
        ),
        FunctionSpec(
            "medial_axis",
            "polygon, spacing, min_arc",
            GEOMETRY_TYPE,
            "Approximate centre lines, without short spurs",
        ),
        FunctionSpec(
            "join_rings",
            "ways",
            f"array<{GEOMETRY_TYPE}>",
            "(first node, last node, line) structs chained into rings",
        ),
        FunctionSpec(
            "nest_rings",
            "outers, inners",
            GEOMETRY_TYPE,
            "A MultiPolygon from outer and inner rings",
        ),
    ],
    "Cells": [
        FunctionSpec(
            "cell_runs",
            "shape, grid, first_row, last_row, by_centre",
            "array<struct<j: int, i_first: int, i_last: int>>",
            "See grids.cell_runs",
        ),
        FunctionSpec(
            "windows",
            "polygons",
            f"array<struct<geom: {GEOMETRY_TYPE}, bbox: {BBOX_TYPE}>>",
            "Disjoint boxes that cover it, each with the nearby rings; these are null if the box is wholly inside",
        ),
        FunctionSpec(
            "excerpts",
            "shape, margin",
            f"array<struct<geom: {GEOMETRY_TYPE}, bbox: {BBOX_TYPE}>>",
            "Disjoint boxes, each with a part that equals the shape there and for the margin to the east and north",
        ),
        FunctionSpec(
            "window_covers",
            "rings, x, y",
            "boolean",
            "Whether a position in a window is on or in the shape",
        ),
    ],
    "Geodesics": [
        FunctionSpec(
            "geodesic_distance",
            "lon1, lat1, lon2, lat2",
            "double",
            "Metres on the WGS84 ellipsoid",
        ),
        FunctionSpec(
            "destination",
            "lon, lat, azimuth, metres",
            POSITION_TYPE,
            "Where a geodesic on the WGS84 ellipsoid ends",
        ),
    ],
    "Variants": [
        FunctionSpec(
            "json_value",
            "text",
            "variant",
            "Exactly one JSON value, or null; of repeated keys the last counts",
        ),
        FunctionSpec(
            "json_paths",
            "variant",
            "array<struct<path: string, json_type: string, n_values: bigint>>",
            "How many values of each type lie at each path, such as $.a[].b",
        ),
    ],
    "Documents": [
        FunctionSpec(
            "json_object",
            "text",
            "string",
            "The text on one line if it is exactly one JSON object, else null",
        ),
        FunctionSpec(
            "json_indented", "json", "string", "JSON with line breaks and indents"
        ),
    ],
}

_REGISTRATION_LOCK = threading.Lock()
_REGISTERED_SESSIONS: WeakSet[SparkSession] = WeakSet()


def register(spark: SparkSession) -> SparkSession:
    """Register the ``geo_*`` functions with a session. Operators require them; jobs call this automatically."""
    with _REGISTRATION_LOCK:
        if spark not in _REGISTERED_SESSIONS:
            for class_name, specs in FUNCTIONS.items():
                kernel = Kernel(class_name)
                for spec in specs:
                    kernel.register(
                        spark, spec.name, spec.returns, spec.parameters.count(",") + 1
                    )
            _REGISTERED_SESSIONS.add(spark)
    return spark


def buffer(
    geom: str,
    distance: str,
    *,
    quad_segments: int = 8,
    cap: str = "round",
    join: str = "round",
    mitre_limit: float = 5,
) -> str:
    """Buffer a geometry by ``distance``; a negative distance shrinks polygons.

    ``quad_segments`` is the number of segments per quarter circle. ``cap`` is round, flat or square, and ``join`` is
    round, mitre or bevel.
    """
    return f"geo_buffer({geom}, {distance}, struct({quad_segments}, {_CAP_STYLES[cap]}, {_JOIN_STYLES[join]}, {double(mitre_limit)}))"


def line_between(x1: str, y1: str, x2: str, y2: str) -> str:
    """Build a straight LineString between two points."""
    return f"geo_line(array({position(x1, y1)}, {position(x2, y2)}))"


def position(x: str, y: str) -> str:
    """Build a struct<x, y> with both coordinates cast to double."""
    return f"named_struct('x', double({x}), 'y', double({y}))"


def translate_geometry(geom: str, dx: str, dy: str) -> str:
    """Translate a geometry by the offset (dx, dy)."""
    return f"geo_affine({geom}, 1, 1, {dx}, {dy})"


def scale(geom: str, x_factor: str, y_factor: str) -> str:
    """Scale a geometry about the origin."""
    return f"geo_affine({geom}, {x_factor}, {y_factor}, 0, 0)"


def regular_polygon(num_vertices: int, radius: float = 1) -> str:
    """Build a WKB literal for a regular polygon centred on the origin, with its first vertex due east."""
    angles = (
        math.tau * vertex_index / num_vertices
        for vertex_index in (*range(num_vertices), 0)
    )
    ring = b"".join(
        struct.pack("<2d", radius * math.cos(angle), radius * math.sin(angle))
        for angle in angles
    )
    return f"X'{(struct.pack('<BIII', 1, _WKB_POLYGON, 1, num_vertices + 1) + ring).hex()}'"


def circle(x: str, y: str, radius: str, num_vertices: int = 32) -> str:
    """Approximate a circle centred on (x, y) with a :func:`regular_polygon`."""
    return f"geo_affine({regular_polygon(num_vertices)}, {radius}, {radius}, {x}, {y})"


def empty(dimension: int) -> str:
    """Build an empty multi-geometry of the given dimension."""
    return f"geo_collect(cast(array() AS array<binary>), {dimension})"
