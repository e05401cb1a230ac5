"""Offset curves for lines, computed with one row per segment.

Each segment is offset perpendicularly, and outer corners are rounded with short tangents. A single spatial join, shared
by all distances, pairs these *pieces* with nearby segments of the same line. A segment's buffer is convex, so each pair
excludes at most one interval of the piece. The uncovered intervals are chained into curves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoloom.functions import planar
from geoloom.functions.geometry import LINES, empty, position
from geoloom.functions.sql import double, let
from geoloom.operators.layers import keeps_srid, with_shape
from geoloom.operators.spatial_join import box_join
from geoloom.operators.tables import aggregate
from geoloom.session import materialize, get_shuffle_partitions

TANGENTS_PER_QUARTER = 16
# Maximum gap bridged between consecutive pieces, as a fraction of the distance. Covers the tangent approximation error.
JOIN_GAP_TOLERANCE = 0.02

# Rounding tolerances for the minimum distance check, relative to the offset distance and to the coordinates.
_DISTANCE_ROUNDING = 1e-7
_POSITION_ROUNDING = 1e-14
_LEG_COLUMNS = ("_line", "_member", "_leg")


@keeps_srid
def offset_lines(lines: DataFrame, distances: str, name: str = "offset") -> DataFrame:
    """Explode the ``distances`` array into column ``name`` and replace each line with its offset curve.

    Positive distances offset to the left, negative ones to the right. The curve keeps the line's direction. Outer
    corners are rounded to within 0.13% of the distance. Sections closer than the distance to any member of the line are
    removed, so the result may be empty or a MultiLineString. A distance of 0 returns the line unchanged. A null line or
    a non-finite distance yields a null geometry.
    """
    lines_with_id = materialize(
        lines.selectExpr(
            "*", f"{distances} AS _distances", "monotonically_increasing_id() AS _line"
        )
    )
    segments = materialize(_legs(lines_with_id))
    curves = _chain_into_curves(
        _find_uncovered_intervals(
            _find_excluded_intervals(
                _pieces(segments).join(
                    _join_nearby_segments(segments), list(_LEG_COLUMNS)
                )
            )
        )
    )
    exploded = lines_with_id.selectExpr(
        "*", f"explode(_distances) AS {name}"
    ).selectExpr("*", f"double({name}) AS _distance")
    geom_expr = f"""CASE WHEN _distance = 0 OR geom IS NULL THEN geom WHEN size(_curves) = 1 THEN _curves[0]
        WHEN {_is_finite('_distance')} THEN coalesce(geo_collect(_curves, {LINES}), {empty(LINES)}) END"""
    result = with_shape(
        exploded.join(curves, ["_line", "_distance"], "left"), geom_expr
    )
    return result.drop("_line", "_distances", "_distance", "_curves")


def _legs(lines: DataFrame) -> DataFrame:
    """Return one row per ``_segment``, with the ``_next`` segment and the distinct, finite, non-zero ``_distances``."""
    valid_distances = f"filter(array_distinct(cast(_distances AS array<double>)), _d -> _d <> 0 AND {_is_finite('_d')})"
    members = lines.selectExpr(
        "_line",
        f"{valid_distances} AS _distances",
        "posexplode(geo_members(geom)) AS (_member, _path)",
    )
    segment_pairs = let(
        "transform(_rays, (_segment, _leg) -> struct(_leg, _segment, get(_rays, _leg + 1)))",
        _rays=f"transform(geo_segments(_path), _s -> {_ray_expr('_s.x1', '_s.y1', '_s.x2', '_s.y2')})",
    )
    segments = members.selectExpr(
        "* EXCEPT (_path)", f"inline({segment_pairs}) AS (_leg, _segment, _next)"
    )
    return segments.filter("size(_distances) > 0").repartition(
        get_shuffle_partitions(lines), *_LEG_COLUMNS
    )


def _join_nearby_segments(segments: DataFrame) -> DataFrame:
    """Pair each segment with itself and every ``_segment`` of the same line that may be too close to its pieces."""
    search_radius = f"{double(1 + JOIN_GAP_TOLERANCE)} * greatest(array_max(_distances), -array_min(_distances))"
    bbox = f"{planar.expand_bbox(_ray_bbox_expr('_segment'), search_radius)} AS bbox"
    candidates = segments.selectExpr(
        "_line", "_member AS _other_member", "_leg AS _other_leg", "_segment", bbox
    )
    pairs = box_join(segments.selectExpr(*_LEG_COLUMNS, bbox), candidates, ["_line"])
    return pairs.selectExpr(
        *_LEG_COLUMNS,
        "_segment",
        "_member = _other_member AND _leg = _other_leg AS _is_own",
    )


def _pieces(segments: DataFrame) -> DataFrame:
    """Return each offset segment and its corner tangents, indexed by ``_step``. Chords would cut into the corner."""

    def offset_point(distance_along: str, angle: str, radius: str) -> str:
        x, y = _point_along_ray("_segment", distance_along)
        return position(
            f"{x} - {radius} * sin(_heading + {angle})",
            f"{y} + {radius} * cos(_heading + {angle})",
        )

    cross = "_segment.dx * _next.dy - _segment.dy * _next.dx"
    dot = "_segment.dx * _next.dx + _segment.dy * _next.dy"
    turn_angle = f"IF(({cross}) * _distance <= 0, -sign(_distance) * abs(atan2({cross}, {dot})), 0)"
    corners = segments.selectExpr("*", "explode(_distances) AS _distance").selectExpr(
        "*",
        "atan2(_segment.dy, _segment.dx) AS _heading",
        f"{turn_angle} AS _turn",
        f"int(ceil(abs({turn_angle}) / pi() * {2 * TANGENTS_PER_QUARTER})) AS _bends",
    )
    start = offset_point("0", "0", "_distance")
    end = offset_point("_segment.length", "_turn", "_distance")
    arc_vertex = offset_point(
        "_segment.length",
        "_turn * (_k - 0.5D) / _bends",
        "_distance / cos(_turn / _bends / 2)",
    )
    arc_vertices = (
        f"IF(_bends = 0, array(), transform(sequence(1, _bends), _k -> {arc_vertex}))"
    )
    rays = let(
        f"transform(slice(_path, 2, _bends + 1), (_to, _k) -> {_ray_expr('_path[_k].x', '_path[_k].y', '_to.x', '_to.y')})",
        _path=f"concat(array({start}), {arc_vertices}, array({end}))",
    )
    return corners.selectExpr(
        *_LEG_COLUMNS, "_distance", f"posexplode({rays}) AS (_step, _piece)"
    ).filter("_piece.length > 0")


def _find_excluded_intervals(pairs: DataFrame) -> DataFrame:
    """Return the interval (``_low`` to ``_high``) of each piece that lies inside the paired segment's buffer.

    Interval endpoints lie on the buffer's round caps or parallel sides. A piece's own segment marks the piece's end.
    """
    tolerance = f"{double(_POSITION_ROUNDING)} * (abs(_segment.x) + abs(_segment.y) + _segment.length)"
    delta_x = "(_piece.x - _segment.x)"
    delta_y = "(_piece.y - _segment.y)"
    local_coords = pairs.selectExpr(
        "*",
        f"greatest(abs(_distance) * {double(1 - _DISTANCE_ROUNDING)} - {tolerance}, 0) AS _radius",
        f"{delta_x} * _segment.dx + {delta_y} * _segment.dy AS _x",
        f"{delta_y} * _segment.dx - {delta_x} * _segment.dy AS _y",
        "_piece.dx * _segment.dx + _piece.dy * _segment.dy AS _dx",
        "_piece.dy * _segment.dx - _piece.dx * _segment.dy AS _dy",
    )
    intersections = []
    for sign in "+-":
        for x in ("_x", "(_x - _segment.length)"):
            perp_distance = f"abs({x} * _dy - _y * _dx)"
            half_chord = (
                f"sqrt((_radius - {perp_distance}) * (_radius + {perp_distance}))"
            )
            intersections.append(
                f"IF({perp_distance} < _radius, {sign}{half_chord} - {x} * _dx - _y * _dy, NULL)"
            )
        side_intersection = f"({sign}_radius - _y) / _dy"
        intersects_side = f"_dy <> 0 AND abs(2 * (_x + {side_intersection} * _dx) - _segment.length) <= _segment.length"
        intersections.append(f"IF({intersects_side}, {side_intersection}, NULL)")
    bounds = ", ".join(
        f"IF(_is_own, _piece.length, {func}({', '.join(intersections)}))"
        for func in ("least", "greatest")
    )
    intervals = local_coords.selectExpr(
        *_LEG_COLUMNS,
        "_distance",
        "_step",
        "_piece",
        "_is_own",
        f"inline(array(struct({bounds}))) AS (_low, _high)",
    )
    return intervals.filter(
        "_is_own OR _low < _high AND _low < _piece.length AND _high > 0"
    )


def _find_uncovered_intervals(intervals: DataFrame) -> DataFrame:
    """Return the endpoints ``_from`` and ``_to`` of the uncovered gap, if any, before each excluded interval."""
    preceding_window = """PARTITION BY _line, _member, _leg, _distance, _step ORDER BY _low, _high
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    with_running_max = intervals.selectExpr(
        "*", f"greatest(max(_high) OVER ({preceding_window}), 0) AS _clear"
    )
    return with_running_max.filter("_clear < _low").selectExpr(
        *_LEG_COLUMNS,
        "_distance",
        "_step",
        "_low",
        f"{position(*_point_along_ray('_piece', '_clear'))} AS _from",
        f"{position(*_point_along_ray('_piece', '_low'))} AS _to",
    )


def _chain_into_curves(intervals: DataFrame) -> DataFrame:
    """Merge contiguous intervals into ``_curves`` per line and distance. A gap over the tolerance starts a new one."""
    window = "OVER (PARTITION BY _line, _distance ORDER BY _member, _leg, _step, _low)"
    gap = planar.distance("_last.x", "_last.y", "_from.x", "_from.y")
    is_run_start = (
        f"({gap} <= {double(JOIN_GAP_TOLERANCE)} * abs(_distance)) IS NOT TRUE"
    )
    with_previous = intervals.selectExpr(
        "*", f"lag(_to) {window} AS _last", f"row_number() {window} AS _place"
    )
    runs = with_previous.selectExpr("*", f"count_if({is_run_start}) {window} AS _run")
    steps_expr = "sort_array(collect_list(struct(_place, _from, _to))) AS _steps"
    paths = aggregate(runs, ["_line", "_distance", "_run"], steps_expr)
    curves = paths.filter("exists(_steps, _s -> _s._to <> _steps[0]._from)").selectExpr(
        "*", "geo_line(array_prepend(_steps._to, _steps[0]._from)) AS _curve"
    )
    return aggregate(
        curves,
        ["_line", "_distance"],
        "sort_array(collect_list(struct(_run, _curve)))._curve AS _curves",
    )


def _ray_expr(x1: str, y1: str, x2: str, y2: str) -> str:
    """Build a struct expression holding a segment's start point, unit direction and length."""
    length = planar.distance(x1, y1, x2, y2)
    dx = f"try_divide({x2} - {x1}, {length})"
    dy = f"try_divide({y2} - {y1}, {length})"
    return f"struct({x1} AS x, {y1} AS y, {dx} AS dx, {dy} AS dy, {length} AS length)"


def _point_along_ray(ray: str, length: str) -> tuple[str, str]:
    return f"({ray}.x + {length} * {ray}.dx)", f"({ray}.y + {length} * {ray}.dy)"


def _ray_bbox_expr(ray: str) -> str:
    return planar.segment_bbox(
        f"{ray}.x", f"{ray}.y", *_point_along_ray(ray, f"{ray}.length")
    )


def _is_finite(value: str) -> str:
    return f"abs({value}) < double('Infinity')"
