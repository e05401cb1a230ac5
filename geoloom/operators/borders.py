"""Topology-preserving simplification of a whole layer, keeping shared borders consistent between neighbours.

A *node* is a position where rings or lines end, meet or diverge, and an *arc* connects two consecutive nodes. Each
distinct arc is simplified once with Douglas-Peucker. A run of its vertices is replaced by one segment only if the
run's convex hull contains no other vertex of the layer (after Saalfeld 1999), which is checked with a spatial join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoloom.functions.sql import double, let, evaluate_once
from geoloom.functions.vertices import dedupe_consecutive_vertices
from geoloom.operators.layers import keeps_srid, with_shape
from geoloom.operators.skew import join_back
from geoloom.operators.spatial_join import join_points_to_boxes
from geoloom.operators.tables import aggregate, join_groups, union_all
from geoloom.session import materialize, materialize_and_count, drop_materialized

SEGMENTS_PER_ARC = 1024
SPLITS_PER_BLOCKED_RUN = 2

_POSITION_COLUMNS = ["x", "y"]
_PATH_COLUMNS = ["_shape", "_member", "_ring"]


@keeps_srid
def simplify_together(
    layer: DataFrame, key: str, dimension: int, tolerance: float
) -> DataFrame:
    """Simplify a layer of valid lines or polygons with a unique ``key``, returning multi-geometries.

    No vertex is moved or added, Z values are preserved, and a removed vertex lies within ``tolerance`` of the segment
    that replaces it. A position is removed from all geometries or from none. Provided geometries touch only at shared
    vertices, they stay valid, keep all their rings, and gain no gaps, overlaps or crossings. Null and empty
    geometries become null.

    A ring keeps its first vertex, and at least four vertices if it has that many and touches no other ring. The
    result is independent of the partitioning and of the direction in which a border is stored.
    """
    if not tolerance >= 0:
        raise ValueError("The tolerance must not be negative")
    vertices = materialize(_explode_path_vertices(layer, key))
    is_node = "bool_or(_between IS NULL) OR min(_between) <> max(_between) AS _is_node"
    positions = materialize(aggregate(vertices, _POSITION_COLUMNS, is_node))
    arcs = materialize(_extract_arcs(join_back(vertices, positions, _POSITION_COLUMNS)))
    removable = _find_removable_vertices(
        _with_forced_splits(arcs), positions.drop("_is_node"), tolerance
    )
    drop_materialized(positions, arcs)

    retained = join_back(
        vertices, removable.selectExpr("*", "true AS _is_dropped"), _POSITION_COLUMNS
    ).filter("_is_dropped IS NULL")
    simplified = join_groups(
        layer.drop("geom", "bbox"),
        _collect_coordinates(retained).toDF(key, "_nested"),
        [key],
        "left",
    )
    return with_shape(simplified, f"geo_from_coordinates(_nested, {dimension})").drop(
        "_nested"
    )


def _explode_path_vertices(layer: DataFrame, key: str) -> DataFrame:
    """Return one row per vertex. ``_between`` hashes its two neighbours, or is null where the path ends or reverses."""
    members = layer.selectExpr(
        f"{key} AS _shape", "posexplode(geo_coordinates(geom)) AS (_member, _paths)"
    )
    rings = members.selectExpr(
        "_shape", "_member", "posexplode(_paths) AS (_ring, _path)"
    )
    # Adding zero normalises -0.0 to 0.0, so both count as the same position.
    cleaned_path = f"transform({dedupe_consecutive_vertices('_path')}, _at -> struct(_at.x + 0D AS x, _at.y + 0D AS y, _at.z AS z))"
    paths = rings.selectExpr(
        *_PATH_COLUMNS, evaluate_once(cleaned_path, "_path")
    ).filter("size(_path) > 1")
    prev_vertex, next_vertex = (
        f"struct(get(_path, _k {offset}).x AS x, get(_path, _k {offset}).y AS y)"
        for offset in ("- 1", "+ 1")
    )
    passes_through = (
        f"_k BETWEEN 1 AND size(_path) - 2 AND {prev_vertex} <> {next_vertex}"
    )
    neighbour_hash = (
        f"IF({passes_through}, xxhash64({prev_vertex}) ^ xxhash64({next_vertex}), NULL)"
    )
    vertex_expr = f"struct(_k AS _step, _at.x AS x, _at.y AS y, _at.z AS z, {neighbour_hash} AS _between)"
    return paths.selectExpr(
        *_PATH_COLUMNS, f"inline(transform(_path, (_at, _k) -> {vertex_expr}))"
    )


def _extract_arcs(vertices: DataFrame) -> DataFrame:
    """Return the distinct arcs as ``line`` with their sorted ``_ends``, splitting long arcs.

    Each window partition contains a single path.
    """
    node_count = f"count_if(_is_node) OVER (PARTITION BY {', '.join(_PATH_COLUMNS)} ORDER BY _step ROWS UNBOUNDED PRECEDING)"
    arc_vertices = vertices.selectExpr("*", f"{node_count} AS _nodes").selectExpr(
        "*", "explode(sequence(_nodes - int(_is_node), _nodes)) AS _arc"
    )
    arcs = aggregate(
        arc_vertices,
        [*_PATH_COLUMNS, "_arc"],
        "sort_array(collect_list(struct(_step, x, y))) AS _run",
    )
    canonical_line = let(
        "geo_line(least(_line, reverse(_line)))",
        _line="transform(_run, _at -> struct(_at.x, _at.y))",
    )
    distinct_arcs = (
        arcs.filter("size(_run) > 1").selectExpr(f"{canonical_line} AS line").distinct()
    )
    split_arcs = distinct_arcs.selectExpr(
        f"explode(geo_stretches(line, {SEGMENTS_PER_ARC}).geom) AS line"
    )
    endpoints = let(
        "sort_array(array(_all[0], element_at(_all, -1)))", _all="geo_vertices(line)"
    )
    return split_arcs.selectExpr("line", f"{endpoints} AS _ends")


def _with_forced_splits(arcs: DataFrame) -> DataFrame:
    """Add the ``_splits`` needed to keep a loop, or two arcs between the same nodes, from collapsing to zero area."""
    shared_endpoints = aggregate(arcs, ["_ends"], "count(*) AS _twins").filter(
        "_twins > 1"
    )
    splits_expr = "IF(_ends[0] = _ends[1], 2, int(_twins IS NOT NULL)) AS _splits"
    return join_back(arcs, shared_endpoints, ["_ends"]).selectExpr("line", splits_expr)


def _find_removable_vertices(
    lines: DataFrame, obstacles: DataFrame, tolerance: float
) -> DataFrame:
    """Return the interior vertices of all runs whose convex hull contains only their own vertices.

    A blocked run is split and retried against only the vertices in its hull. Each split shortens it by at least a
    third, so there are few iterations, and all but the first are small.
    """
    removable_dfs, materialized_dfs = [], []
    while True:
        shortcuts = lines.selectExpr(
            f"explode(geo_shortcuts(line, {double(tolerance)}, _splits)) AS line"
        )
        runs = materialize(
            with_shape(shortcuts, "geo_convex_hull(line)").selectExpr(
                "*",
                "monotonically_increasing_id() AS _run",
                "geo_n_vertices(line) AS _own",
            )
        )
        candidates = join_points_to_boxes(obstacles, runs.drop("line"))
        vertices_in_hull = materialize(
            candidates.filter("geo_intersects(other_geom, geo_point(x, y))").select(
                "_run", "_own", "x", "y"
            )
        )
        conflicts = aggregate(
            vertices_in_hull, ["_run", "_own"], "count(*) AS _held"
        ).filter("_held <> _own")
        blocked_runs, blocked_count = materialize_and_count(conflicts.select("_run"))
        materialized_dfs += [runs, vertices_in_hull, blocked_runs]
        unblocked_runs = runs.join(blocked_runs, "_run", "left_anti")
        removable_dfs.append(
            unblocked_runs.selectExpr("inline(slice(geo_vertices(line), 2, _own - 2))")
        )
        if not blocked_count:
            break
        lines = runs.join(blocked_runs, "_run").selectExpr(
            "line", f"{SPLITS_PER_BLOCKED_RUN} AS _splits"
        )
        obstacles = (
            vertices_in_hull.join(blocked_runs, "_run")
            .select(*_POSITION_COLUMNS)
            .distinct()
        )
    positions = materialize(union_all(*removable_dfs))
    drop_materialized(*materialized_dfs)
    return positions


def _collect_coordinates(vertices: DataFrame) -> DataFrame:
    """Collect each geometry's vertices into arrays nested by member and ring, using a single shuffle."""
    nested = vertices.selectExpr(
        *_PATH_COLUMNS, "_step", "struct(x, y, z) AS _nested"
    ).repartition("_shape")
    for depth, sort_column in ((3, "_step"), (2, "_ring"), (1, "_member")):
        collect_expr = f"sort_array(collect_list(struct({sort_column}, _nested)))._nested AS _nested"
        nested = aggregate(nested, _PATH_COLUMNS[:depth], collect_expr)
    return nested
