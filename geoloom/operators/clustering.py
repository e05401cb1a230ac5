"""Exact density-based clustering of points (DBSCAN, Ester et al. 1996) on a grid (Gunawan 2013).

Cells are small enough that all points in a cell are neighbours. Dense regions are therefore processed per cell,
without enumerating the pairs of points within them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geoloom.functions import planar
from geoloom.functions.geometry import position
from geoloom.functions.sql import double
from geoloom.operators.components import connected_components
from geoloom.operators.layers import point_layer
from geoloom.operators.nearest import nearest
from geoloom.operators.skew import join_back
from geoloom.operators.spatial_join import join_points_within_distance
from geoloom.operators.tables import aggregate, join_groups, lookup, union_all
from geoloom.session import materialize, materialize_and_count

CELLS_PER_RADIUS = 1.5

_FORWARD_NEIGHBOUR_OFFSETS = [
    (di, dj) for di in range(3) for dj in range(-2, 3) if (di, dj) > (0, 0)
]


def cluster_single_linkage(
    points: DataFrame, key: str, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Cluster points connected by hops of at most ``radius``, adding ``cluster_id`` and ``cluster_size``.

    The cluster ID is the minimum key in the cluster. Both columns are null for rows without coordinates.
    """
    indexed_points = _with_cell(points, radius, by)
    valid_points = indexed_points.filter("_cell IS NOT NULL")
    extreme_points = ", ".join(
        position(f"{agg_func}(x, {direction})", f"{agg_func}(y, {direction})")
        for agg_func in ("min_by", "max_by")
        for direction in ("x", "y", "x + y", "x - y")
    )
    cells = materialize(
        aggregate(
            valid_points,
            ["_cell"],
            f"min({key}) AS least_key",
            "count(*) AS n_points",
            f"{planar.box('min(x)', 'min(y)', 'max(x)', 'max(y)')} AS bbox",
            f"array_distinct(array({extreme_points})) AS outposts",
        )
    )
    components = connected_components(
        _build_cell_edges(cells, valid_points, radius, by)
    )
    labelled = materialize(
        lookup(cells, components, {"_cell": "node"}, "component").selectExpr(
            "_cell", "least_key", "n_points", "coalesce(component, _cell) AS component"
        )
    )
    clusters = aggregate(
        labelled,
        ["component"],
        "min(least_key) AS cluster_id",
        "sum(n_points) AS cluster_size",
    )
    cell_clusters = join_back(labelled, clusters, ["component"]).selectExpr(
        "_cell", "cluster_id", "cluster_size"
    )
    return join_back(indexed_points, materialize(cell_clusters), ["_cell"]).drop(
        "_cell"
    )


def dbscan(
    points: DataFrame, key: str, radius: float, min_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Cluster points with DBSCAN, adding ``kind`` (core, border or noise) and ``cluster_id``.

    A core point has at least ``min_points`` points within ``radius``, including itself. The cluster ID is the minimum
    key of the cluster's core points. A border point reachable from several clusters gets the lowest cluster ID.
    """
    location_keys = [*by, "x", "y"]
    valid_points = points.filter("x IS NOT NULL AND y IS NOT NULL")
    locations = _with_cell(
        aggregate(
            valid_points,
            location_keys,
            f"min({key}) AS least_key",
            "count(*) AS weight",
        ),
        radius,
        by,
    )
    cell_density = aggregate(
        locations, ["_cell"], f"sum(weight) >= {min_points} AS crowded"
    )
    locations = materialize(
        join_groups(locations, cell_density, ["_cell"]).drop("_cell")
    )

    # Sparse cells contain few points, so the join fan-out per location is bounded.
    neighbours = materialize(
        join_points_within_distance(
            locations.drop("least_key", "crowded"),
            locations.filter("NOT crowded").selectExpr(*location_keys),
            radius,
            by,
        )
    )
    sparse_location_keys = [*by, "other_x", "other_y"]
    neighbour_counts = aggregate(neighbours, sparse_location_keys, "sum(weight)").toDF(
        *location_keys, "in_reach"
    )
    core = join_groups(locations, neighbour_counts, location_keys, "left").filter(
        f"crowded OR in_reach >= {min_points}"
    )
    core = cluster_single_linkage(
        materialize(core.selectExpr(*location_keys, "least_key")),
        "least_key",
        radius,
        by,
    )
    core = materialize(core.selectExpr(*location_keys, "cluster_id"))

    reachable = join_groups(neighbours, core, location_keys).selectExpr(
        *by, "other_x AS x", "other_y AS y", "cluster_id"
    )
    candidate_labels = union_all(
        core.selectExpr("*", "true AS is_core"),
        reachable.selectExpr("*", "false AS is_core"),
    )
    labels = aggregate(
        candidate_labels,
        location_keys,
        "IF(max(is_core), 'core', 'border') AS _kind",
        "min(cluster_id) AS cluster_id",
    )
    labelled = join_back(points, labels, location_keys)
    return labelled.selectExpr(
        "* EXCEPT (_kind, cluster_id)", "coalesce(_kind, 'noise') AS kind", "cluster_id"
    )


def cell_key(group_exprs: Sequence[str], i: str, j: str) -> str:
    """Return a SQL expression for the composite key of a group and a cell."""
    return f"struct({', '.join([*group_exprs, f'{i} AS _i', f'{j} AS _j'])})"


def forward_neighbour_keys(by: Sequence[str]) -> str:
    """Return a SQL array of keys for half the cells within the radius of ``_cell``, so each cell pair occurs once."""
    group_exprs = [f"_cell.{name} AS {name}" for name in by]
    return f"array({', '.join(cell_key(group_exprs, f'_cell._i + {di}', f'_cell._j + {dj}') for di, dj in _FORWARD_NEIGHBOUR_OFFSETS)})"


def _with_cell(points: DataFrame, radius: float, by: Sequence[str]) -> DataFrame:
    cell_size = double(radius / CELLS_PER_RADIUS)
    cell_expr = cell_key(by, f"floor(x / {cell_size})", f"floor(y / {cell_size})")
    return points.selectExpr(
        "*", f"IF(x IS NULL OR y IS NULL, NULL, {cell_expr}) AS _cell"
    )


def _gap(a: str, b: str) -> str:
    """Return a SQL expression for the minimum distance between two bounding boxes."""
    dx, dy = (
        f"greatest(0, {a}.{axis}min - {b}.{axis}max, {b}.{axis}min - {a}.{axis}max)"
        for axis in "xy"
    )
    return planar.distance("0", "0", dx, dy)


def _build_cell_edges(
    cells: DataFrame, points: DataFrame, radius: float, by: Sequence[str]
) -> DataFrame:
    """Build edges between cells that have a pair of points within ``radius`` of each other.

    The cells' bounding boxes and extreme points resolve nearly every pair. The rest use a nearest-neighbour search.
    """
    radius_expr = double(radius)
    summary_exprs = ("bbox", "outposts", "size(outposts) = n_points AS complete")
    dst_cells = cells.selectExpr("_cell", *summary_exprs).toDF(
        "dst", "other_bbox", "other_outposts", "other_complete"
    )
    distance_expr = planar.distance("a.x", "a.y", "b.x", "b.y")
    pairs, unresolved_count = materialize_and_count(
        cells.selectExpr(
            "_cell AS src",
            *summary_exprs,
            f"explode({forward_neighbour_keys(by)}) AS dst",
        )
        .join(dst_cells, "dst")
        .filter(f"{_gap('bbox', 'other_bbox')} <= {radius_expr}")
        .selectExpr(
            "*",
            f"exists(outposts, a -> exists(other_outposts, b -> {distance_expr} <= {radius_expr})) AS linked",
        )
        .filter("linked OR NOT (complete AND other_complete)")
        .selectExpr("src", "dst", "bbox", "other_bbox", "linked"),
        "NOT linked",
    )
    edges = pairs.filter("linked").selectExpr("src", "dst")
    if unresolved_count == 0:
        return edges
    endpoints = pairs.filter("NOT linked").selectExpr(
        "src", "dst", "stack(2, src, other_bbox, dst, bbox) AS (_cell, facing)"
    )
    # A cell has at most 24 neighbours, so its unresolved pairs fit in one row.
    unresolved_pairs = aggregate(
        endpoints, ["_cell"], "collect_list(struct(src, dst, facing)) AS pairs"
    )
    positions = points.selectExpr("_cell", "x", "y").distinct()
    candidates = materialize(
        join_back(positions, unresolved_pairs, ["_cell"], "inner", sample_from=points)
        .selectExpr("_cell", "x", "y", "inline(pairs)")
        .filter(f"{_gap(planar.box('x', 'y', 'x', 'y'), 'facing')} <= {radius_expr}")
        .selectExpr("src", "dst", "_cell = src AS in_src", "x", "y")
    )
    src_points = point_layer(candidates.filter("in_src")).drop("in_src")
    dst_points = point_layer(candidates.filter("NOT in_src")).drop("x", "y")
    matches = nearest(src_points, dst_points, by=["src", "dst"], max_distance=radius)
    return union_all(edges, matches.selectExpr("src", "dst").distinct())
