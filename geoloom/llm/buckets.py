"""Cluster hash bucket members without materializing all pairs or sending an oversized bucket to a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from geoloom.operators.components import connected_components
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate
from geoloom.session import materialize, drop_materialized, get_shuffle_partitions

EDGE_SCHEMA = "src bigint, dst bigint"

_SAMPLING_HASH = "xxhash64(bucket, node)"


def find_collisions(members: DataFrame) -> DataFrame:
    """Filter distinct (``bucket``, ``node``) bigint pairs to buckets with multiple nodes and add the bucket ``size``."""
    bucket_sizes = materialize(
        aggregate(members, ["bucket"], "count(*) AS size").filter("size > 1")
    )
    collisions = materialize(join_back(members, bucket_sizes, ["bucket"], "inner"))
    drop_materialized(bucket_sizes)
    return collisions


def cluster(
    collisions: DataFrame, find_edges: Callable[[DataFrame], DataFrame], group_size: int
) -> DataFrame:
    """Return the connected ``component`` of every linked ``node`` in the output of :func:`find_collisions`.

    The result matches an all-pairs comparison within each bucket. ``find_edges`` takes lists of up to roughly
    ``group_size`` ``nodes`` and returns the edges (``EDGE_SCHEMA``) within each list. Oversized buckets are first
    split randomly into such lists, which connects a dense cluster of near-duplicates in linear time. Only nodes
    outside the bucket's largest component are then compared with all the others.
    """
    salted = collisions.selectExpr(
        "bucket", "node", f"pmod({_SAMPLING_HASH}, ceil(size / {group_size})) AS part"
    )
    edges = materialize(find_edges(_collect_candidate_groups(salted)).distinct())
    components = materialize(connected_components(edges))
    oversized = collisions.filter(f"size > {group_size}")
    if oversized.isEmpty():
        return components
    labelled = oversized.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    remaining_edges = find_edges(
        _collect_candidate_groups(_pair_slices(materialize(labelled), group_size // 2))
    )
    return materialize(connected_components(edges.union(remaining_edges).distinct()))


def _pair_slices(labelled: DataFrame, slice_size: int) -> DataFrame:
    """Assign a ``part`` to each pair of slices in a bucket, unless both belong to its largest component."""
    component_sizes = aggregate(
        labelled, ["bucket", "component"], "count(*) AS members"
    )
    largest_components = aggregate(
        component_sizes, ["bucket"], "max(struct(members, component)) AS largest"
    )
    unresolved = join_back(labelled, largest_components, ["bucket"]).filter(
        "largest.members < size"
    )
    with_slice_counts = unresolved.selectExpr(
        "bucket",
        "node",
        "component = largest.component AS inside",
        f"ceil((size - largest.members) / {slice_size}) AS outer_slices",
        f"ceil(largest.members / {slice_size}) AS inner_slices",
    )
    slice_pairs = with_slice_counts.selectExpr(
        "bucket",
        "node",
        f"IF(inside, outer_slices + pmod({_SAMPLING_HASH}, inner_slices), pmod({_SAMPLING_HASH}, outer_slices)) AS own",
        "explode(sequence(0, outer_slices + IF(inside, 0, inner_slices) - 1)) AS other",
    )
    return slice_pairs.filter("own <> other").selectExpr(
        "bucket", "node", "sort_array(array(own, other)) AS part"
    )


def _collect_candidate_groups(assignments: DataFrame) -> DataFrame:
    """Collect the ``nodes`` in each (``bucket``, ``part``) group, deduplicating identical lists across buckets."""
    groups = aggregate(
        assignments, ["bucket", "part"], "sort_array(collect_list(node)) AS nodes"
    )
    return (
        groups.select("nodes")
        .repartition(get_shuffle_partitions(assignments), "nodes")
        .distinct()
    )


def spanning_edges(groups: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Return edges that span the connected components of each group's symmetric boolean adjacency matrix.

    The result follows ``EDGE_SCHEMA`` and has at most one edge per node.
    """
    sources, targets = [], []
    for nodes, adjacency in groups:
        unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
        while unvisited.any():
            root = unvisited.argmax()
            unvisited[root] = False
            frontier = [root]
            while len(
                frontier := np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            ):
                unvisited[frontier] = False
                sources += [int(nodes[root])] * len(frontier)
                targets += nodes[frontier].tolist()
    return pa.record_batch(
        {"src": pa.array(sources, pa.int64()), "dst": pa.array(targets, pa.int64())}
    )
