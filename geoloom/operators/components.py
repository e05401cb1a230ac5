"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from geoloom.jvm import Kernel
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate
from geoloom.session import materialize, materialize_and_count, drop_materialized

EDGES_PER_TASK = 200_000

_BATCHES_KERNEL = Kernel("Batches")


def connected_components(edges: DataFrame, block: str | None = None) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the undirected edges (``src``, ``dst``).

    Nodes can be of any sortable type, and a component is identified by one of its nodes. Each iteration merges every
    node into the neighbour with the lowest hash, which shrinks the graph by a constant factor regardless of its
    diameter. Once at most EDGES_PER_TASK edges remain, the rest is solved in a single task.

    ``block`` optionally names a column that partitions nearby edges into groups of bounded size. Each group is then
    solved locally first, leaving only the links between groups for the iterations.
    """
    node_type = dict(edges.dtypes)["src"]
    collect_expr = "sort_array(collect_list(struct(src, dst))) AS edges"
    components_expr = inline(
        _BATCHES_KERNEL.call(
            "components",
            f"array<struct<node: {node_type}, component: {node_type}>>",
            "edges",
        )
    )
    leader_mappings = []
    if block is not None:
        block_components = aggregate(edges, [block], collect_expr).select(
            components_expr
        )
        node_components = materialize(
            aggregate(
                block_components,
                ["node"],
                "sort_array(collect_set(component)) AS names",
            )
        )
        edges = (
            node_components.filter("size(names) > 1")
            .selectExpr("names[0] AS src", "explode(names) AS dst")
            .distinct()
        )
        leader_mappings.append(node_components.selectExpr("node", "names[0] AS leader"))

    edges, edge_count = materialize_and_count(edges.selectExpr("src", "dst"))
    while edge_count > EDGES_PER_TASK:
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        contracted = edges
        for endpoint in ("src", "dst"):
            endpoint_leaders = leaders.selectExpr(
                f"node AS {endpoint}", f"leader AS {endpoint}_leader"
            )
            contracted = join_back(
                contracted, endpoint_leaders, [endpoint], sample_from=edges
            )
        contracted = contracted.filter("src_leader <> dst_leader").selectExpr(
            "least(src_leader, dst_leader) AS src",
            "greatest(src_leader, dst_leader) AS dst",
        )
        previous_edges, (edges, edge_count) = edges, materialize_and_count(
            contracted.distinct()
        )
        drop_materialized(previous_edges)
        leader_mappings.append(leaders)

    labels = edges.selectExpr(collect_expr).select(components_expr)
    for leaders in reversed(leader_mappings):
        propagated = join_back(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = propagated.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    src, dst = (
        f"named_struct('draw', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in ("src", "dst")
    )
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"least({src}, {dst}) AS offer"
    )
    return aggregate(candidates, ["node"], "min(offer).node AS leader")
