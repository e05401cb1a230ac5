"""Assemble OpenStreetMap-style nodes, ways and relations into features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoloom.functions.geometry import LINES, POLYGONS
from geoloom.functions.planar import located
from geoloom.functions.projections import MERCATOR
from geoloom.functions.sql import let, evaluate_once, is_in
from geoloom.functions.text import collect_sorted
from geoloom.operators.tables import aggregate, join_groups, lookup, union_all
from geoloom.session import materialize

# Tag keys that mark a closed way as an area, and the relation types that represent areas or routes.
AREA_KEYS = ("building", "landuse", "amenity")
AREA_RELATIONS = ("multipolygon", "boundary")
ROUTE_RELATIONS = ("route",)


def assemble_features(elements: DataFrame) -> DataFrame:
    """Return one row per tagged element, with ``element_id``, a ``tags`` map, ``layer`` and a Mercator ``geom``.

    Input rows have ``element_id`` (n, w or r followed by digits), ``lon``, ``lat``, ``refs``, ``ref_roles`` and
    ``tags`` as JSON. The layers are points, lines, multilines and polygons. An element that cannot be built has a
    null geometry and the reason in ``problem``.
    """
    position_expr = f"IF({located('lon', 'lat')}, {MERCATOR.forward('lon', 'lat')}, NULL) AS position"
    tags_expr = "from_json(geo_json_object(tags), 'map<string, string>') AS tags"
    parsed = materialize(
        elements.dropDuplicates(["element_id"]).selectExpr(
            "element_id", position_expr, "refs", "ref_roles", tags_expr
        )
    )
    nodes, ways, relations = (
        parsed.filter(f"startswith(element_id, '{prefix}')") for prefix in "nwr"
    )
    ways = materialize(_build_way_lines(ways, nodes))
    features = union_all(
        _build_node_features(nodes),
        _build_way_features(ways),
        _build_relation_features(relations, ways),
    )
    return features.filter("size(tags) > 0")


def _build_way_lines(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build each way's ``line`` from its nodes, or record the failure reason in ``problem``."""
    way_nodes = lookup(
        ways.selectExpr("element_id", "posexplode(refs) AS (stop_no, ref)"),
        nodes,
        {"ref": "element_id"},
        "true AS present",
        "position",
    )
    paths = aggregate(
        way_nodes,
        ["element_id"],
        "count(present) AS n_present",
        "count(position) AS n_located",
        f"{collect_sorted('position', 'stop_no')} AS path",
    )
    way_attributes = ways.selectExpr(
        "element_id",
        "tags",
        "greatest(size(refs), 0) AS n_refs",
        "try_element_at(refs, 1) AS first_node",
        "try_element_at(refs, -1) AS last_node",
    )
    problem_expr = """CASE WHEN n_refs < 2 THEN 'way of under two nodes' WHEN n_present < n_refs THEN 'absent node'
        WHEN n_located < n_refs THEN 'unlocated node' END"""
    return join_groups(way_attributes, paths, ["element_id"], "left").selectExpr(
        *way_attributes.columns,
        f"{problem_expr} AS problem",
        f"IF({problem_expr} IS NULL, geo_line(path), NULL) AS line",
    )


def _build_node_features(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "element_id",
        "tags",
        "'points' AS layer",
        "IF(position IS NULL, 'unlocated node', NULL) AS problem",
        "geo_point(position.x, position.y) AS geom",
    )


def _build_way_features(ways: DataFrame) -> DataFrame:
    is_area = f"n_refs >= 4 AND first_node = last_node AND exists(map_keys(tags), key -> {is_in('key', AREA_KEYS)})"
    return ways.selectExpr(
        "element_id",
        "tags",
        f"IF({is_area}, 'polygons', 'lines') AS layer",
        "problem",
        f"IF({is_area}, geo_multi(geo_polygon(geo_vertices(line)), {POLYGONS}), line) AS geom",
    )


def _build_relation_features(relations: DataFrame, ways: DataFrame) -> DataFrame:
    layer_expr = f"""CASE WHEN {is_in("tags['type']", AREA_RELATIONS)} THEN 'polygons'
        WHEN {is_in("tags['type']", ROUTE_RELATIONS)} THEN 'multilines' END"""
    supported_relations = relations.selectExpr("*", f"{layer_expr} AS layer").filter(
        "layer IS NOT NULL"
    )
    members = lookup(
        supported_relations.selectExpr(
            "element_id", "ref_roles", "posexplode(refs) AS (member_no, ref)"
        ).selectExpr(
            "element_id",
            "member_no",
            "ref",
            "get(ref_roles, member_no) <=> 'inner' AS is_inner",
        ),
        ways,
        {"ref": "element_id"},
        "struct(first_node, last_node, line) AS way",
        "problem",
    )
    grouped_members = aggregate(
        members,
        ["element_id"],
        "min(IF(way IS NULL, 'absent way', problem)) AS member_problem",
        f"{collect_sorted('struct(is_inner, way)', 'member_no')} AS members",
    )
    polygons_expr = let(
        "geo_nest_rings(_outers, _inners)",
        _outers="geo_join_rings(filter(members, member -> NOT member.is_inner).way)",
        _inners="geo_join_rings(filter(members, member -> member.is_inner).way)",
    )
    geom_expr = f"""CASE WHEN member_problem IS NOT NULL THEN NULL WHEN layer = 'polygons' THEN {polygons_expr}
        ELSE geo_collect(members.way.line, {LINES}) END"""
    problem_expr = """CASE WHEN members IS NULL THEN 'relation without members'
        WHEN geom IS NULL THEN coalesce(member_problem, 'rings do not close') END"""
    joined = join_groups(
        supported_relations.selectExpr("element_id", "tags", "layer"),
        grouped_members,
        ["element_id"],
        "left",
    )
    return joined.selectExpr("*", evaluate_once(geom_expr, "geom")).selectExpr(
        "element_id", "tags", "layer", f"{problem_expr} AS problem", "geom"
    )
