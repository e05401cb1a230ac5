"""Exact density-based clustering (DBSCAN) of points, lines and polygons using the distance between whole shapes.

Outlines are rasterized onto a grid fine enough that all shapes in a cell are neighbours. A shape is *dense*
(``_packed``) if it intersects a cell with enough other shapes to make it a core shape. Dense shapes are connected
per cell, without enumerating their pairs. Each cell holds only a few *sparse* shapes, so pairing those with all their
neighbours takes linear work.

Most cells of a long line contain no other shape. Cells are therefore stored as bitmasks of square *blocks*, and are
exploded into rows only where a block holds enough shapes, or several groups, to affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from geoloom.functions.geometry import POLYGONS
from geoloom.functions.sql import double
from geoloom.operators.clustering import (
    CELLS_PER_RADIUS,
    cell_key,
    forward_neighbour_keys,
)
from geoloom.operators.components import connected_components
from geoloom.operators.grids import Grid, find_intersecting_cells
from geoloom.operators.layers import explode_members, shapes_to_points, with_shape
from geoloom.operators.nearest import nearest
from geoloom.operators.skew import join_back
from geoloom.operators.spatial_join import points_in_polygons, spatial_join
from geoloom.operators.tables import aggregate, first_per_key, union_all
from geoloom.session import (
    run_concurrently,
    materialize,
    materialize_and_count,
    drop_materialized,
    get_shuffle_partitions,
)

SEGMENTS_PER_PIECE = 8

# A block has 8 by 8 cells, one for each bit of a bigint.
_BLOCK_COLUMNS = ("_block_i", "_block_j")
_DIGEST_EXPR = "unhex(sha2(geom, 256)) AS _digest"


def cluster_shapes(
    layer: DataFrame, key: str, radius: float, min_shapes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``kind`` (core, border or noise), ``cluster_id`` and ``cluster_size`` to a layer of valid shapes.

    Shapes in the same group are neighbours if they are within ``radius``, inclusive. A core shape has at least
    ``min_shapes`` neighbours, including itself and its duplicates. A cluster's ID is the minimum key of its core shapes,
    and a border shape is assigned to the neighbouring cluster with the lowest ID. Rows without a shape are noise.
    """
    if not radius > 0:
        raise ValueError("The radius must be positive")
    grid = Grid(0, 0, radius / CELLS_PER_RADIUS, radius / CELLS_PER_RADIUS)
    shapes, pieces, shape_cells = _rasterize_outlines(
        layer.filter("bbox IS NOT NULL"), key, grid, min_shapes, by
    )
    outline_pairs, containment_pairs = run_concurrently(
        layer.sparkSession,
        lambda: _find_sparse_neighbour_pairs(pieces, radius, by),
        lambda: materialize(_nested(shapes, grid, radius, by)),
    )
    sparse_containment_pairs = containment_pairs.filter(
        "src <> dst AND NOT _to_packed"
    ).select(outline_pairs.columns)
    neighbours = materialize(
        union_all(outline_pairs, sparse_containment_pairs).distinct()
    )
    neighbour_counts = aggregate(
        neighbours, ["dst"], "sum(_weight) AS _reach"
    ).withColumnRenamed("dst", "_shape")
    core = shapes.join(neighbour_counts, "_shape", "left").filter(
        f"_packed OR _weight + _reach >= {min_shapes}"
    )
    core = materialize(core.selectExpr("_shape", "_key", "_shape AS _group"))

    cell_keys = ["i", "j", *by]
    representatives = materialize(
        aggregate(shape_cells, cell_keys, "min(_shape) AS _hub")
    )
    core_edges = candidate_edges = neighbours.filter("_from_packed OR src < dst")
    for endpoint in ("src", "dst"):
        core_edges = join_back(
            core_edges,
            core.selectExpr(f"_shape AS {endpoint}"),
            [endpoint],
            "inner",
            candidate_edges,
        )
    edges = union_all(
        join_back(shape_cells, representatives, cell_keys).selectExpr(
            "_shape AS src", "_hub AS dst"
        ),
        containment_pairs.filter("_from_packed AND _to_packed").select("src", "dst"),
        core_edges.select("src", "dst"),
    )
    core = _merged(core, edges)
    frontier, frontier_count = materialize_and_count(
        _find_frontier_cells(core, representatives, by)
    )
    if frontier_count:
        core = _merged(
            core,
            _build_cross_group_edges(
                frontier, pieces.filter("_packed"), grid, radius, by
            ),
        )
    labels = materialize(_labels(shapes, core, neighbours, by))
    labelled = join_back(layer.selectExpr("*", _DIGEST_EXPR), labels, [*by, "_digest"])
    return labelled.drop("_digest").fillna({"kind": "noise"})


def _rasterize_outlines(
    layer: DataFrame, key: str, grid: Grid, min_shapes: int, by: Sequence[str]
) -> tuple[DataFrame, ...]:
    """Return the distinct shapes and their outline pieces, both with a ``_packed`` flag, and the cells of dense shapes."""
    distinct_shapes = aggregate(
        layer, [*by, "geom", "bbox"], f"min({key}) AS _key", "count(*) AS _weight"
    )
    shapes = materialize(
        distinct_shapes.selectExpr(
            "*", _DIGEST_EXPR, "monotonically_increasing_id() AS _shape"
        )
    )
    outline_expr = f"inline(geo_stretches(geo_outline(geom), {SEGMENTS_PER_PIECE}))"
    pieces = shapes.selectExpr(*by, "_shape", "_weight", outline_expr).drop("x", "y")
    pieces = materialize(
        pieces.repartition(get_shuffle_partitions(pieces), "_shape", "bbox")
    )
    block_keys = [*_BLOCK_COLUMNS, *by]
    cells = find_intersecting_cells(pieces, grid).selectExpr(
        "*", "shiftright(i, 3) AS _block_i", "shiftright(j, 3) AS _block_j"
    )
    mask_expr = "bit_or(shiftleft(1L, (i & 7) * 8 + (j & 7))) AS _mask"
    masks = materialize(aggregate(cells, [*block_keys, "_shape", "_weight"], mask_expr))
    dense_masks = join_back(
        masks, _find_dense_blocks(masks, block_keys, min_shapes), block_keys, "inner"
    ).filter("(_mask & _crowded) <> 0")
    dense_shapes = materialize(
        dense_masks.selectExpr("_shape", "true AS _packed").distinct()
    )
    flagged = [
        join_back(df, dense_shapes, ["_shape"]).fillna({"_packed": False})
        for df in (shapes, pieces)
    ]
    dense_shape_cells = _explode_mask_bits(
        join_back(masks, dense_shapes, ["_shape"], "inner")
    ).selectExpr(
        *by,
        "_shape",
        "_block_i * 8 + shiftright(_bit, 3) AS i",
        "_block_j * 8 + (_bit & 7) AS j",
    )
    results = run_concurrently(
        layer.sparkSession,
        *(partial(materialize, df) for df in (*flagged, dense_shape_cells)),
    )
    drop_materialized(shapes, pieces, masks)
    return tuple(results)


def _find_dense_blocks(
    masks: DataFrame, block_keys: Sequence[str], min_shapes: int
) -> DataFrame:
    """Return blocks that have cells with at least ``min_shapes`` shapes, with a bitmask of those cells as ``_crowded``."""
    density_filter = f"_crowd >= {min_shapes}"
    candidates = materialize(
        aggregate(masks, block_keys, "sum(_weight) AS _crowd")
        .filter(density_filter)
        .drop("_crowd")
    )
    cells = aggregate(
        _explode_mask_bits(join_back(masks, candidates, block_keys, "inner")),
        [*block_keys, "_bit"],
        "sum(_weight) AS _crowd",
    )
    return materialize(
        aggregate(
            cells.filter(density_filter),
            block_keys,
            "bit_or(shiftleft(1L, _bit)) AS _crowded",
        )
    )


def _explode_mask_bits(masks: DataFrame) -> DataFrame:
    return masks.selectExpr("*", "explode(sequence(0, 63)) AS _bit").filter(
        "bit_get(_mask, _bit) = 1"
    )


def _explode_to_cells(pieces: DataFrame, grid: Grid, by: Sequence[str]) -> DataFrame:
    return find_intersecting_cells(pieces, grid).selectExpr(
        "*", f"{cell_key(by, 'i', 'j')} AS _cell"
    )


def _find_sparse_neighbour_pairs(
    pieces: DataFrame, radius: float, by: Sequence[str]
) -> DataFrame:
    """Pair each shape ``src``, and its ``_weight``, with every other sparse shape ``dst`` within ``radius``.

    Distance is measured between outlines. Two sparse shapes are compared once and emitted in both directions.
    """
    sparse = pieces.filter("NOT _packed").selectExpr(
        *by, "_shape AS dst", "_weight AS _dst_weight", "geom", "bbox"
    )
    pairs = spatial_join(pieces, sparse, by, radius, where="_packed OR _shape < dst")
    return pairs.selectExpr(
        "*", "explode(IF(_packed, array(false), array(false, true))) AS _back"
    ).selectExpr(
        "IF(_back, dst, _shape) AS src",
        "IF(_back, _dst_weight, _weight) AS _weight",
        "IF(_back, _shape, dst) AS dst",
        "_packed AS _from_packed",
    )


def _nested(
    shapes: DataFrame, grid: Grid, radius: float, by: Sequence[str]
) -> DataFrame:
    """Return pairs, in both directions, where a member of one shape has its first vertex in a polygon of the other.

    Dense shapes in the same cell are already connected, so only one per cell is tested against the dense polygons.
    Polygons no wider than the radius are skipped, since anything inside them is within the radius of their outline.
    """
    shapes = shapes.selectExpr(
        *by, "_packed", "struct(_shape, _weight, _packed) AS _inner", "geom", "bbox"
    )
    wide_shapes = shapes.filter(
        f"least(bbox.xmax - bbox.xmin, bbox.ymax - bbox.ymin) > {double(radius)}"
    )
    polygons = with_shape(wide_shapes, f"geo_multi(geom, {POLYGONS})").filter(
        "bbox IS NOT NULL"
    )
    first_vertices = shapes_to_points(explode_members(shapes), "geo_first_vertex(geom)")
    representatives = first_per_key(
        first_vertices.filter("_packed"),
        [*by, grid.column("x"), grid.row("y")],
        "_inner, x, y",
    )
    dense_polygon_probes = union_all(
        first_vertices.filter("NOT _packed"), representatives
    ).selectExpr("* EXCEPT (_packed)", "true AS _packed")
    probes = union_all(
        first_vertices.selectExpr("* EXCEPT (_packed)", "false AS _packed"),
        dense_polygon_probes,
    )
    matches = points_in_polygons(
        probes, polygons.withColumnRenamed("_inner", "_outer"), [*by, "_packed"]
    )
    symmetric_pairs_expr = "inline(array(struct(_inner AS a, _outer AS b), struct(_outer AS a, _inner AS b)))"
    return matches.selectExpr(symmetric_pairs_expr).selectExpr(
        "a._shape AS src",
        "a._weight",
        "b._shape AS dst",
        "a._packed AS _from_packed",
        "b._packed AS _to_packed",
    )


def _merged(core: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge connected groups by relabelling each core shape's ``_group`` with its connected component."""
    components = connected_components(
        edges.filter("src <> dst").distinct()
    ).withColumnRenamed("node", "_group")
    joined = join_back(core, materialize(components), ["_group"])
    return materialize(
        joined.selectExpr("_shape", "_key", "coalesce(component, _group) AS _group")
    )


def _find_frontier_cells(
    core: DataFrame, representatives: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return dense shapes' cells near those of other groups, with their ``_group`` and the nearby groups as ``_others``."""
    cells = _find_cells_near_other_groups(
        join_back(
            representatives, core.selectExpr("_shape AS _hub", "_group"), ["_hub"]
        ),
        by,
    )
    neighbour_cells = cells.selectExpr(
        "*", f"explode({forward_neighbour_keys(by)}) AS _other_cell"
    )
    cross_group_pairs = neighbour_cells.join(
        cells.toDF("_other_cell", "_other"), "_other_cell"
    ).filter("_group <> _other")
    symmetric_pairs_expr = "array(struct(_cell, _group, _other), struct(_other_cell AS _cell, _other AS _group, _group AS _other))"
    return aggregate(
        cross_group_pairs.selectExpr(f"inline({symmetric_pairs_expr})"),
        ["_cell", "_group"],
        "collect_set(_other) AS _others",
    )


def _find_cells_near_other_groups(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``_cell`` and ``_group`` for cells that share a block, padded by one cell, with another group.

    Cells within the radius are at most two steps apart, so some padded block always contains both.
    """
    block_keys = [*_BLOCK_COLUMNS, *by]
    block_exprs = (
        f"explode(sequence(shiftright({axis} - 1, 3), shiftright({axis} + 1, 3))) AS _block_{axis}"
        for axis in "ij"
    )
    block_cells = materialize(cells.select(*by, "i", "j", "_group")).selectExpr(
        "*", *block_exprs
    )
    mixed_blocks = materialize(
        aggregate(
            block_cells, block_keys, "min(_group) < max(_group) AS _mixed"
        ).filter("_mixed")
    )
    candidates = join_back(block_cells, mixed_blocks, block_keys, "inner").selectExpr(
        f"{cell_key(by, 'i', 'j')} AS _cell", "_group"
    )
    return materialize(candidates.distinct())


def _build_cross_group_edges(
    frontier: DataFrame, pieces: DataFrame, grid: Grid, radius: float, by: Sequence[str]
) -> DataFrame:
    """Build edges between groups within ``radius``, using a nearest-neighbour search over pieces in frontier cells."""
    cell_pieces = _explode_to_cells(
        pieces.selectExpr("*", "struct(geom, bbox) AS _piece"), grid, by
    ).select("_cell", "_piece")
    frontier_pieces = join_back(cell_pieces, frontier, ["_cell"], "inner")
    candidates = frontier_pieces.selectExpr(
        "_group", "_piece.*", "explode(_others) AS _other"
    ).distinct()
    candidates = materialize(
        candidates.selectExpr("*", "monotonically_increasing_id() AS _piece")
    )
    probes = candidates.filter("_group < _other").selectExpr(
        "_group AS src", "_other AS dst", "_piece", "geom", "bbox"
    )
    targets = candidates.filter("_group > _other").selectExpr(
        "_other AS src", "_group AS dst", "_group", "geom", "bbox"
    )
    return nearest(probes, targets, by=["src", "dst"], max_distance=radius).select(
        "src", "dst"
    )


def _labels(
    shapes: DataFrame, core: DataFrame, neighbours: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``kind``, ``cluster_id`` and ``cluster_size`` for each clustered shape, keyed by ``by`` and ``_digest``."""
    cluster_ids = materialize(aggregate(core, ["_group"], "min(_key) AS cluster_id"))
    core_labels = join_back(core, cluster_ids, ["_group"]).selectExpr(
        "_shape", "cluster_id", "true AS _is_core"
    )
    core_neighbours = join_back(
        neighbours, core_labels.withColumnRenamed("_shape", "src"), ["src"], "inner"
    )
    candidates = union_all(
        core_labels,
        core_neighbours.selectExpr("dst AS _shape", "cluster_id", "false AS _is_core"),
    )
    label_exprs = (
        "IF(max(_is_core), 'core', 'border') AS kind",
        "min(cluster_id) AS cluster_id",
    )
    members = aggregate(candidates, ["_shape"], *label_exprs).join(
        shapes.select(*by, "_shape", "_digest", "_weight"), "_shape"
    )
    members = materialize(members.drop("_shape"))
    sizes = aggregate(members, [*by, "cluster_id"], "sum(_weight) AS cluster_size")
    return join_back(members, sizes, [*by, "cluster_id"]).drop("_weight")
