"""Tests for spatial joins and global spatial operators against brute force, on small- and large-input code paths."""

import math
from itertools import product

import numpy as np
import pytest

from geoloom.operators import spatial_join as joins
from geoloom.operators import tiling
from geoloom.operators.cell_join import MeasuredBoxes
from geoloom.operators.clustering import cluster_single_linkage
from geoloom.operators.dissolve import dissolve_parts, erase
from geoloom.operators.layers import (
    filter_located_points,
    point_layer,
    shapes_to_points,
    reproject,
    with_srid,
)
from geoloom.operators.medians import geometric_medians
from geoloom.operators.nearest import nearest
from geoloom.operators.network import polygonize
from tests import shapes
from tests.checks import find_min_total_distance
from tests.frames import (
    make_skewed_positions,
    get_final_plan,
    make_dataframe,
    layer,
    make_mixed_shapes,
    points,
)
from tests.world import assert_rows_equal, collect


def test_broadcasts_only_when_measured_size_is_below_threshold(spark, settings):
    def get_join_plan():
        return get_final_plan(
            joins.join_points_to_boxes(
                points(spark, [(3, 3)]), layer(spark, make_mixed_shapes(300, 5), "zone")
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    settings("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert "Broadcast" not in get_join_plan()


def street_grid(size: int) -> list[shapes.Shape]:
    blocks = list(product(range(size), range(size + 1)))
    return [
        shapes.box(*box)
        for a, b in blocks
        for box in ((a, b, a + 1.25, b + 0.25), (b, a, b + 0.25, a + 1.25))
    ]


def winding_band(size: int) -> list[shapes.Shape]:
    return [
        shapes.polygon(
            (k, k % 2), (k + 1, 1 - k % 2), (k + 1, 3 - k % 2), (k, 2 + k % 2)
        )
        for k in range(size**2)
    ]


@pytest.mark.parametrize("build", [street_grid, winding_band])
def test_dissolve_bounds_rows_per_tile_as_connected_shape_grows(
    spark, monkeypatch, build
):
    max_tile_counts = []
    original_solve = tiling.Tiling.solve

    def solve_spy(self, tiled_df, *args):
        max_tile_counts.append(
            tiled_df.groupBy("_tile").count().selectExpr("max(count)").first()[0]
        )
        return original_solve(self, tiled_df, *args)

    (single_tile_row,) = collect(dissolve_parts(layer(spark, build(20))))
    monkeypatch.setattr(tiling, "ROWS_PER_TILE", 100)
    monkeypatch.setattr(tiling.Tiling, "solve", solve_spy)
    (multi_tile_row,), (_,) = (
        collect(dissolve_parts(layer(spark, build(size)))) for size in (20, 60)
    )
    assert len(max_tile_counts) == 2 and max(max_tile_counts) < 250
    # Overlaying the per-tile pieces would have left extra vertices on the tile boundaries.
    expected, actual = (
        shapes.from_wkb(row.geom) for row in (single_tile_row, multi_tile_row)
    )
    assert (
        set(map(tuple, expected.vertices)) == set(map(tuple, actual.vertices))
        and expected.area == actual.area
    )


def make_wavy_disc(num_vertices: int) -> shapes.Shape:
    angles = np.linspace(0, math.tau, num_vertices, endpoint=False)
    return shapes.polygon(
        *np.column_stack([np.cos(angles), np.sin(angles)])
        * (30 + 9 * np.sin(7 * angles))[:, None]
    )


def test_clipping_detailed_polygon_to_tiles_preserves_dissolve_result(
    spark, monkeypatch
):
    polygons_df = layer(
        spark,
        [
            make_wavy_disc(3000),
            *(shapes.box(k, -0.5, k + 1.5, 0.5) for k in range(-60, 60)),
        ],
    )
    metric_exprs = ("geo_area(geom)", "geo_length(geom)", "geo_n_vertices(geom)")
    (expected,) = dissolve_parts(polygons_df).selectExpr(*metric_exprs).collect()
    monkeypatch.setattr(tiling, "ROWS_PER_TILE", 10)
    assert dissolve_parts(polygons_df).selectExpr(*metric_exprs).collect() == [
        pytest.approx(tuple(expected), rel=1e-12)
    ]


def test_overlay_with_excerpts_matches_full_overlay_with_fewer_vertices(
    spark, monkeypatch
):
    disc = make_wavy_disc(30_000)
    boundary_lines = [
        shapes.line(*disc.vertices[k : k + 40]) for k in range(0, 30_000, 300)
    ]
    crossing_lines = [
        shapes.line(0.995 * vertex, 1.005 * vertex) for vertex in disc.vertices[::100]
    ]
    boxes = [
        shapes.box(*corner, *(corner + 0.4))
        for corner in make_skewed_positions(300, 16)
    ]
    left_df = layer(
        spark,
        [*boundary_lines, *crossing_lines, *boxes, shapes.line((-50, 1), (50, 2))],
    )
    right_df = layer(spark, [disc, "LINESTRING (-9 -9, 9 9)"], "zone")
    metric_exprs = (
        "id",
        "zone",
        "geo_length(geom) AS length",
        "geo_n_vertices(geom) AS n",
    )
    expected = joins.overlay(left_df, right_df).selectExpr(*metric_exprs).collect()
    monkeypatch.setattr(joins, "MAX_CARRIED_BYTES", 0)
    assert_rows_equal(
        collect(joins.overlay(left_df, right_df).selectExpr(*metric_exprs)),
        "id zone length n",
        expected,
    )
    pairs_df = joins._join_with_excerpts(MeasuredBoxes(left_df), right_df)
    assert pairs_df.selectExpr("avg(geo_n_vertices(other_geom))").first()[0] < 500


def test_joins_reject_mismatched_srids(spark):
    wgs84_df = with_srid(layer(spark, [shapes.box(0, 0, 4, 4)], "zone"), 4326)
    mercator_df = reproject(
        point_layer(
            filter_located_points(
                make_dataframe(spark, lon=[1.0], lat=[1.0]), "lon", "lat"
            )
        ).drop("x", "y")
    )
    centroids_df = shapes_to_points(mercator_df, "geo_centroid(geom)")
    for join in (joins.spatial_join, joins.overlay, nearest, joins.points_in_polygons):
        with pytest.raises(ValueError, match="SRID 3857 .* SRID 4326"):
            join(
                centroids_df if join is joins.points_in_polygons else mercator_df,
                wgs84_df,
            )
    assert joins.spatial_join(mercator_df, reproject(wgs84_df)).count() == 1


def test_erase(spark):
    polygons_df = layer(
        spark, [shapes.box(0, 0, 4, 4), shapes.box(3, 3, 4, 4), shapes.box(6, 0, 9, 2)]
    )
    erased_df = erase(
        polygons_df,
        layer(spark, [shapes.box(2, 2, 6, 6), shapes.box(0, 0, 1, 1)]),
        "id",
    )
    assert_rows_equal(
        collect(erased_df.selectExpr("*", "geo_area(geom) AS area")),
        "id area cut_area",
        [(0, 11, 5), (1, 0, 1), (2, 6, 0)],
    )


def towns(count: int) -> list[shapes.Shape]:
    """Build a road network of ``count`` blocks on dead-end spurs off a main road, plus ``count`` disconnected blocks."""
    lines = [shapes.line((0, 0), (10 * count, 0))]
    for x in range(0, 10 * count, 10):
        lines += [
            shapes.line((x + 1, -1), (x + 1, 3)),
            shapes.line(*shapes.box(x, 2, x + 3, 5).vertices),
        ]
        lines.append(shapes.line(*shapes.box(x + 5, 2, x + 6, 3).vertices))
    return lines


def test_polygonize_resolves_dangles_and_isolated_rings_before_final_tile(
    spark, monkeypatch
):
    unresolved_counts = []
    original_materialize = tiling.materialize

    def materialize_spy(solved_df):
        materialized_df = original_materialize(solved_df)
        unresolved_counts.append(materialized_df.filter("item IS NOT NULL").count())
        return materialized_df

    monkeypatch.setattr(tiling, "materialize", materialize_spy)
    assert polygonize(layer(spark, towns(400))).count() == 800
    assert unresolved_counts[-1] < 600


@pytest.mark.parametrize(("gap", "clusters"), [(0.9999, 1), (1.0001, 2)])
def test_single_linkage_merges_clusters_by_closest_pair(spark, gap, clusters):
    first_cluster = shapes.regular_polygon(0.3, 0.3, 0.1, 64).vertices
    angle = math.tau / 16
    second_cluster = first_cluster + (0.2 + gap) * np.array(
        [math.cos(angle), math.sin(angle)]
    )
    assert (
        cluster_single_linkage(
            points(spark, [*first_cluster, *second_cluster]), "id", 1
        )
        .select("cluster_id")
        .distinct()
        .count()
        == clusters
    )


def test_geometric_medians_handle_edge_case_distributions(spark):
    rng = np.random.default_rng(15)
    groups = {
        "cloud": rng.normal(0, 1, (20_000, 2)),
        "crowd and far strays": np.vstack(
            [rng.normal(5, 1e-4, (9000, 2)), rng.uniform(-1e3, 1e3, (3, 2))]
        ),
        "two crowds": np.vstack(
            [rng.normal(0, 0.1, (3000, 2)), rng.normal(90, 0.1, (3001, 2))]
        ),
        "heavy point": np.vstack([np.full((500, 2), 7.7), rng.normal(0, 1, (499, 2))]),
        "on a line": np.array([(k**2, k**2) for k in range(8)], float),
        "one place": np.full((3, 2), 0.1),
    }
    points_df = points(
        spark,
        np.vstack(list(groups.values())),
        kind=[kind for kind in groups for _ in groups[kind]],
    )
    medians = collect(geometric_medians(points_df, ["kind"]))
    assert sorted(row.kind for row in medians) == sorted(groups)
    assert all(
        row.total_distance <= 1.0001 * find_min_total_distance(groups[row.kind])
        for row in medians
    )
