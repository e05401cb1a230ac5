"""Tests that results, coordinate systems and per-task load are independent of input size."""

import random

import pytest

from geoloom.operators import dissolve, network, tiling
from geoloom.operators import spatial_join as joins
from geoloom.plans import census, hydrology, maintenance, rasters, roads
from tests import shapes
from tests.frames import layer
from tests.odd_world import write_table, write_input_tables
from tests.test_spatial_operators import make_wavy_disc
from tests.world import assert_rows_equal, collect


def make_decimal_triangles(num_groups, seed):
    """Generate ten triangles per group on a decimal grid, where many vertices miss an edge only by rounding error."""
    rng, triangles = random.Random(seed), []
    while len(triangles) < 10 * num_groups:
        (a, b), (c, d), (e, f) = vertices = [
            (rng.randrange(7), rng.randrange(7)) for _ in range(3)
        ]
        if (c - a) * (f - b) != (d - b) * (e - a):
            triangles.append(
                shapes.polygon(
                    *(
                        (round(-79.3 + i / 10, 2), round(43.1 + j / 10, 2))
                        for i, j in vertices
                    )
                )
            )
    return triangles


def test_tile_size_does_not_affect_validity_or_polygon_counts(spark, monkeypatch):
    triangles = make_decimal_triangles(3000, seed=5)
    polygons_df = layer(
        spark, triangles, region=[i // 10 for i in range(len(triangles))]
    )
    ring_count_expr = "size(flatten(geo_coordinates(geom))) AS rings"
    metric_exprs = (
        "region",
        "geo_is_valid(geom) AS valid",
        "geo_n_members(geom) AS n",
        ring_count_expr,
        "geo_area(geom) AS area",
    )

    def run_dissolve(rows_per_tile):
        monkeypatch.setattr(tiling, "ROWS_PER_TILE", rows_per_tile)
        monkeypatch.setattr(tiling, "MIN_ROWS_PER_TILE", rows_per_tile)
        return (
            dissolve.dissolve(polygons_df, ["region"])
            .selectExpr(*metric_exprs)
            .collect()
        )

    single_tile_rows = run_dissolve(len(triangles))
    assert all(row.valid for row in single_tile_rows)
    for rows_per_tile in (8_000, 1_000):
        assert_rows_equal(
            run_dissolve(rows_per_tile), "region valid n rings area", single_tile_rows
        )


def test_noding_raises_when_it_does_not_converge(spark, monkeypatch):
    lines_df = layer(
        spark, ["LINESTRING (0.1 0.1, 0.7 0.9)", "LINESTRING (0.1 0.8, 0.9 0.3)"]
    )
    monkeypatch.setattr(network, "SNAP", 2.0**-80)
    monkeypatch.setattr(network, "NOISE", 2.0**-80)
    with pytest.raises(ValueError, match="does not settle"):
        network.node_lines(lines_df)


def test_unprojectable_geometry_is_quarantined(spark, store, tmp_path):
    wkbs = [shapes.to_wkb(shapes.box(0, 80, 1, north)) for north in (85, 90)]
    rows = [
        {"fid": fid, "layer": "climate", "wkb_geometry": wkb}
        for fid, wkb in enumerate(wkbs)
    ]
    write_table(tmp_path / "world_layers.parquet", "world_layers", rows)
    ingested_df = maintenance.vector_layer_ingest(
        spark, str(tmp_path), store.folder, target_srid=3857
    )
    assert_rows_equal(
        collect(ingested_df),
        "fid status n_vertices",
        [(0, "loaded", 5), (1, "no_image", None)],
    )
    assert_rows_equal(
        collect(store.read("vector_layers_skipped")), "geom", [(wkbs[1],)]
    )


def test_vertex_count_per_joined_pair_stays_bounded(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_CARRIED_BYTES", 0)
    max_vertex_counts = []
    for num_vertices in (1_000, 100_000):
        disc = make_wavy_disc(num_vertices)
        query_points = [
            shapes.point(*scale * vertex)
            for vertex in disc.vertices[:: num_vertices // 20]
            for scale in (0.9, 1.0002, 1.1)
        ]
        pairs = joins.excerpt_join(
            layer(spark, query_points), layer(spark, [disc], "zone"), distance=0.01
        )
        pairs = collect(
            pairs.selectExpr(
                "id",
                "bbox.xmax - bbox.xmin AS width",
                "geo_n_vertices(other_geom) AS n",
            )
        )
        assert_rows_equal(
            pairs,
            "id width",
            [
                (k, 0)
                for k, point in enumerate(query_points)
                if shapes.distance(point, disc) <= 0.01
            ],
        )
        max_vertex_counts.append(max(pair.n for pair in pairs))
    assert max_vertex_counts[1] < 1.5 * max_vertex_counts[0]


def test_selecting_only_metrics_prunes_geometry_aggregation(spark, tmp_path):
    source = str(write_input_tables(tmp_path))
    for job in (
        rasters.population_bands,
        census.quartile_regions,
        hydrology.dissolve_rivers,
        roads.dissolve_streets,
    ):
        result_df = job(spark, source)
        full_plan, metrics_plan = (
            str(df._jdf.queryExecution().optimizedPlan())
            for df in (result_df, result_df.drop("wkt"))
        )
        assert (
            "collect_list(geom" in full_plan and "collect_list(geom" not in metrics_plan
        ), job.__name__
