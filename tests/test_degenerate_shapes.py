"""Tests for inputs that are sensitive to rounding and tie-breaking: random lattice geometries and tight zigzags."""

import math
from itertools import product

import numpy as np
import pytest

from geoloom.functions import vertices
from geoloom.functions.geometry import buffer
from geoloom.operators.dissolve import dissolve
from geoloom.operators.network import edge_layer, node_lines
from geoloom.operators.tables import aggregate
from geoloom.plans import labels, roads
from tests import checks, networks, shapes
from tests.frames import layer, points
from tests.odd_world import write_table
from tests.world import assert_rows_equal, collect, group_rows

DEGENERATE_NETWORK = (
    "56-43 31-01 20-56 11-65 11-44 30-06 14-25 51-26 00-21 36-62 41-21 26-40"
)


def make_lattice_rings(count: int) -> list[shapes.Shape]:
    """Generate rings with crossing, touching and overlapping edges, centred on the origin to exercise signed zeros."""
    rng = np.random.default_rng(16)
    angles = np.linspace(0, math.tau, 150, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    noisy_circles = [
        circle * rng.normal(2.5, 0.3, (len(angles), 1)) for _ in range(count // 10)
    ]
    return [
        shapes.polygon(*coords)
        for coords in (*noisy_circles, *rng.uniform(-3.4, 3.4, (count, 9, 2)))
    ]


def test_repaired_snapped_rings_match_nonzero_winding_area(spark):
    rings = make_lattice_rings(300)
    snapped = [shapes.polygon(*np.rint(ring.vertices)) for ring in rings]
    expected = [
        (k, shapes.region([ring], lambda inside: inside[:, 0], winding=True)[0])
        for k, ring in enumerate(snapped)
    ]
    repaired_df = layer(spark, rings).selectExpr(
        "id", f"geo_repair({vertices.snap_to_grid('geom', 1)}) AS geom"
    )
    areas_df = repaired_df.filter("geo_is_valid(geom)").selectExpr(
        "id", "geo_area(geom) AS area"
    )
    assert_rows_equal(collect(areas_df), "id area", expected)


def make_lattice_roads(count: int) -> list[list[np.ndarray]]:
    """Generate networks of up to twelve straight roads on a lattice, with many overlaps and shared intersections."""
    fixed_network = [
        np.array(list(map(int, road.replace("-", "")))).reshape(2, 2)
        for road in DEGENERATE_NETWORK.split()
    ]
    random_networks = np.random.default_rng(21).integers(0, 7, (count, 12, 2, 2))
    return [
        fixed_network,
        *(
            [road for road in network if (road[0] != road[1]).any()]
            for network in random_networks
        ),
    ]


def test_lines_with_near_tolerance_gaps_are_fully_noded(spark):
    rng = np.random.default_rng(22)
    lines = []
    network_ids = []
    for network_id, network in enumerate(make_lattice_roads(60)):
        lines += [
            shapes.line(*(1e7 + 100 * road + rng.normal(0, 1e-6, (2, 2))))
            for road in network
        ]
        network_ids += [network_id] * len(network)
    edges = collect(
        edge_layer(node_lines(layer(spark, lines, kind=network_ids), ["kind"]))
    )
    for rows in group_rows(edges, "kind").values():
        assert len(
            networks.compute_noded_edges(shapes.from_wkb(row.geom) for row in rows)
        ) == len(rows)


def test_medial_axis_spans_long_thin_polygon(spark, tmp_path):
    lower_edge = np.array([(x, math.sin(x)) for x in np.linspace(0, 20, 200)])
    polygon = shapes.polygon(*lower_edge, *(lower_edge[::-1] + (0, 0.001)))
    feature = {"fid": 1, "layer": "county", "wkb_geometry": shapes.to_wkb(polygon)}
    write_table(tmp_path / "admin_areas.parquet", "admin_areas", [feature])
    assert (
        labels.medial_axes(spark, str(tmp_path)).select("axis_length").first()[0]
        > 0.49 * polygon.length
    )


@pytest.fixture(scope="module")
def zigzags():
    """Return lines with segments shorter than the buffer width, plus tight loops."""
    rng = np.random.default_rng(20)
    random_walks = [
        rng.normal(0, step, (rng.integers(3, 9), 2)).cumsum(axis=0)
        for step in (8, 40, 150) * 20
    ]
    loops = [
        shapes.regular_polygon(0, 0, *params).vertices
        for params in product((15, 50, 300), (3, 4, 8, 20))
    ]
    return [shapes.line(*path) for path in (*random_walks, *loops)]


def test_buffers_and_offset_curves_lie_at_requested_distance(spark, zigzags):
    widths_df = layer(spark, zigzags).selectExpr(
        "*", "explode(array(-100, -5, 20, 60)) AS width"
    )
    outlines_expr = f"explode(array(geo_wkt(geo_offset_curve(geom, width)), geo_wkt({buffer('geom', 'abs(width)')}))) AS wkt"
    for row in collect(widths_df.selectExpr("id", "width", outlines_expr)):
        sample_points, _, _ = checks.sample_segments(row.shape.segments, 5)
        assert shapes.distances_to_shape(
            sample_points, zigzags[row.id]
        ) == pytest.approx(abs(row.width), rel=0.04)


def test_corridors_match_reference_geometry(spark, zigzags):
    corridor_expr = f"geo_wkt(geo_union_all({vertices.corridor('geom', 20)})) AS wkt"
    for row in collect(layer(spark, zigzags).selectExpr("id", corridor_expr)):
        assert (
            shapes.symmetric_difference_area(
                row.shape, checks.build_corridor(zigzags[row.id], 20)
            )
            < 1e-6
        )
