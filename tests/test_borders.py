from itertools import combinations, pairwise, product

import numpy as np
import pytest

from geoloom.functions.geometry import LINES, POLYGONS
from geoloom.operators import borders
from geoloom.operators.borders import simplify_together
from geoloom.operators.layers import get_srid, with_shape, with_srid
from tests import shapes
from tests.frames import layer


def positions(path):
    return list(map(tuple, path.tolist()))


def simplify_and_collect(spark, geometries, dimension, tolerance):
    rows = simplify_together(
        layer(spark, geometries), "id", dimension, tolerance
    ).orderBy("id")
    rows = rows.selectExpr("geom", "geo_is_valid(geom) AS is_valid").collect()
    assert all(row.is_valid for row in rows)
    return [shapes.from_wkb(bytes(row.geom)) for row in rows]


def make_wavy_mosaic(grid_size, seed):
    """Build a grid of squares with wavy shared edges, and an island below the peak of each horizontal edge."""
    rng, fractions, edges, islands = (
        np.random.default_rng(seed),
        np.linspace(0, 1, 25)[1:-1],
        {},
        [],
    )
    for x, y, (dx, dy) in product(
        range(grid_size + 1), range(grid_size + 1), [(1, 0), (0, 1)]
    ):
        offsets = np.sin(np.pi * fractions) * (
            0.15 + rng.uniform(-0.03, 0.03, len(fractions))
        )
        interior = positions(
            np.column_stack(
                [x + dx * fractions + dy * offsets, y + dy * fractions + dx * offsets]
            )
        )
        edges[(x, y), (x + dx, y + dy)], edges[(x + dx, y + dy), (x, y)] = (
            interior,
            interior[::-1],
        )
        islands += [
            shapes.regular_polygon(x + rng.uniform(0.4, 0.6), y + 0.06, 0.02, 7)
        ] * dx
    squares = (
        [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
        for x, y in product(range(grid_size), repeat=2)
    )
    jittered_islands = [
        island.moved(
            lambda x, y: (x + np.sin(900 * y) / 999, y + np.sin(700 * x) / 999)
        )
        for island in islands
    ]
    return [
        shapes.polygon(
            *(xy for edge in pairwise(ring) for xy in [edge[0], *edges[edge]])
        )
        for ring in squares
    ], jittered_islands


def test_simplifying_nested_lines_introduces_no_intersections(spark, monkeypatch):
    monkeypatch.setattr(borders, "SEGMENTS_PER_ARC", 40)
    rng = np.random.default_rng(1)
    x_samples = [np.linspace(0, 9, 150) + rng.uniform(0, 0.04, 150) for _ in range(6)]
    lines = [
        shapes.line(*zip(x, np.sin(x) + 0.05 * i)) for i, x in enumerate(x_samples)
    ]
    results = simplify_and_collect(spark, lines, LINES, 0.5)
    assert not any(shapes.intersects(a, b) for a, b in combinations(results, 2))
    assert all(len(result.vertices) < 75 for result in results)


def test_simplifying_edge_cases_preserves_rings_endpoints_and_z_values(spark):
    touching_rings = "((5 0, 9 0, 9 4, 5 0), (7 0, 8 2, 8 1, 7 0))"
    polygon_cases = {
        "POLYGON ((0 0, 1 0, 1 0, 2 0, 2 2, 0 2, 0 1, 0 0))": "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)))",
        "POLYGON ((-0.0 0, 0 1, 0 2, 2 2, 2 0, 1 -0.0, -0.0 0))": "MULTIPOLYGON (((0 0, 0 2, 2 2, 2 0, 0 0)))",
        f"POLYGON {touching_rings}": f"MULTIPOLYGON ({touching_rings})",
        "POLYGON EMPTY": None,
        None: None,
    }
    line_cases = {
        "LINESTRING Z (0 0 5, 1 0.1 6, 2 0 7)": "MULTILINESTRING Z ((0 0 5, 2 0 7))",
        "LINESTRING (0 5, 1 5, 2 5, 1 5, 0 5)": "MULTILINESTRING ((0 5, 2 5, 0 5))",
        "MULTILINESTRING ((0 9, 1 9, 2 9), (1 8, 1 9, 1 10))": "MULTILINESTRING ((0 9, 1 9, 2 9), (1 8, 1 9, 1 10))",
    }
    for dimension, cases in ((POLYGONS, polygon_cases), (LINES, line_cases)):
        df = spark.createDataFrame(
            [(k, *case) for k, case in enumerate(cases.items())],
            "id int, a string, b string",
        )
        result_df = simplify_together(
            with_srid(with_shape(df, "geo_from_wkt(a)"), 3857), "id", dimension, 100
        )
        wkt_pairs = result_df.selectExpr(
            "geo_wkt(geom)", "geo_wkt(geo_from_wkt(b))"
        ).collect()
        assert get_srid(result_df) == 3857 and len(wkt_pairs) == len(cases)
        assert [actual for actual, _ in wkt_pairs] == [
            expected for _, expected in wkt_pairs
        ]
