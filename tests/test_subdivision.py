import numpy as np
import pytest

from geoloom.operators import subdivision
from geoloom.operators.layers import get_srid, with_shape, with_srid
from geoloom.operators.subdivision import subdivide
from tests import shapes
from tests.frames import layer, make_irregular_ring


@pytest.mark.parametrize("max_corners", [3, 5, 200])
def test_subdivide_covers_polygon_without_gaps_or_overlaps(spark, max_corners):
    polygon = shapes.Shape(
        "POLYGON",
        [(2, [make_irregular_ring(3000, 9, 0), make_irregular_ring(300, 2, 1)])],
    )
    rows = (
        subdivide(layer(spark, [polygon]), "id", max_corners)
        .orderBy("piece_no")
        .collect()
    )
    pieces = [shapes.from_wkb(bytes(row.geom)) for row in rows]
    assert [row.piece_no for row in rows] == list(range(1, len(rows) + 1)) and len(
        rows
    ) < 2 * len(polygon.vertices)
    assert all(
        piece.area > 0 and len(piece.vertices) - len(piece.paths) <= max_corners
        for piece in pieces
    )
    assert sum(piece.area for piece in pieces) == pytest.approx(polygon.area)
    sample_points = np.random.default_rng(2).uniform(-9, 9, (2000, 2))
    assert (
        sum(shapes.points_in_polygon(sample_points, piece) for piece in pieces)
        == shapes.points_in_polygon(sample_points, polygon)
    ).all()


def test_single_polygon_is_subdivided_across_multiple_tasks(spark):
    pass_dfs = subdivision._bisect_to_vertex_limit(
        layer(spark, [shapes.polygon(*make_irregular_ring(5000, 9, 3)[:-1])]), 63
    )
    assert len(pass_dfs) > 1 and len(pass_dfs[1].inputFiles()) > 1


def test_subdivide_handles_small_empty_and_null_geometries(spark):
    square = "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"
    wkt_df = spark.createDataFrame(
        [(1, square), (1, square), (2, "POLYGON EMPTY"), (3, None)],
        "id int, text string",
    )
    pieces_df = subdivide(
        with_srid(with_shape(wkt_df, "geo_from_wkt(text)"), 3857), "id", 4
    )
    assert sorted(
        pieces_df.selectExpr("id", "piece_no", "geo_wkt(geom)").collect()
    ) == [(1, 1, square), (1, 2, square)]
    assert get_srid(pieces_df) == 3857
    with pytest.raises(ValueError):
        subdivide(pieces_df, "id", 2)
