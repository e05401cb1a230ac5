import math

import numpy as np
import pytest

from geoloom.operators import offsets
from geoloom.operators.layers import get_srid, with_shape, with_srid
from geoloom.operators.offsets import offset_lines
from tests import shapes
from tests.frames import layer
from tests.world import collect


def collect_offset_curves(spark, lines, *distances):
    curves_df = offset_lines(
        layer(spark, lines), f"array({', '.join(map(str, distances))})", "d"
    )
    return collect(curves_df.selectExpr("id", "d", "geo_wkt(geom) AS wkt"))


def test_offset_handles_corners_reversals_and_multipart_lines(spark):
    lines = [
        "LINESTRING (0 0, 10 0, 10 0, 10 10)",
        "LINESTRING (0 0, 10 0, 0 0)",
        "MULTILINESTRING ((0 0, 10 0), (5 -9, 5 9))",
        "LINESTRING (0 0, 1 0, 1 1, 0 1, 0 0)",
    ]
    metrics = {
        (row.id, row.d): (len(row.shape.paths), row.shape.length)
        for row in collect_offset_curves(spark, lines, 1, -1)
    }
    assert metrics[0, 1] == pytest.approx((1, 18)) and metrics[0, -1] == pytest.approx(
        (1, 20 + math.pi / 2), rel=1e-3
    )
    assert [metrics[1, 1], metrics[1, -1]] == [
        pytest.approx((1, 20 + math.pi), rel=1e-3)
    ] * 2
    assert metrics[2, 1] == pytest.approx((4, 24)) and metrics[3, 1] == (0, 0)


def test_long_line_is_split_across_partitions_and_joins_only_nearby_segments(spark):
    wave = shapes.line(*((x, 3 * math.sin(x / 10)) for x in range(5000)))
    segments_df = offsets._legs(
        layer(spark, [wave]).selectExpr("id AS _line", "geom", "array(2) AS _distances")
    )
    assert segments_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert offsets._join_nearby_segments(segments_df).count() < 12 * 5000
    (row,) = collect_offset_curves(spark, [wave], 2)
    assert len(row.shape.paths) == 1 and row.shape.length == pytest.approx(
        wave.length, rel=1e-3
    )


def test_offset_handles_duplicate_degenerate_and_null_inputs(spark):
    straight_wkt = "LINESTRING (0 0, 4 0)"
    input_rows = [
        (1, straight_wkt),
        (1, straight_wkt),
        (2, "LINESTRING (1 1, 1 1)"),
        (3, "LINESTRING EMPTY"),
        (4, None),
    ]
    lines_df = with_srid(
        with_shape(
            spark.createDataFrame(input_rows, "id int, text string"),
            "geo_from_wkt(text)",
        ),
        3857,
    )
    curves_df = offset_lines(lines_df, "array(0, 2, 2, NULL, double('NaN'))")
    assert get_srid(curves_df) == 3857 and curves_df.columns == [
        "id",
        "text",
        "offset",
        "geom",
        "bbox",
    ]
    rows = curves_df.selectExpr(
        "id", "text", "offset", "geo_wkt(geom) AS wkt"
    ).collect()
    assert len(rows) == 25
    for row in rows:
        offset_wkt = {1: "LINESTRING (0 2, 4 2)", 4: None}.get(
            row.id, "MULTILINESTRING EMPTY"
        )
        assert row.wkt == {0: row.text, 2: offset_wkt}.get(row.offset)
    assert offset_lines(lines_df.filter("id = 0"), "array(1)").collect() == []
