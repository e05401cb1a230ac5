import json
import math

import pytest

from geoloom.functions import geometry, markup, planar, tags, text, vertices
from geoloom.functions.projections import (
    MERCATOR,
    EquidistantConic,
    LambertConic,
    ProjectionRegistry,
    VanDerGrinten,
)
from geoloom.functions.sql import quote


@pytest.fixture
def value(spark):
    return lambda expression: spark.range(1).selectExpr(expression).first()[0]


def shape(wkt):
    return f"geo_from_wkt('{wkt}')"


SQUARE, OTHER_SQUARE = (
    f"geo_rectangle({planar.bbox_literal(low, low, low + 4, low + 4)})"
    for low in (0, 2)
)
BOW_TIE = shape("POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))")
HORIZONTAL_LINE = shape("LINESTRING (0 0, 10 0)")


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (f"geo_area(geo_intersection({SQUARE}, {OTHER_SQUARE}))", 4),
        (f"geo_area(geo_union_all(array({SQUARE}, {OTHER_SQUARE})))", 28),
        (f"geo_area(geo_difference({SQUARE}, {OTHER_SQUARE}))", 12),
        (f"geo_area(geo_repair({BOW_TIE}))", 2),
        (
            f"geo_area({geometry.buffer('geo_point(0, 0)', '1')})",
            16 * math.sin(math.pi / 16),
        ),
        (f"geo_area({geometry.buffer(HORIZONTAL_LINE, '1', cap='square')})", 24),
        (f"geo_area({geometry.buffer(SQUARE, '-1')})", 4),
        (f"geo_area({geometry.scale(SQUARE, '2', '3')})", 96),
        (
            f"geo_intersects({SQUARE}, geo_point(4, 2)) AND NOT geo_contains({SQUARE}, geo_point(4, 2))",
            True,
        ),
        (f"geo_n_vertices({vertices.densify(HORIZONTAL_LINE, 4)})", 4),
        (f"geo_n_vertices({vertices.densify(HORIZONTAL_LINE, 5)})", 3),
        (f"geo_wkt(geo_with_z({HORIZONTAL_LINE}, 7))", "LINESTRING Z(0 0 7, 10 0 7)"),
        (
            "geo_wkt(geo_point(1e-20, 0.1D + 0.2D))",
            "POINT (0.00000000000000000001 0.30000000000000004)",
        ),
        (shape("POLYGON ((0 0, 1 0, 1 1))"), None),
        ("geo_area(NULL)", None),
        (
            vertices.map_vertices(shape("LINESTRING (0 0, 0 90)"), MERCATOR.forward),
            None,
        ),
        (planar.azimuth("-1", "0"), 270),
        (planar.azimuth("-1e-300", "1"), 0),
        (planar.azimuth("0", "0"), None),
        (text.remove_first("'a-b-c'", "-"), "ab-c"),
        (text.parse_unsigned_int(quote("12\n")), None),
        (text.coordinate_label("-0.04D", "0.35D"), "0.0W/0.4N"),
        (tags.parse_tag_integer("'12,5'"), 125),
    ],
    ids=lambda param: str(param)[:24],
)
def test_expression(value, expression, expected):
    assert value(expression) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("wkb", "status"),
    [
        (SQUARE, "valid"),
        (f"geo_with_z({SQUARE}, 1)", "valid"),
        (f"concat(X'0103000020e6100000', substring({SQUARE}, 6))", "valid"),
        (BOW_TIE, "self_crossing"),
        (f"geo_collect(array({SQUARE}, {OTHER_SQUARE}), 2)", "invalid"),
        (f"geo_collect(array({SQUARE}, {BOW_TIE}), 2)", "invalid"),
        (shape("POLYGON ((0 0, 1 0, 0 1, 0 0), (5 5, 6 5, 5 6, 5 5))"), "invalid"),
        (shape("POLYGON ((0 0, 1 0, 2 0, 0 0))"), "invalid"),
        (HORIZONTAL_LINE, "wrong_kind"),
        (f"substring({SQUARE}, 1, 40)", "unreadable"),
        # Synthetic corrupt WKB: the polygon header declares two billion rings.
        ("X'0103000000ffffff7f'", "unreadable"),
        ("X''", "unreadable"),
    ],
    ids=lambda param: param[:24],
)
def test_polygon_validation_status(value, wkb, status):
    assert value(f"geo_inspect({wkb}, 2).status") == status


def test_subdivide_limits_vertex_count_and_preserves_area(value):
    annulus = f"geo_difference({geometry.regular_polygon(700, 9)}, {geometry.regular_polygon(90, 2)})"
    pieces = value(
        f"transform(geo_subdivide({annulus}, 12), piece -> struct(geo_n_vertices(piece), geo_area(piece)))"
    )
    assert max(count for count, _ in pieces) <= 13
    assert sum(area for _, area in pieces) == pytest.approx(
        value(f"geo_area({annulus})")
    )


@pytest.mark.parametrize(
    "wkt",
    [
        "POINT (-0.00001 2)",
        "MULTIPOINT ((1 2), (3 4))",
        "LINESTRING (1 2, 30000000 4)",
        "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8))",
        "POLYGON ((0 0, 9 0, 0 9, 0 0), (1 1, 2 1, 1 2, 1 1))",
        "MULTIPOLYGON EMPTY",
    ],
)
def test_geojson_round_trip(value, wkt):
    assert (
        value(f"geo_wkt({markup.from_geojson(markup.geojson_geometry(shape(wkt)))})")
        == wkt
    )


def test_tag_text_round_trip(value):
    expected_tags = {"a": 'say "hi", b=>c', "back\\slash": "line\nbreak", "": ""}
    map_expr = f"from_json({quote(json.dumps(expected_tags))}, 'map<string, string>')"
    assert value(tags.parse_tags(tags.format_tags(map_expr))) == expected_tags


def test_circular_mean(spark):
    angles_df = spark.sql(
        "VALUES (1, 350), (1, 10), (2, 90), (2, 270), (3, NULL) AS angles(zone, angle)"
    )
    means_df = spark.sql(
        f"SELECT zone, {planar.circular_mean('angle')} FROM {{angles}} GROUP BY zone",
        angles=angles_df,
    )
    assert dict(means_df.collect()) == {1: 0, 2: None, 3: None}


# The worked examples in Snyder (1987), and one well-known Mercator position.
@pytest.mark.parametrize(
    ("projection", "position", "expected", "within"),
    [
        (
            LambertConic(6_378_206.4, 1 / 294.9786982, (33, 45), -96, 23),
            (-75, 35),
            (1_894_410.9, 1_564_649.5),
            0.2,
        ),
        (
            EquidistantConic(1, (29.5, 45.5), -96, 23),
            (-75, 35),
            (0.2952057, 0.2424021),
            1e-6,
        ),
        (VanDerGrinten(1, -85), (-160, -50), (-1.1954154, -0.9960733), 1e-6),
        (MERCATOR, (-79.40, 43.67), (-8_838_767.569, 5_414_515.139), 1e-3),
    ],
)
def test_projection(value, projection, position, expected, within):
    assert tuple(
        value(projection.forward(*(f"({degrees}D)" for degrees in position)))
    ) == pytest.approx(expected, abs=within)


def test_projection_registry_can_be_listed_and_extended(spark):
    registry = ProjectionRegistry()
    registry.add(900_001, VanDerGrinten(1, 150))
    assert [row.srid for row in registry.listing(spark).collect()] == [
        3347,
        3857,
        53029,
        900_001,
        953027,
    ]
    with pytest.raises(ValueError, match="already"):
        registry.add(3857, MERCATOR)


# Published WGS84 distances: a quarter of the equator and of a meridian, and a nearly antipodal pair (Karney 2013).
@pytest.mark.parametrize(
    ("ends", "metres"),
    [
        ((0, 0, 90, 0), 10_018_754.171),
        ((0, 0, 0, 90), 10_001_965.729),
        ((0, -30, 179.8, 29.9), 19_989_832.828),
        ((5, 5, 5, 5), 0),
    ],
)
def test_geodesic_distance(value, ends, metres):
    assert value(f"geo_geodesic_distance{ends}") == pytest.approx(metres, abs=0.01)
