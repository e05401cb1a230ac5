"""Jobs for map label placement, rotation and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions import planar
from geoloom.functions.geometry import (
    LINES,
    POLYGONS,
    line_between,
    regular_polygon,
    scale,
    translate_geometry,
)
from geoloom.functions.projections import VAN_DER_GRINTEN
from geoloom.functions.sql import double, let, evaluate_once
from geoloom.functions.text import (
    ascii_upper,
    split_chars,
    collect_sorted,
    round_to_decimal,
)
from geoloom.operators.layers import (
    group_centroids,
    point_layer,
    shapes_to_points,
    with_shape,
)
from geoloom.operators.nearest import with_nearest_vertex
from geoloom.operators.ranking import add_row_number
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, first_per_key
from geoloom.plans.boundaries import LABELLED_AREAS_FILTER
from geoloom.session import materialize, repartition_small_scan
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

LABEL_GRID_DEGREES = 0.2
GUIDE_HALF_LENGTH_DEGREES = 10
RING_VERTICES = 96
PLACE_RING_DEGREES = 10
COUNTRY_RING_DEGREES = 5


def labels_to_outline(spark: SparkSession, source: str) -> DataFrame:
    """Snap each place's label to the nearest vertex of its country's boundary, to keep the interior clear."""
    tables = Tables(spark, source)
    countries = tables.valid("admin_areas", "layer = 'subunit' AND adm0_a3 IS NOT NULL")
    places = tables.located("places", "true", "fid", "name", "adm0_a3")
    snapped = with_nearest_vertex(places, countries, "fid", by=["adm0_a3"])
    return snapped.selectExpr(
        "fid", "name", "vertex_x AS x", "vertex_y AS y", "distance"
    )


def label_rows(spark: SparkSession, source: str) -> DataFrame:
    """Snap places to a grid and concatenate their names, west to east, into one label per country and grid row."""
    cell_size = double(LABEL_GRID_DEGREES)
    places = Tables(spark, source).located("places")
    snapped = places.selectExpr(
        "*",
        f"int(rint(x / {cell_size})) AS grid_column",
        f"int(rint(y / {cell_size})) AS grid_row",
    )
    return aggregate(
        snapped,
        ["adm0name", "grid_row"],
        "count(*) AS n_places",
        "listagg(name, ',') WITHIN GROUP (ORDER BY grid_column, fid) AS place_names",
        f"min(grid_column) * {cell_size} AS x",
        f"grid_row * {cell_size} AS y",
    )


def label_angles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the azimuth of east at each area's centroid on a Van der Grinten map, to align labels with parallels."""
    centroids = shapes_to_points(
        Tables(spark, source).valid("admin_areas", "true", "fid"), "geo_centroid(geom)"
    )
    east_x = "(x + 0.1D)"
    angle = let(
        planar.azimuth("_there.x - _here.x", "_there.y - _here.y"),
        _here=VAN_DER_GRINTEN.forward("x", "y"),
        _there=VAN_DER_GRINTEN.forward(east_x, "y"),
    )
    return centroids.selectExpr(
        "fid", "x", "y", f"IF({east_x} > 180, NULL, int(rint({angle}))) AS label_angle"
    )


def guide_lines(spark: SparkSession, source: str) -> DataFrame:
    """Build an east-west line through each place with a vertex every degree, so that it curves when projected."""
    half_length = GUIDE_HALF_LENGTH_DEGREES
    xs = f"transform(sequence(-{half_length}, {half_length}), step -> x + step) AS xs"
    guides = repartition_small_scan(Tables(spark, source).located("places")).selectExpr(
        "fid", "name", "scalerank", xs, "y"
    )
    return guides.selectExpr(
        "*", "geo_wkt(geo_line(transform(xs, x -> struct(x, y)))) AS wkt"
    )


def _with_offset_to_ring(
    places: DataFrame, centres: DataFrame, join_key: str, radius: float
) -> DataFrame:
    """Add ``step``, the offset from each place to the nearest point on the ring around its matching centre ``x, y``."""
    ring_centres = materialize(
        centres.selectExpr(join_key, "x AS centre_x", "y AS centre_y")
    )
    joined = join_back(
        repartition_small_scan(places), ring_centres, [join_key], "inner"
    )
    offset_expr = f"geo_step_to({regular_polygon(RING_VERTICES, radius)}, x - centre_x, y - centre_y, 1e-9)"
    return joined.selectExpr("*", evaluate_once(offset_expr, "step"))


def leader_lines(spark: SparkSession, source: str) -> DataFrame:
    """Build a leader line from each place to its label position on a ring around the centroid of its country's places."""
    places = Tables(spark, source).located(
        "places", "adm0name IS NOT NULL", "fid", "adm0name"
    )
    centroids = aggregate(places, ["adm0name"], "avg(x) AS x", "avg(y) AS y")
    return _with_offset_to_ring(
        places, centroids, "adm0name", PLACE_RING_DEGREES
    ).selectExpr(
        "fid",
        "x + step.dx AS end_x",
        "y + step.dy AS end_y",
        "step.distance AS line_length",
        f"geo_wkt({line_between('x', 'y', 'x + step.dx', 'y + step.dy')}) AS wkt",
    )


def geodesic_leader_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a leader line from each place towards a ring around its country's centroid.

    Each line extends twice the geodesic distance to the ring, to move its label clear of the country. Writes the line
    layer ``geodesic_leader_lines``.
    """
    tables = Tables(spark, source)
    countries = tables.valid("admin_areas", "layer = 'subunit' AND adm0_a3 IS NOT NULL")
    centroids = group_centroids(countries, ["adm0_a3"], POLYGONS)
    offsets = _with_offset_to_ring(
        tables.located("places", "true", "fid", "adm0_a3"),
        centroids,
        "adm0_a3",
        COUNTRY_RING_DEGREES,
    )
    has_target = "step.distance > 0 AND abs(y + step.dy) <= 90"
    measurements = offsets.selectExpr(
        "fid",
        "x",
        "y",
        f"IF({has_target}, geo_geodesic_distance(x, y, x + step.dx, y + step.dy), NULL) AS metres",
        f"IF({has_target}, {planar.azimuth('step.dx', 'step.dy')}, NULL) AS azimuth",
    )
    endpoints = measurements.selectExpr(
        "*",
        "inline(array(geo_destination(x, y, azimuth, 2 * metres))) AS (end_x, end_y)",
    )
    lines = with_shape(
        endpoints,
        f"IF(metres IS NULL, NULL, {line_between('x', 'y', 'end_x', 'end_y')})",
    )
    stored = Store(spark, output).write_layer("geodesic_leader_lines", lines)
    return stored.selectExpr("fid", "metres", "azimuth", "end_x", "end_y")


def letter_points(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Explode each populated place's name into one point per letter on a 0.1-degree grid, for character-based maps.

    Writes the point layer ``letter_points``.
    """
    places = Tables(spark, source).located(
        "gazetteer", "featureclass = 'P' AND population > 0"
    )
    letters = places.selectExpr(
        "geonameid",
        "x",
        "y",
        f"posexplode({split_chars('asciiname')}) AS (offset, letter)",
    )
    points = letters.selectExpr(
        "geonameid",
        "offset + 1 AS letter_no",
        "letter",
        f"cast({round_to_decimal('x', 1, 12)} + 0.1 * (offset + 1) AS decimal(12, 1)) AS x",
        f"{round_to_decimal('y', 1, 12)} AS y",
    )
    stored = Store(spark, output).write_layer(
        "letter_points", point_layer(add_row_number(points, "fid"))
    )
    return stored.selectExpr(*points.columns)


def text_shapes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Render each area's name as glyph polygons at its centroid, scaled by area. Writes ``text_shapes``.

    Characters missing from the glyph file are skipped.
    """
    tables = Tables(spark, source)
    glyphs = first_per_key(tables.lookup("glyphs.tsv"), ["letter"], "line_id")
    font = glyphs.selectExpr(
        "letter", "coalesce(advance, 0) AS advance", "geo_from_wkt(wkt) AS glyph"
    )
    labels = tables.valid("admin_areas", LABELLED_AREAS_FILTER).selectExpr(
        "fid",
        "name",
        "geo_centroid(geom) AS anchor",
        "0.005D * least(6, floor(geo_area(geom) / 60) + 1) AS size",
    )
    label_glyphs = labels.selectExpr(
        "*", f"posexplode({split_chars(ascii_upper('name'))}) AS (slot, letter)"
    ).join(font, "letter")
    positioned_glyphs = label_glyphs.selectExpr(
        "*", "sum(advance) OVER (PARTITION BY fid ORDER BY slot) - advance AS indent"
    )
    text_line_expr = f"geo_collect({collect_sorted(translate_geometry('glyph', 'indent', '0'), 'slot')}, {POLYGONS})"
    text_lines = aggregate(
        positioned_glyphs.filter("glyph IS NOT NULL"),
        ["fid", "anchor", "size"],
        "int(count(*)) AS n_glyphs",
        f"{text_line_expr} AS line",
    )
    centred_geom = let(
        translate_geometry("_text", "anchor.x - geo_centroid(_text).x", "anchor.y"),
        _text=scale("line", "size", "size"),
    )
    text_layer = with_shape(text_lines, centred_geom).selectExpr(
        "fid", "n_glyphs", "geom", "bbox"
    )
    return (
        Store(spark, output)
        .write_layer("text_shapes", text_layer)
        .selectExpr(
            "fid",
            "n_glyphs",
            "geo_area(geom) AS text_area",
            "bbox.xmin AS x_min",
            "bbox.xmax AS x_max",
            "bbox.ymax AS y_max",
            "geo_wkt(geom) AS wkt",
        )
    )


def medial_axes(spark: SparkSession, source: str) -> DataFrame:
    """Compute the approximate medial axis of every country and county, for placing labels along it.

    Each polygon's boundary is sampled at a fraction of its width, and spurs caused by minor corners are
    pruned. ``wkt`` holds all lines, which lie inside the area, and ``label_wkt`` the longest one.
    """
    areas = Tables(spark, source).valid(
        "admin_areas", "layer IN ('subunit', 'county')", "fid", "layer", "name"
    )
    axis_expr = let(
        "geo_medial_axis(polygon, least(_outline / 120, _width / 4), _shortest_arc)",
        _outline="geo_length(polygon)",
        _width="try_divide(2 * geo_area(polygon), _outline)",
        _shortest_arc="least(_outline / 7, 3 * _width)",
    )
    axes = with_shape(
        areas,
        f"geo_collect(array_compact(transform(geo_members(geom), polygon -> {axis_expr})), {LINES})",
    )
    longest_line = "array_max(transform(geo_members(geom), line -> struct(geo_length(line), line AS line))).line"
    return axes.selectExpr(
        "fid",
        "layer",
        "name",
        "geo_n_members(geom) AS n_lines",
        "geo_length(geom) AS axis_length",
        "geo_wkt(geom) AS wkt",
        f"geo_wkt({longest_line}) AS label_wkt",
    )
