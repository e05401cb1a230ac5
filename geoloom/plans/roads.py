"""Jobs that process street map lines (in Mercator metres) and railroads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions import planar
from geoloom.functions.geometry import buffer, line_between
from geoloom.functions.projections import MERCATOR_SRID
from geoloom.functions.sql import evaluate_once, is_in
from geoloom.functions.vertices import (
    corridor,
    densify,
    drop_repeated_vertices,
    snap_to_grid,
)
from geoloom.operators.dissolve import buffer_dissolve, group_hulls
from geoloom.operators.layers import with_line_ends, with_shape
from geoloom.operators.nearest import with_nearest
from geoloom.operators.network import merge_noded_lines, node_lines, polygonize
from geoloom.operators.offsets import offset_lines
from geoloom.operators.spatial_join import excerpt_join
from geoloom.operators.tables import aggregate, join_groups, lookup, union_all
from geoloom.session import materialize
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

# Road classes, from the most to the least important.
MAJOR_ROADS = ("motorway", "trunk", "primary")
THROUGH_ROADS = (*MAJOR_ROADS, "secondary", "tertiary")
STREETS = (*THROUGH_ROADS, "residential")

CORRIDOR_METRES = 20
HALF_WIDTH_METRES = 5
SCHEMATIC_GRID_DEGREES = 0.4

_LINES_FILTER = "layer = 'lines'"
_REGION_COLUMNS = (
    "geo_area(geom) AS area",
    "geo_length(geom) AS perimeter",
    "geo_wkt(geom) AS wkt",
)


def line_bearings(spark: SparkSession, source: str) -> DataFrame:
    """Compute each line's bearing from its first to its last vertex; null if the line is closed or invalid."""
    lines = Tables(spark, source).inspected("map_features", _LINES_FILTER)
    endpoints = with_line_ends(
        lines.selectExpr("fid", "highway", "IF(status = 'valid', geom, NULL) AS geom")
    )
    bearing = planar.azimuth(
        "last_vertex.x - first_vertex.x", "last_vertex.y - first_vertex.y"
    )
    return endpoints.selectExpr("fid", "highway", f"{bearing} AS bearing")


def bearing_to_road(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distance and bearing from each point to its nearest road, so that its symbol can face the road."""
    tables = Tables(spark, source)
    roads = tables.valid(
        "map_features", f"{_LINES_FILTER} AND highway IS NOT NULL", "fid AS road_fid"
    )
    points = with_nearest(
        tables.street_points("true", "fid"), roads, ["fid"], tolerance=1e-6
    )
    points_with_road = lookup(points, roads, {"road_fid": "road_fid"}, "geom AS road")
    min_offset_expr = "array_min(transform(geo_vertices(geom), member -> geo_step_to(road, member.x, member.y, 0)))"
    offsets = points_with_road.selectExpr(
        "fid", "road_fid", evaluate_once(min_offset_expr, "step")
    )
    bearing = (
        f"IF(step.distance < 0.001D, NULL, {planar.azimuth('step.dx', 'step.dy')})"
    )
    return offsets.selectExpr(
        "fid", "road_fid", "step.distance", f"{bearing} AS road_angle"
    )


def roads_by_neighbourhood(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign lines to the neighbourhoods they intersect or run alongside, clipped to each one's 20-metre buffer.

    Line corridors use flat end caps to exclude lines that approach a neighbourhood but stop short. Writes the line
    layer ``neighbourhood_roads``.
    """
    tables = Tables(spark, source)
    lines = tables.valid(
        "map_features", _LINES_FILTER, "fid AS line_fid", "name", "highway"
    )
    neighbourhood_filter = "layer = 'polygons' AND admin_level = '9'"
    areas = tables.valid(
        "map_features", neighbourhood_filter, "fid AS area_fid", "name AS neighbourhood"
    )
    area_variants = areas.selectExpr("*", "explode(array(false, true)) AS has_margin")
    area_geometries = materialize(
        with_shape(
            area_variants,
            f"IF(has_margin, {buffer('geom', str(CORRIDOR_METRES))}, geom)",
        )
    )
    corridor_intersects = f"exists({corridor('geom', CORRIDOR_METRES)}, piece -> geo_intersects(piece, other_geom))"
    columns = ("line_fid", "area_fid", "name", "highway", "neighbourhood")
    pairs = aggregate(
        excerpt_join(lines, area_geometries, distance=CORRIDOR_METRES),
        columns,
        f"any(NOT has_margin AND (geo_intersects(geom, other_geom) OR {corridor_intersects})) AS belongs",
        "max(IF(has_margin, geo_intersection(geom, other_geom), NULL)) AS geom",
    )
    roads = pairs.filter("belongs").selectExpr(
        *columns, "geom", "geo_bounds(geom) AS bbox"
    )
    stored = Store(spark, output).write_layer(
        "neighbourhood_roads", roads, MERCATOR_SRID
    )
    return stored.selectExpr(
        *columns, "geo_length(geom) AS clipped_length", "geo_wkt(geom) AS wkt"
    )


def dissolve_streets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Dissolve lines by name and road class, deduplicating shared segments, and compute a label point per group.

    Writes the line layer ``streets``, noded so that lines meet only at endpoints, and ``street_labels``, with each
    group's feature count, length and label point.
    """
    street_keys = ["name", "highway"]
    store = Store(spark, output)
    lines = Tables(spark, source).valid("map_features", _LINES_FILTER, *street_keys)
    merged = merge_noded_lines(
        store.write_layer("streets", node_lines(lines, street_keys)), street_keys
    )
    streets = join_groups(
        merged,
        aggregate(lines, street_keys, "count(*) AS n_features"),
        street_keys,
        "left",
    )
    labels = store.write(
        "street_labels",
        streets.select(*street_keys, "n_features", "total_length", "x", "y"),
    )
    return streets.selectExpr(*labels.columns, "geo_wkt(geom) AS wkt")


def highway_buffer_dissolve(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Buffer all lines by five metres and dissolve by road class into connected polygons. Writes ``road_surfaces``."""
    lines = Tables(spark, source).valid("map_features", _LINES_FILTER, "fid", "highway")
    surfaces = buffer_dissolve(
        lines, str(HALF_WIDTH_METRES), "fid", ["highway"]
    ).selectExpr(
        "highway", "first_key AS first_fid", "n_features AS n_lines", "geom", "bbox"
    )
    stored = Store(spark, output).write_layer("road_surfaces", surfaces, MERCATOR_SRID)
    return stored.selectExpr(
        "highway",
        "first_fid",
        "n_lines",
        "geo_area(geom) AS area",
        "geo_wkt(geom) AS wkt",
    )


def street_spans(spark: SparkSession, source: str) -> DataFrame:
    """Build a straight line from each named street's northernmost to southernmost vertex, and compute its hull area."""
    street_keys = ["extract_name", "name"]
    named_lines = Tables(spark, source).valid(
        "map_features", f"{_LINES_FILTER} AND name IS NOT NULL"
    )
    hulls = group_hulls(named_lines, "fid", street_keys)
    vertex_sort_keys = "transform(geo_vertices(geom), vertex -> struct(vertex.y AS y, -vertex.x AS westward, vertex.x AS x))"
    endpoints = hulls.selectExpr(
        "*",
        f"array_max({vertex_sort_keys}) AS north",
        f"array_min({vertex_sort_keys}) AS south",
    )
    return endpoints.selectExpr(
        *street_keys,
        "n_features AS n_lines",
        *(
            f"{end}.{axis} AS {end}_{axis}"
            for end in ("north", "south")
            for axis in "xy"
        ),
        "geo_area(geom) AS hull_area",
        f"geo_wkt({line_between('north.x', 'north.y', 'south.x', 'south.y')}) AS wkt",
    )


def road_offsets(spark: SparkSession, source: str) -> DataFrame:
    """Build eleven offset curves, 20 metres apart, along every major road. Positive offsets are to the left."""
    roads = Tables(spark, source).valid(
        "map_features", f"{_LINES_FILTER} AND {is_in('highway', MAJOR_ROADS)}"
    )
    curves = offset_lines(
        roads.select("fid", "highway", "geom", "bbox"),
        "sequence(-100, 100, 20)",
        "offset_value",
    )
    return curves.selectExpr(
        "fid",
        "offset_value",
        "highway",
        "geo_length(geom) AS curve_length",
        "geo_wkt(geom) AS wkt",
    )


def street_blocks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Polygonize the combined road network of all extracts into blocks. Writes the polygon layer ``street_blocks``."""
    roads = Tables(spark, source).valid(
        "map_features", f"{_LINES_FILTER} AND {is_in('highway', STREETS)}"
    )
    stored = Store(spark, output).write_layer(
        "street_blocks", polygonize(roads), MERCATOR_SRID
    )
    return stored.selectExpr(
        "bbox.xmin AS x_min", "bbox.ymin AS y_min", *_REGION_COLUMNS
    )


def split_extent_by_roads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split the extent of each extract's lines into districts along its through roads. Writes ``road_districts``."""
    lines = Tables(spark, source).valid(
        "map_features", _LINES_FILTER, "extract_name", "highway"
    )
    extents = aggregate(lines, ["extract_name"], f"{planar.extent('bbox')} AS bbox")
    through_roads = lines.filter(is_in("highway", THROUGH_ROADS)).drop("highway")
    districts = polygonize(
        union_all(through_roads, with_shape(extents, "geo_rectangle(bbox)")),
        ["extract_name"],
    )
    stored = Store(spark, output).write_layer(
        "road_districts", districts, MERCATOR_SRID
    )
    return stored.selectExpr("extract_name", *_REGION_COLUMNS)


def snap_railroads(spark: SparkSession, source: str) -> DataFrame:
    """Snap railroads to a 0.4-degree schematic grid. Long segments are densified first, so they follow it in steps."""
    railroads = Tables(spark, source).valid("world_layers", "layer = 'railroad'", "fid")
    railroads = with_shape(railroads, densify("geom", 2 * SCHEMATIC_GRID_DEGREES))
    railroads = with_shape(railroads, snap_to_grid("geom", SCHEMATIC_GRID_DEGREES))
    return with_shape(railroads, drop_repeated_vertices("geom")).selectExpr(
        "fid",
        "geo_n_vertices(geom) AS n_vertices",
        "geo_length(geom) AS snapped_length",
        "IF(bbox IS NULL, NULL, geo_wkt(geom)) AS wkt",
    )
