"""SQL expressions that convert geometries to and from GeoJSON and render them as SVG."""

from __future__ import annotations

from geoloom.functions.sql import let, quote

# Presentation attributes of SVG elements.
STROKE_STYLE = 'vector-effect="non-scaling-stroke" stroke-width="0.6px" stroke-linejoin="round" stroke-linecap="round"'
POINT_STYLE = f'r="1em" fill="#FFF" stroke="#000" {STROKE_STYLE}'
LINE_STYLE = f'fill="none" stroke="#000" {STROKE_STYLE}'
AREA_STYLE = f'fill="#000" fill-rule="evenodd" stroke="#FFF" {STROKE_STYLE}'

_JSON_POSITION = quote(r"\[([^\[\],]+),([^\[\],]+)[^\[\]]*\]")


def geojson_geometry(geom: str) -> str:
    """Serialize a single-part or multipart geometry as a GeoJSON geometry object."""
    coordinates = """CASE _kind
        WHEN 'Point' THEN to_json(flatten(flatten(flatten(_nested))))
        WHEN 'MultiPoint' THEN to_json(flatten(flatten(_nested)))
        WHEN 'LineString' THEN to_json(flatten(flatten(_nested)))
        WHEN 'MultiLineString' THEN to_json(flatten(_nested))
        WHEN 'Polygon' THEN to_json(flatten(_nested))
        WHEN 'MultiPolygon' THEN to_json(_nested) END"""
    return let(
        f"""concat('{{"type":"', _kind, '","coordinates":', {coordinates}, '}}')""",
        _kind=f"geo_kind({geom})",
        _nested=f"""transform(geo_coordinates({geom}), _member -> transform(_member,
            _path -> transform(_path, _vertex -> array(_vertex.x, _vertex.y))))""",
    )


def from_geojson(geojson: str) -> str:
    """Parse a GeoJSON geometry object into a 2D geometry via WKT. Collections and malformed input return null."""
    coordinates = f"get_json_object({geojson}, '$.coordinates')"
    wkt_body = f"translate(replace(regexp_replace({coordinates}, {_JSON_POSITION}, '$1 $2'), '[]', 'EMPTY'), '[]', '()')"
    wkt = "IF(_kind = 'Point' AND _body <> 'EMPTY', concat('Point (', _body, ')'), concat(_kind, ' ', _body))"
    return let(
        f"geo_from_wkt({wkt})",
        _kind=f"get_json_object({geojson}, '$.type')",
        _body=wkt_body,
    )


def geojson_feature(geom: str, properties: str, feature_id: str | None = None) -> str:
    """Build a GeoJSON Feature from a geometry in degrees, a JSON properties object and an optional integer id."""
    members = {
        "id": feature_id,
        "geometry": geojson_geometry(geom),
        "properties": properties,
    }
    parts = ", ".join(
        f"""',"{key}":', coalesce(string({value}), 'null')"""
        for key, value in members.items()
        if value
    )
    return f"""concat('{{"type":"Feature"', {parts}, '}}')"""


def feature_collection(features: str) -> str:
    """Wrap comma-separated Features in a FeatureCollection. Null input produces an empty collection."""
    return f"""concat('{{"type":"FeatureCollection","features":[', coalesce({features}, ''), ']}}')"""


def view_box(bbox: str) -> list[str]:
    """Return select expressions for view_x, view_y, view_width and view_height. SVG's y axis points down."""
    return [
        f"{bbox}.xmin AS view_x",
        f"-{bbox}.ymax AS view_y",
        f"{bbox}.xmax - {bbox}.xmin AS view_width",
        f"{bbox}.ymax - {bbox}.ymin AS view_height",
    ]


def svg_open_tag(width: int, height: int) -> str:
    """Build the opening ``<svg>`` tag, taking its viewBox from the :func:`view_box` columns."""
    tag_prefix = f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}" viewBox="'
    return f"""concat({quote(tag_prefix)}, {_format_numbers("view_x", "view_y", "view_width", "view_height")}, '">')"""


def svg_document(elements: str, width: int, height: int) -> str:
    """Wrap ``elements`` in an SVG document; see :func:`svg_open_tag`."""
    return f"concat({svg_open_tag(width, height)}, coalesce({elements}, ''), '</svg>')"


def svg_circle(element_id: str, x: str, y: str) -> str:
    """Render a point as an SVG circle."""
    return _svg_element(
        "circle",
        POINT_STYLE,
        id=element_id,
        cx=_format_numbers(x),
        cy=_format_numbers(f"-{y}"),
    )


def svg_line_segment(element_id: str, start: str, end: str) -> str:
    """Render the line segment between two points as an SVG path."""
    path_data = f"concat('M ', {_format_numbers(f'{start}.x', f'-{start}.y')}, ' L ', {_format_numbers(f'{end}.x', f'-{end}.y')})"
    return _svg_element("path", LINE_STYLE, id=element_id, d=path_data)


def svg_area(element_id: str, polygons: str) -> str:
    """Render polygons as a filled SVG path with one closed subpath per ring, using relative coordinates."""
    offset = _format_numbers("_vertex.x - _path[_k].x", "_path[_k].y - _vertex.y")
    offsets = f"array_join(transform(slice(_path, 2, size(_path) - 2), (_vertex, _k) -> {offset}), ' ')"
    ring = f"concat('M ', {_format_numbers('_path[0].x', '-_path[0].y')}, ' l ', {offsets}, ' z')"
    path_data = f"array_join(transform(flatten(geo_coordinates({polygons})), _path -> {ring}), ' ')"
    return _svg_element("path", AREA_STYLE, id=element_id, d=path_data)


def _svg_element(tag: str, style: str, **attributes: str) -> str:
    parts = ", ".join(
        f"""' {key}="', {value}, '"'""" for key, value in attributes.items()
    )
    return f"concat('<{tag}', {parts}, {quote(f' {style}/>')})"


def _format_numbers(*values: str) -> str:
    formatted = ", ".join(
        f"format_number({value}, '0.#############')" for value in values
    )
    return f"concat_ws(' ', {formatted})"
