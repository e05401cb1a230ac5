"""Read layers of any size from GeoJSON FeatureCollections, GeoJSON lines and CSV with WKT, keeping rejected records."""

from __future__ import annotations

import urllib.parse
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions import shape_text
from geoloom.functions.geometry import register
from geoloom.functions.projections import WGS84_SRID
from geoloom.functions.sql import identifier, let, evaluate_once, is_in, quote
from geoloom.operators.layers import reproject, with_shape, with_srid
from geoloom.operators.skew import join_back
from geoloom.session import run_concurrently, materialize, drop_materialized
from geoloom.sources import schemas
from geoloom.sources.files import Files
from geoloom.sources.store import Store
from geoloom.sources.text import (
    column_names,
    decode,
    disambiguate_headers,
    split_fields,
)

FORMATS = {"geojson": "features", "geojsonl": "lines", "csv": "csv"}
WKT_COLUMNS = ("wkt", "geometry", "geom", "the_geom")

_PROVENANCE_COLUMNS = ("file_name", "file_offset")
_RESERVED_COLUMNS = (
    *_PROVENANCE_COLUMNS,
    "layer_name",
    "status",
    "record",
    "geom",
    "bbox",
    "srid",
)
_FEATURE_SCHEMA = """type string, id string, properties map<string, string>,
    geometry struct<type: string, coordinates: string>, _corrupt_record string"""


def import_vector_file(
    spark: SparkSession,
    path: str,
    file_format: str,
    source_srid: int,
    target_srid: int = WGS84_SRID,
    output: str | None = None,
    types: Mapping[str, str] | None = None,
    layer_dimensions: Mapping[str, int] = schemas.LAYER_DIMENSIONS,
) -> DataFrame:
    """Import a file or directory and return its features as described in :func:`read_features`.

    Overwrites ``vector_files/<name>``, partitioned by ``layer_name``, and ``vector_rejects/<name>``, which holds
    the raw rejected features with their source location and status.
    """
    store = Store(spark, output)
    name = urllib.parse.quote(path.rstrip("/").rpartition("/")[2])
    features = read_features(
        spark, path, file_format, source_srid, target_srid, types, layer_dimensions
    )
    loaded = features.filter("status = 'loaded'").drop("status", "record")
    run_concurrently(
        spark,
        lambda: store.write_layer(
            f"vector_files/{name}", loaded, target_srid, ["layer_name"]
        ),
        lambda: store.write(
            f"vector_rejects/{name}",
            features.filter("status <> 'loaded'").drop("geom", "bbox"),
        ),
    )
    return features


def read_features(
    spark: SparkSession,
    path: str,
    file_format: str,
    source_srid: int = WGS84_SRID,
    target_srid: int = WGS84_SRID,
    types: Mapping[str, str] | None = None,
    layer_dimensions: Mapping[str, int] = schemas.LAYER_DIMENSIONS,
) -> DataFrame:
    """Read all features from files in one of the FORMATS, with ``file_name``, byte ``file_offset`` and ``status``.

    A 'loaded' feature has a multi-geometry reprojected to ``target_srid``; Z values are kept if every vertex has one.
    A rejected feature has its raw bytes in ``record``, and its status is a
    :func:`shape_text.geometry_validation_error`, 'no_image' (reprojection failed) or 'bad_attribute'.

    The attribute columns are the union of all features' attributes, including the GeoJSON ``id``. They are strings
    unless overridden in ``types``, and empty strings become null. Conflicting names get a numeric suffix, as in
    ``status_2``. In CSV, the first column matching WKT_COLUMNS holds the geometry. If the ``layer`` attribute is a key
    of ``layer_dimensions``, it becomes the ``layer_name`` and the geometry must match that dimension; otherwise
    ``layer_name`` is 'points', 'lines' or 'polygons'.
    """
    records = (
        Files.below(register(spark), path)
        .records(FORMATS[file_format])
        .filter("octet_length(record) > 0")
    )
    records = materialize(records) if file_format == "csv" else records
    decoded = records.withColumnRenamed("offset", "file_offset").selectExpr(
        "*", evaluate_once(decode("record"), "line_text")
    )
    parsed = _parse_csv(decoded) if file_format == "csv" else _parse_geojson(decoded)
    reprojected = reproject(
        with_srid(_with_geometry(parsed, layer_dimensions), source_srid), target_srid
    )

    types_by_header = {
        f"0:{name}": data_type for name, data_type in (types or {}).items()
    }
    cast_checks = [
        f"({_field_value_expr(header_key)} IS NULL OR try_cast({_field_value_expr(header_key)} AS {data_type}) IS NOT NULL)"
        for header_key, data_type in types_by_header.items()
    ]
    status_expr = f"""CASE WHEN _fault IS NOT NULL THEN _fault WHEN geom IS NULL THEN 'no_image'
        WHEN {" AND ".join(["true", *cast_checks])} THEN 'loaded' ELSE 'bad_attribute' END"""
    validated = materialize(
        reprojected.selectExpr("*", evaluate_once(status_expr, "status")).selectExpr(
            *_PROVENANCE_COLUMNS,
            "layer_name",
            "status",
            "IF(status = 'loaded', NULL, record) AS record",
            *(
                f"IF(status = 'loaded', {column}, NULL) AS {column}"
                for column in ("geom", "bbox")
            ),
            "_header",
            "_fields",
        )
    )
    drop_materialized(records)
    attribute_exprs = [
        f"try_cast({_field_value_expr(header_key)} AS {types_by_header.get(header_key, 'string')}) AS {identifier(name)}"
        for header_key, name in column_names(
            validated, list(types or ()), _RESERVED_COLUMNS
        ).items()
    ]
    return with_srid(
        validated.selectExpr(*attribute_exprs, "* EXCEPT (_header, _fields)"),
        target_srid,
    )


def _parse_geojson(records: DataFrame) -> DataFrame:
    """Parse GeoJSON into attribute names (``_header``), values (``_fields``), ``_geometry`` and ``_is_feature``."""
    features = records.selectExpr(
        "*",
        evaluate_once(f"from_json(line_text, {quote(_FEATURE_SCHEMA)})", "_feature"),
    )
    entries_expr = """concat(coalesce(map_entries(_feature.properties), array()),
        IF(_feature.id IS NULL, array(), array(struct('id' AS key, _feature.id AS value))))"""
    return features.selectExpr("*", evaluate_once(entries_expr, "_members")).selectExpr(
        *_PROVENANCE_COLUMNS,
        "record",
        f"{disambiguate_headers('_members.key')} AS _header",
        "_members.value AS _fields",
        "_feature.geometry AS _geometry",
        "_feature.type <=> 'Feature' AND _feature._corrupt_record IS NULL AS _is_feature",
    )


def _parse_csv(records: DataFrame) -> DataFrame:
    """Parse CSV into the columns of :func:`_parse_geojson`. Raise ValueError if a header has none of WKT_COLUMNS."""
    is_wkt = is_in("lower(_heading)", (f"0:{name}" for name in WKT_COLUMNS))
    strip_bom_expr = r"regexp_replace(line_text, '\\A\\x{FEFF}', '') AS line_text"
    headers = records.filter("file_offset = 0").selectExpr("path", strip_bom_expr)
    headers = headers.selectExpr(
        "path", f"{disambiguate_headers(split_fields(','))} AS _header"
    )
    wkt_index_expr = f"int(array_position(transform(_header, _heading -> {is_wkt}), true)) - 1 AS _wkt_at"
    headers = materialize(headers.selectExpr("*", wkt_index_expr))
    if invalid_headers := headers.filter("_wkt_at >= 0 IS NOT TRUE").take(1):
        raise ValueError(
            f"The header of {invalid_headers[0].path} names none of the columns {WKT_COLUMNS}"
        )
    data_rows = join_back(records.filter("file_offset > 0"), headers, ["path"])
    return data_rows.selectExpr(
        "*", evaluate_once(split_fields(","), "_all")
    ).selectExpr(
        *_PROVENANCE_COLUMNS,
        "record",
        "filter(_header, (_heading, _k) -> _k <> _wkt_at) AS _header",
        "filter(_all, (_field, _k) -> _k <> _wkt_at) AS _fields",
        evaluate_once(
            shape_text.parse_wkt("nullif(get(_all, _wkt_at), '')"), "_geometry"
        ),
        "coalesce(size(_all) = size(_header), false) AS _is_feature",
    )


def _with_geometry(parsed: DataFrame, layer_dimensions: Mapping[str, int]) -> DataFrame:
    """Add the geometry and ``layer_name`` to parsed features, with any validation error in ``_fault``."""
    layer_expr = _field_value_expr("0:layer")
    actual_dim = shape_text.geometry_dimension("_geometry")
    declared_dim = f"map({', '.join(f'{quote(name)}, {dimension}' for name, dimension in layer_dimensions.items())})[{layer_expr}]"
    with_coordinates = parsed.selectExpr(
        "*",
        f"{declared_dim if layer_dimensions else 'NULL'} AS _declared",
        evaluate_once(shape_text.geometry_coordinates("_geometry"), "_nested"),
    )
    error_expr = shape_text.geometry_validation_error(
        "_geometry", "_nested", f"coalesce(_declared, {actual_dim})"
    )
    validated = with_coordinates.selectExpr(
        "*",
        f"IF(_declared IS NULL, get(array('points', 'lines', 'polygons'), {actual_dim}), {layer_expr}) AS layer_name",
        evaluate_once(f"IF(_is_feature, {error_expr}, 'unreadable')", "_fault"),
    )
    return with_shape(
        validated,
        f"IF(_fault IS NULL, geo_from_coordinates(_nested, {actual_dim}), NULL)",
    )


def _field_value_expr(header_key: str) -> str:
    return let(
        "nullif(_text, '')",
        _text=f"get(_fields, int(array_position(_header, {quote(header_key)})) - 1)",
    )
