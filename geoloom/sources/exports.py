"""Export delimited files, JSON arrays and individually named documents. All files are written on the executors."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoloom.filesystem import FileSystem, hadoop_settings
from geoloom.functions.markup import from_geojson, geojson_feature
from geoloom.functions.sql import quote
from geoloom.functions.text import row_json
from geoloom.jvm import Kernel
from geoloom.operators.layers import with_shape
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, columns_except
from geoloom.session import (
    run_concurrently,
    materialize,
    drop_materialized,
    get_shuffle_partitions,
    new_temp_path,
)
from geoloom.sources.store import COMMIT_FILE, Store

MANIFEST_NAME = "_manifest"
MAX_FILE_NAME_BYTES = 255
SORTED_BYTES_PER_TASK = 32_000_000
ROW_OVERHEAD_BYTES = 64

_SORT_COLUMNS = ("rough_place", "number", "place")
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(store: Store, name: str, df: DataFrame, delimiter: str) -> str:
    """Write headerless CSV. Embedded quotes are doubled, nulls become empty fields and empty strings are quoted."""
    return store.publish(name, df.write.options(sep=delimiter, **_CSV_OPTIONS).csv)


def read_delimited(
    store: Store, name: str, schema: StructType, delimiter: str
) -> DataFrame:
    """Read the output of :func:`write_delimited`, failing on any record that does not match the schema."""
    # Spark's default nullValue is the empty string, which would also turn quoted empty fields into nulls.
    options = {
        "nullValue": "\0\0",
        "multiLine": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
        **_CSV_OPTIONS,
    }
    return (
        store.spark.read.schema(schema)
        .options(sep=delimiter, **options)
        .csv(store.location(name))
    )


class Framing(NamedTuple):
    """The header, row separator and footer of an output file."""

    head: str = ""
    separator: str = ""
    tail: str = ""


JSON_ARRAY = Framing("[", ",\n", "]")
FEATURE_COLLECTION = Framing('{"type":"FeatureCollection","features":[', ",\n", "]}")
SVG_ELEMENTS = Framing(tail="</svg>")
TEXT_LINES = Framing("", "\n", "\n")


def write_documents(
    store: Store,
    name: str,
    rows: DataFrame,
    file_name: str,
    content: str,
    key: str,
    order: str = "0",
    framing: Framing = Framing(),
) -> str:
    """Write text or binary ``content`` to one file per ``file_name`` and numeric ``key``, all SQL expressions.

    Rows within a file are sorted by ``order``. Large files use a distributed sort, so file size is not limited. File
    names are used unchanged where the file system allows. On a case-insensitive name collision, the lowest key keeps
    the name; the other files, and those whose names must be escaped or split into subdirectories, go to a directory
    named after their key. Use :func:`read_manifest` to look up each file's path.
    """
    rows = rows.selectExpr(key, file_name, f"coalesce(binary({content}), X'')", order)
    rows, file_keys = materialize(rows.toDF("key", "file_name", "content", "place")), [
        "key",
        "file_name",
    ]
    bound_exprs = (
        f"{agg_func}({_numeric_position_expr(rows)}) AS {agg_func}_place"
        for agg_func in ("min", "max")
    )
    file_stats = aggregate(
        rows,
        file_keys,
        f"sum(octet_length(content) + {ROW_OVERHEAD_BYTES}L) AS size",
        *bound_exprs,
    )
    files = _with_paths(file_stats, store.folder.startswith("file:"))
    files = materialize(
        files.selectExpr("*", "monotonically_increasing_id() AS number")
    )
    is_large = f"size > {SORTED_BYTES_PER_TASK}"
    small_files = files.filter(f"NOT {is_large}")
    large_files = files.filter(is_large)
    totals = files.selectExpr(
        f"sum(IF({is_large}, 0, size))", f"sum(IF({is_large}, size, 0))"
    )
    small_bytes, large_bytes = totals.first()

    def write(folder: str) -> None:
        path = f"concat({quote(folder)}, '/', path)"
        write_jobs = [
            lambda: files.select(*file_keys, "path").write.parquet(
                f"{folder}/{MANIFEST_NAME}"
            )
        ]
        if small_bytes:
            write_jobs.append(
                lambda: _write_whole_files(
                    rows, small_files, small_bytes, path, framing
                )
            )
        if large_bytes:
            write_jobs.append(
                lambda: _write_multipart_files(
                    rows, large_files, large_bytes, path, framing
                )
            )
        run_concurrently(store.spark, *write_jobs)
        drop_materialized(rows, files)

    return store.publish(name, write)


def _write_whole_files(
    rows: DataFrame, files: DataFrame, size: int, path: str, framing: Framing
) -> None:
    """Sort and write each file in a single task. ``size`` is the total size of the files in bytes."""
    partitioned_df = _with_sort_key(rows, files).repartition(
        _estimate_sort_partitions(rows, size), "path"
    )
    _write_sorted_rows(
        partitioned_df.sortWithinPartitions(*_SORT_COLUMNS), path, "content", framing
    )


def _write_multipart_files(
    rows: DataFrame, files: DataFrame, size: int, path: str, framing: Framing
) -> None:
    """Range-partition the rows into sorted part files of bounded size, then concatenate each file's parts."""
    temp_dir = new_temp_path(rows.sparkSession)
    num_partitions = _estimate_sort_partitions(rows, size)
    keyed_df = _with_sort_key(rows, files).select(*_SORT_COLUMNS, "content")
    partitioned_df = keyed_df.repartitionByRange(
        num_partitions, *_SORT_COLUMNS, F.hash("content")
    )
    parts_dir = f"concat({quote(temp_dir)}, '/', number)"
    part_path = f"concat({parts_dir}, '/', lpad(spark_partition_id(), 10, '0'))"
    _write_sorted_rows(
        partitioned_df.sortWithinPartitions(*_SORT_COLUMNS),
        part_path,
        "content",
        Framing(separator=framing.separator),
    )
    _write_sorted_rows(
        files.repartition(get_shuffle_partitions(files), "path"),
        path,
        parts_dir,
        framing,
    )
    FileSystem(rows.sparkSession, temp_dir).remove(temp_dir)


def _with_sort_key(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Join rows to files and add ``rough_place``, a numeric (file, position) sort key that decides most comparisons."""
    relative_position = f"coalesce(try_divide({_numeric_position_expr(rows)} - min_place, max_place - min_place), 0)"
    joined_df = join_back(rows, files, ["key", "file_name"], "inner")
    return joined_df.selectExpr(
        "path",
        f"number + {relative_position} / 2 AS rough_place",
        "number",
        "place",
        "content",
    )


def _numeric_position_expr(rows: DataFrame) -> str:
    return "double(place)" if dict(rows.dtypes)["place"] in ("int", "bigint") else "0D"


def _estimate_sort_partitions(rows: DataFrame, size: int) -> int:
    return max(get_shuffle_partitions(rows), math.ceil(size / SORTED_BYTES_PER_TASK))


def _write_sorted_rows(
    rows: DataFrame, path: str, content: str, framing: Framing
) -> None:
    """Write rows that are already contiguous and sorted per ``path``. ``content`` is bytes or a directory of parts."""
    head, separator, tail = (f"binary({quote(text)})" for text in framing)
    writer = Kernel("Documents", hadoop_settings(rows.sparkSession)).instance()
    writer.writeAll(rows.selectExpr(path, head, content, separator, tail)._jdf)


def read_manifest(store: Store, name: str) -> DataFrame:
    """Return the ``key``, ``file_name`` and relative ``path`` of every file written by :func:`write_documents`."""
    return store.spark.read.parquet(f"{store.location(name)}/{MANIFEST_NAME}/*.parquet")


def _with_paths(files: DataFrame, allows_colons: bool) -> DataFrame:
    """Add ``path``, reserving numeric names for directories. Escaped names are URL-encoded in '~'-prefixed segments."""
    invalid_pattern = quote(
        r"[/\x00" + ("]" if allows_colons else ":]") + r"|\A\.{0,2}\z"
    )
    is_valid = f"(file_name NOT RLIKE {invalid_pattern} AND octet_length(file_name) <= {MAX_FILE_NAME_BYTES})"
    is_unreserved = f"lower(file_name) NOT RLIKE {quote(rf'\A(-?[0-9]+|{MANIFEST_NAME}|{COMMIT_FILE.lower()})\z')}"
    has_min_key = "key = min(key) OVER (PARTITION BY lower(file_name))"
    segment_pattern = f"(.{{{MAX_FILE_NAME_BYTES - 1}}})(?=.)"
    escaped_name = f"concat('~', regexp_replace(url_encode(coalesce(file_name, '')), '{segment_pattern}', '$1/~'))"
    path = f"IF({is_valid} AND {is_unreserved} AND {has_min_key}, file_name, concat(key, '/', IF({is_valid}, file_name, {escaped_name})))"
    return files.selectExpr("*", f"{path} AS path")


def write_json_arrays(
    store: Store,
    name: str,
    df: DataFrame,
    order: str,
    *,
    document: str | None = None,
    stem: str | None = None,
    indented: bool = False,
) -> str:
    """Write one JSON array per value of the ``stem`` expression to ``<stem>.json`` (default: ``<name>.json``).

    The ``document`` expression gives each element's JSON string. It defaults to the whole row, including null fields.
    """
    stem = stem or quote(name)
    element = document or row_json(*df.columns)
    file_name = f"concat(coalesce({stem}, 'null'), '.json')"
    key = f"xxhash64({stem}, {stem} IS NULL)"
    content = f"geo_json_indented({element})" if indented else element
    return write_documents(store, name, df, file_name, content, key, order, JSON_ARRAY)


def write_geojson_lines(store: Store, name: str, layer: DataFrame) -> str:
    """Write a layer with coordinates in degrees as newline-delimited GeoJSON, which is splittable."""
    feature = geojson_feature("geom", row_json(*columns_except(layer, "geom", "bbox")))
    return store.publish(name, layer.selectExpr(feature).write.text)


def read_geojson_lines(spark: SparkSession, path: str, properties: str) -> DataFrame:
    """Read newline-delimited GeoJSON as a layer. ``properties`` is the attribute schema in DDL, e.g. ``a int, ...``."""
    schema = (
        StructType()
        .add("properties", StructType.fromDDL(properties))
        .add("geometry", "string")
    )
    features = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return with_shape(features, from_geojson("geometry")).selectExpr(
        "properties.*", "geom", "bbox"
    )
