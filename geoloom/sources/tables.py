"""Readers for the jobs' input tables and the layers, points and records they contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.filesystem import FileSystem
from geoloom.functions.geometry import LINES, POINTS, POLYGONS, register
from geoloom.functions.sql import is_in, quote
from geoloom.operators.layers import (
    inspect_shapes,
    filter_located_points,
    repair_shapes,
    filter_valid_shapes,
    with_srid,
)
from geoloom.session import repartition_small_scan
from geoloom.sources import schemas
from geoloom.sources.text import Parsed, decode, read_lines

LAYER_DIMENSION_EXPR = f"""CASE WHEN {is_in('layer', schemas.POINT_LAYERS)} THEN {POINTS}
    WHEN {is_in('layer', schemas.LINE_LAYERS)} THEN {LINES} ELSE {POLYGONS} END"""

# Spark's default nullValue is the empty string, which would also turn quoted empty fields into nulls.
_CSV_HEADER_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "nullValue": "\0\0",
}
_TEXT_FORMAT_OPTIONS = {
    "csv": _CSV_HEADER_OPTIONS,
    "tsv": _CSV_HEADER_OPTIONS | {"sep": "\t"},
    "txt": {"sep": "\t", "quote": "", "nullValue": r"\N"},
}
_COORDINATE_COLUMNS = {
    "gazetteer": ("lon", "lat"),
    "places": ("longitude", "latitude"),
    "occurrences": ("decimallongitude", "decimallatitude"),
}


class Tables:
    """Read input tables from ``<folder>/<name>.parquet`` (a file or a directory) using their declared schemas.

    Falls back to text files when Parquet is missing: ``<name>.csv`` or ``<name>.tsv`` with a header, or a database
    dump ``<name>.txt``, for tables with simple column types; the files in ``feeds/<feed>/`` for ``feed_lines``; and
    those in ``lookups/`` for ``lookup_lines``.

    ``columns`` arguments are select expressions for the attributes to keep; omit them to keep all columns.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = register(spark)
        self._folder = str(folder).rstrip("/")
        self._storage = FileSystem(spark, self._folder)

    def read(self, name: str) -> DataFrame:
        """Read a table. Text files have one record per line; a record that does not match the schema fails the job."""
        reader = self._spark.read.schema(_get_schema_ddl(name))
        suffix = self._suffix(name)
        if suffix == "parquet":
            return reader.parquet(self._path(name))
        return reader.csv(
            f"{self._folder}/{name}.{suffix}",
            mode="FAILFAST",
            **_TEXT_FORMAT_OPTIONS[suffix],
        )

    def read_checked(self, name: str) -> DataFrame:
        """Like :meth:`read`, but raises ValueError if a declared column is missing or has a different type."""
        if self._suffix(name) == "parquet":
            actual_types = dict(self._spark.read.parquet(self._path(name)).dtypes)
            mismatches = {
                column: dtype
                for column, dtype in schemas.TABLE_SCHEMAS[name].items()
                if actual_types.get(column) != dtype
            }
            if mismatches:
                raise ValueError(
                    f"Table {name} lacks the declared columns {mismatches}"
                )
        return self.read(name)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        # The streaming file source only accepts a single file if its path is a glob.
        pattern = f"{self._folder}/{{{name}.parquet}}"
        return (
            self._spark.readStream.schema(_get_schema_ddl(name))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern)
        )

    def inspected(self, name: str, condition: str = "true") -> DataFrame:
        """Read a table of layers with each geometry's validation ``status``; see :func:`inspect_shapes`."""
        inspected_df = inspect_shapes(
            repartition_small_scan(self.read(name).filter(condition)),
            LAYER_DIMENSION_EXPR,
        )
        return with_srid(inspected_df, schemas.LAYER_SRIDS[name])

    def valid(self, name: str, condition: str = "true", *columns: str) -> DataFrame:
        """Return a layer of the rows that match ``condition`` and have a valid geometry."""
        return _select_columns(
            filter_valid_shapes(self.inspected(name, condition)),
            columns,
            "geom",
            "bbox",
        )

    def repaired(self, name: str, condition: str = "true", *columns: str) -> DataFrame:
        """Like :meth:`valid`, but geometries with self-intersecting rings are repaired and kept."""
        return _select_columns(
            repair_shapes(self.inspected(name, condition)), columns, "geom", "bbox"
        )

    def located(self, name: str, condition: str = "true", *columns: str) -> DataFrame:
        """Return the gazetteer, places or occurrences rows that have valid coordinates, as points in degrees."""
        return _select_columns(
            filter_located_points(
                self.read(name).filter(condition), *_COORDINATE_COLUMNS[name]
            ),
            columns,
            "x",
            "y",
        )

    def street_points(self, condition: str = "true", *columns: str) -> DataFrame:
        """Return the street map's layer of valid points and multipoints, in Mercator metres."""
        return self.valid(
            "map_features", f"layer = 'points' AND ({condition})", *columns
        )

    def strips(self, raster: str) -> DataFrame:
        """Return the scan lines of one raster, including duplicates."""
        return self.read("raster_strips").filter(f"raster = {quote(raster)}")

    def feed_lines(self, feed: str, lines: DataFrame | None = None) -> DataFrame:
        """Return a feed's decoded lines from the table or a stream of it, falling back to the feed's raw files."""
        encoding = schemas.FEED_ENCODINGS.get(feed, "UTF-8")
        if lines is None and not self._storage.exists(self._path("feed_lines")):
            file_lines = read_lines(
                self._spark, f"{self._folder}/feeds/{feed}", encoding
            )
            return file_lines.selectExpr("*", f"{quote(feed)} AS feed")
        feed_filter = f"feed = {quote(feed)}"
        lines = (
            repartition_small_scan(self.read("feed_lines").filter(feed_filter))
            if lines is None
            else lines.filter(feed_filter)
        )
        return lines.selectExpr("*", f"{decode('line_bytes', encoding)} AS line_text")

    def feed(self, feed: str, lines: DataFrame | None = None) -> Parsed:
        """Parse a feed using its declared format."""
        return schemas.FEEDS[feed].parse(self.feed_lines(feed, lines))

    def lookup_file(self, file_name: str) -> Parsed:
        """Parse a lookup file using its declared format."""
        if self._storage.exists(self._path("lookup_lines")):
            lines = self.read("lookup_lines").filter(f"file_name = {quote(file_name)}")
        else:
            lines = read_lines(self._spark, f"{self._folder}/lookups/{file_name}").drop(
                "line_bytes"
            )
        return schemas.LOOKUPS[file_name].parse(lines)

    def lookup(self, file_name: str) -> DataFrame:
        """Return the records of a lookup file. The first record for a key is the one with the lowest ``line_id``."""
        return self.lookup_file(file_name).records

    def _suffix(self, name: str) -> str:
        suffixes = ("parquet", *_TEXT_FORMAT_OPTIONS)
        return next(
            (
                suffix
                for suffix in suffixes
                if self._storage.exists(f"{self._folder}/{name}.{suffix}")
            ),
            "parquet",
        )

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


def _get_schema_ddl(name: str) -> str:
    return ", ".join(
        f"{column} {dtype}" for column, dtype in schemas.TABLE_SCHEMAS[name].items()
    )


def _select_columns(
    df: DataFrame, columns: tuple[str, ...], *required_columns: str
) -> DataFrame:
    return df.selectExpr(*columns, *required_columns) if columns else df
