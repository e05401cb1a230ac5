"""Read file listings, contents or records into DataFrames on the executors, regardless of file name or size.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, and read a
FeatureCollection or a multiline CSV file in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline

from geoloom.filesystem import FileSystem, hadoop_settings
from geoloom.functions.sql import quote
from geoloom.jvm import Kernel
from geoloom.operators.tables import aggregate, union_all
from geoloom.session import materialize, materialize_and_count, get_parallelism
from geoloom.sources.exports import MANIFEST_NAME
from geoloom.sources.store import COMMIT_FILE

RANGE_BYTES = 1_000_000
MAX_RANGES_PER_FILE = 250_000
BYTES_PER_TASK = 128_000_000
OPEN_COST_BYTES = 100_000

_FILE_ENTRIES_TYPE = (
    "array<struct<path: string, name: string, size: bigint, is_folder: boolean>>"
)
_SCAN_RESULTS_TYPE = (
    "array<struct<state: int, depth: int, key_depth: int, features: int>>"
)
_BYTE_RANGE_TYPE = "struct<start: bigint, length: int, entry: struct<state: int, depth: int, features: int>>"
_RANGE_CHAIN_TYPE = f"struct<ranges: array<{_BYTE_RANGE_TYPE}>, is_whole: boolean>"


class Files:
    """A set of files, described by a ``listing`` with each file's full ``path``, ``size`` and ``file_name``."""

    def __init__(self, listing: DataFrame):
        self.listing = listing
        self._kernel = Kernel("Files", hadoop_settings(listing.sparkSession))

    @classmethod
    def below(cls, spark: SparkSession, location: str) -> Files:
        """List a single file, or a directory recursively, naming files by relative path. Skips checksum files.

        Documents written by :func:`geoloom.sources.exports.write_documents` have their original names restored from
        the manifest. Raises FileNotFoundError if ``location`` does not exist.
        """
        fs = FileSystem(spark, location)
        kernel = Kernel("Files", hadoop_settings(spark))
        if not fs.exists(location):
            raise FileNotFoundError(location)
        root_exprs = (
            f"{quote(fs.qualified(location))} AS path",
            "string(NULL) AS file_name",
        )
        folders = spark.range(1, numPartitions=1).selectExpr(*root_exprs)
        num_folders = 1
        levels = []
        while num_folders:
            entries = folders.select(
                "file_name", inline(kernel.call("list", _FILE_ENTRIES_TYPE, "path"))
            )
            named_entries = entries.selectExpr(
                "path",
                "size",
                "concat_ws('/', file_name, name) AS file_name",
                "is_folder",
            )
            level, num_folders = materialize_and_count(named_entries, "is_folder")
            levels.append(level.filter("NOT is_folder").drop("is_folder"))
            folders = level.filter("is_folder").repartition(
                max(1, min(num_folders, get_parallelism(level))), "path"
            )
        listing = union_all(*levels)
        if fs.exists(f"{location}/{COMMIT_FILE}") and fs.exists(
            f"{location}/{MANIFEST_NAME}"
        ):
            manifest = spark.read.parquet(
                f"{location}/{MANIFEST_NAME}/*.parquet"
            ).selectExpr("path AS stored", "file_name")
            listing = materialize(
                listing.withColumnRenamed("file_name", "stored")
                .join(manifest, "stored")
                .drop("stored")
            )
        return cls(listing)

    def contents(self) -> DataFrame:
        """Return the listing with each file's bytes as ``content``. Only the listing is shuffled, not the contents."""
        return self.listing.repartition(self._tasks(), "path").withColumn(
            "content", self._call("read", "binary")
        )

    def records(self, record_format: str) -> DataFrame:
        """Read 'lines', 'csv' rows or 'features' as ``path``, ``file_name``, byte ``offset`` and binary ``record``.

        Files of any size are read in parallel byte ranges, without guessing record boundaries. The first pass computes
        each range's final parser state for every possible initial quoting and nesting state. Chaining these transitions
        gives its actual initial state, and the second pass extracts the records that start in it. Raises ValueError if
        a file is truncated inside quotes or brackets, or is missing its features array.
        """
        range_size = f"greatest({RANGE_BYTES}L, ceil(size / {MAX_RANGES_PER_FILE}))"
        num_partitions = self._tasks()
        offsets = self.listing.selectExpr(
            "*", f"explode(sequence(0L, greatest(size - 1, 0), {range_size})) AS start"
        )
        ranges = offsets.selectExpr(
            "*", f"int(least({range_size}, size - start)) AS length"
        )
        range_args = ("start", "length", quote(record_format))
        probe_col = self._call("probe", _SCAN_RESULTS_TYPE, *range_args)
        probed_df = ranges.repartition(num_partitions, "path", "start").withColumn(
            "outcomes", probe_col
        )
        sorted_probes_expr = (
            "sort_array(collect_list(struct(start, length, outcomes))) AS probes"
        )
        chain_col = self._kernel.call(
            "entry_states", _RANGE_CHAIN_TYPE, quote(record_format), "probes"
        )
        chains_df = aggregate(
            probed_df, ["path", "file_name"], sorted_probes_expr
        ).select("path", "file_name", chain_col.alias("chain"))
        chains_df, num_malformed = materialize_and_count(
            chains_df, "NOT chain.is_whole"
        )
        if num_malformed:
            example_path = (
                chains_df.filter("NOT chain.is_whole").select("path").first().path
            )
            raise ValueError(
                f"{num_malformed} files are cut off or do not hold {record_format}, such as {example_path}"
            )
        resolved_ranges = chains_df.selectExpr(
            "path", "file_name", "inline(chain.ranges)"
        ).repartition(num_partitions, "path", "start")
        records_col = self._call(
            "records",
            "array<struct<offset: int, record: binary>>",
            *range_args,
            "entry",
        )
        return resolved_ranges.select("*", inline(records_col)).selectExpr(
            "path", "file_name", "start + offset AS offset", "record"
        )

    def _call(self, name: str, return_type: str, *args: str) -> Column:
        return self._kernel.call(name, return_type, "path", *args)

    def _tasks(self) -> int:
        cost_bytes = (
            self.listing.selectExpr(f"sum(size + {OPEN_COST_BYTES})").first()[0] or 0
        )
        return max(
            get_parallelism(self.listing), math.ceil(cost_bytes / BYTES_PER_TASK)
        )
