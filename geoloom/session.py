"""Spark session setup, the shared directory, and helpers to truncate lineage and repartition small inputs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from geoloom.filesystem import FileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MIN_REPARTITION_BYTES = 2_000_000
SPLIT_BYTES = 16_000_000

T = TypeVar("T")
_SHARED_DIR_LOCK = threading.Lock()
_ACTIVE_WRITES_LOCK = threading.Lock()
_ACTIVE_WRITE_COUNTS: Counter[SparkSession] = Counter()
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(name: str = "geoloom") -> SparkSession:
    """Build a session for the CLI. The master, memory and shared directory are configured through spark-submit."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    context = spark.sparkContext
    with _SHARED_DIR_LOCK:
        shared_dir = (
            spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
        )
        if shared_dir is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="geoloom-"))
            shared_dir = context.getCheckpointDir()
    return shared_dir.rstrip("/")


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table in the shared directory, so it survives executor loss.

    Unlike a checkpoint, a table has accurate size statistics, so later join planning avoids compounded estimates.
    """
    spark = frame.sparkSession
    path = new_temp_path(spark)
    with _enable_shuffle_cleanup(spark):
        frame.write.parquet(path, compression=compression)
    table = spark.read.schema(frame.schema).parquet(path)
    _MATERIALIZED_PATHS[table] = path
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete temporary tables that will not be read again. Ignores DataFrames not returned by :func:`materialize`."""
    for table in tables:
        if path := _MATERIALIZED_PATHS.pop(table, None):
            FileSystem(table.sparkSession, path).remove(path)


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application ends."""
    return f"{_create_temp_dir(spark.sparkContext, get_shared_dir(spark))}/{uuid.uuid4().hex}"


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless the session configures it explicitly."""
    with _ACTIVE_WRITES_LOCK:
        owns_config = (
            _ACTIVE_WRITE_COUNTS[spark] > 0
            or spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY, None) is None
        )
        if owns_config:
            _ACTIVE_WRITE_COUNTS[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            _ACTIVE_WRITE_COUNTS[spark] -= owns_config
            if owns_config and _ACTIVE_WRITE_COUNTS[spark] == 0:
                spark.conf.unset(SHUFFLE_CLEANUP_CONFIG_KEY)


@cache
def _create_temp_dir(context: SparkContext, shared: str) -> str:
    """Create a directory for this application's temporary tables. It is deleted when the application ends."""
    return FileSystem(SparkSession.active(), shared).new_temporary_folder(
        shared, "geoloom-work"
    )


def materialize_and_count(
    frame: DataFrame, weight_expr: str = "1"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in one pass. ``weight_expr`` is a per-row weight or a predicate."""
    observation = Observation()
    materialized = materialize(
        frame.observe(
            observation, expr(f"coalesce(sum(bigint({weight_expr})), 0) AS n")
        )
    )
    return materialized, observation.get["n"]


def get_parallelism(frame: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return frame.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return a partition count for compute-heavy stages that adaptive execution would coalesce into too few tasks."""
    return max(
        get_parallelism(frame),
        frame.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions(),
    )


def get_broadcast_threshold(frame: DataFrame) -> int:
    """The most bytes that may be broadcast: the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def will_auto_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast threshold."""
    return int(
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= get_broadcast_threshold(frame)


def estimate_scan_bytes(frame: DataFrame) -> int:
    """Estimate the total size in bytes of the tables a DataFrame scans, using plan statistics."""
    scans = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if it is too small to yield enough splits."""
    parallelism = get_parallelism(scan)
    return (
        scan.repartition(parallelism)
        if MIN_REPARTITION_BYTES
        <= estimate_scan_bytes(scan)
        < parallelism * SPLIT_BYTES
        else scan
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently to use executors that would otherwise be idle."""
    # Wrap each action separately to copy the thread's local properties.
    # Actions sharing one copy would clear each other's execution ids.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]
