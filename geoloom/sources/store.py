"""Versioned storage for a job's output tables and exports.

Every write goes to a new version directory, such as ``<store>/<name>/v00001``, and becomes visible only once its
commit file exists. Readers use the latest committed version. As a result, writes are atomic, a rerun supersedes
partial output, and a job can read the table it is overwriting. Nothing is ever deleted; old versions are left to
the storage system's retention policy.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoloom.filesystem import FileSystem
from geoloom.functions.planar import z_order
from geoloom.functions.projections import WGS84_SRID
from geoloom.functions.sql import identifier
from geoloom.operators.layers import require_same_srid, get_srid, with_srid
from geoloom.operators.tables import lookup, columns_except, update_from
from geoloom.session import get_shared_dir

COMMIT_FILE = "_COMMITTED"
WORLD_HALF_WIDTH_DEGREES = 180
WORLD_HALF_WIDTH_METRES = 2.1e7

_VERSION = re.compile(r"v(\d+)")


class Store:
    """Versioned outputs under ``folder``, which defaults to a new directory in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        folder = str(
            folder or f"{get_shared_dir(spark)}/geoloom-output-{uuid.uuid4().hex}"
        )
        self.spark = spark
        self._storage = FileSystem(spark, folder)
        self.folder = self._storage.qualified(folder)

    def publish(
        self, name: str, write_fn: Callable[[str], object], metadata: str = ""
    ) -> str:
        """Call ``write_fn`` with a new version path, commit the version with ``metadata``, and return the path."""
        path = f"{self.folder}/{name}/v{max(self._versions(name), default=0) + 1:05}"
        write_fn(path)
        self._storage.publish(f"{path}/{COMMIT_FILE}", metadata.encode())
        return path

    def location(self, name: str) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        paths = (
            f"{self.folder}/{name}/v{version:05}"
            for version in sorted(self._versions(name), reverse=True)
        )
        return next(
            (path for path in paths if self._storage.exists(f"{path}/{COMMIT_FILE}")),
            None,
        )

    def children(self, name: str) -> list[str]:
        """List the entries directly under ``name``, for outputs named ``<name>/<child>``."""
        return self._storage.names(f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table. Raises FileNotFoundError if there is none."""
        path = self.location(name)
        if path is None:
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        metadata = self.note(path)
        reader = self.spark.read.schema(StructType.fromJson(metadata)).option(
            "ignoreInvalidPartitionPaths", True
        )
        previous_paths = (
            f"{self.folder}/{name}/{version}" for version in metadata.get("extends", ())
        )
        return reader.parquet(*previous_paths, path)

    def note(self, version_path: str) -> dict:
        """Return a table version's commit metadata: its schema, its layout and the versions it ``extends``."""
        return json.loads(self._storage.read(f"{version_path}/{COMMIT_FILE}"))

    def size(self, name: str) -> int:
        """Return the size in bytes of the current version's directory."""
        return self._storage.size(self.location(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **extra_metadata: object,
    ) -> DataFrame:
        """Overwrite a Parquet table, partitioned by ``partition_by``, and return it read back from storage."""
        schema = df.schema
        metadata = (
            schema.jsonValue() | {"partition_by": list(partition_by)} | extra_metadata
        )
        path = self.publish(
            name, df.write.partitionBy(*partition_by).parquet, json.dumps(metadata)
        )
        return self.spark.read.schema(schema).parquet(path)

    def append(self, name: str, df: DataFrame, **extra_metadata: object) -> DataFrame:
        """Atomically append rows to a table and return the table. ``extra_metadata`` is stored in the same commit.

        New rows are partitioned and clustered like the table, and existing files are not modified. Only one job may
        append at a time. Raises ValueError if the columns or the coordinate system do not match the table's.
        """
        current_path = self.location(name)
        if current_path is None:
            return self.write(name, df, **extra_metadata)
        table = self.read(name)
        metadata = self.note(current_path)
        require_same_srid(get_srid(df), get_srid(table))
        if dict(df.dtypes) != dict(table.dtypes):
            raise ValueError(
                f"Can append to {name} only rows with the columns {table.dtypes}, not {df.dtypes}"
            )
        if "partition_by" not in metadata and any(
            "=" in child for child in self._storage.names(current_path)
        ):
            raise ValueError(
                f"The commit of {name} does not record its partitions; write it anew before appending"
            )
        partition_by = metadata.get("partition_by", ())
        df = _cluster_spatially(
            df, get_srid(table), partition_by, metadata.get("cluster_key")
        )

        def write(path: str) -> None:
            df.write.partitionBy(*partition_by).parquet(path)
            if self.location(name) != current_path:
                raise RuntimeError(
                    f"Another job changed {name} meanwhile; nothing was appended"
                )

        base_versions = [*metadata.get("extends", ()), current_path.rsplit("/", 1)[1]]
        self.publish(
            name,
            write,
            json.dumps(metadata | extra_metadata | {"extends": base_versions}),
        )
        return self.read(name)

    def write_layer(
        self,
        name: str,
        layer: DataFrame,
        srid: int | None = None,
        partition_by: Sequence[str] = (),
        cluster_key: str | None = None,
    ) -> DataFrame:
        """Overwrite a layer, recording ``srid`` in a column. Raises ValueError if the layer has a different known SRID.

        ``srid`` defaults to the layer's SRID, falling back to WGS84. With a ``cluster_key``, rows are spatially
        clustered so that bounding-box queries can skip data using Parquet's statistics on ``bbox``. The key spreads
        rows at the same position across multiple files.
        """
        require_same_srid(get_srid(layer), srid)
        srid = srid or get_srid(layer) or WGS84_SRID
        layer = with_srid(layer, srid).drop("srid").selectExpr("*", f"{srid} AS srid")
        layer = _cluster_spatially(layer, srid, partition_by, cluster_key)
        return self.write(name, layer, partition_by, cluster_key=cluster_key)

    def merge(
        self, name: str, df: DataFrame, updates_df: DataFrame, key: str
    ) -> DataFrame:
        """Apply ``updates_df``, which must have one row per key, to the table's current rows ``df`` and store them.

        Columns added by earlier jobs are preserved, and merging the same updates is idempotent.
        """
        if self.location(name):
            existing_df = self.read(name)
            extra_columns = map(identifier, columns_except(existing_df, *df.columns))
            df = lookup(df, existing_df, {key: key}, *extra_columns)
        assignments = {column: column for column in columns_except(updates_df, key)}
        return self.write(name, update_from(df, updates_df, {key: key}, assignments))

    def _versions(self, name: str) -> list[int]:
        return [
            int(match[1])
            for match in map(_VERSION.fullmatch, self.children(name))
            if match
        ]


def _cluster_spatially(
    layer: DataFrame,
    srid: int | None,
    partition_by: Sequence[str],
    cluster_key: str | None,
) -> DataFrame:
    if not cluster_key:
        return layer
    half_width = (
        WORLD_HALF_WIDTH_DEGREES if srid == WGS84_SRID else WORLD_HALF_WIDTH_METRES
    )
    sort_columns = [*partition_by, "_curve", cluster_key]
    z_order_df = layer.selectExpr("*", f"{z_order('bbox', half_width)} AS _curve")
    return (
        z_order_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("_curve")
    )
