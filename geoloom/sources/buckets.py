"""Parquet directories that are bucketed and sorted by key, so joins and merges on that key avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geoloom.filesystem import FileSystem
from geoloom.functions.sql import identifier, quote


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``keys`` into ``count`` buckets. Data must be read with the spec it was written with."""

    keys: Sequence[str]
    count: int

    def append(self, frame: DataFrame, path: str) -> None:
        """Append sorted files to a directory, one per bucket if the input is a bucketed scan or from :meth:`deal`."""
        FileSystem(frame.sparkSession, path).make_folder(path)
        with self._table(frame.sparkSession, path, frame.dtypes) as table_name:
            frame.write.insertInto(table_name)

    def deal(self, frame: DataFrame) -> DataFrame:
        """Repartition by the bucket keys into one partition per bucket."""
        return frame.repartition(self.count, *self.keys)

    def read(
        self, spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]
    ) -> DataFrame:
        """Read bucketed data from a directory or glob pattern. ``columns`` is the schema as (name, type) pairs."""
        with self._table(spark, path, columns) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _table(
        self, spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]
    ) -> Iterator[str]:
        """Temporarily register the files as an external table and yield its name.

        Spark reads bucketing metadata only from its catalog. Dropping the table leaves the files in place.
        """
        table_name = f"geoloom_{uuid.uuid4().hex}"
        keys_sql = ", ".join(map(identifier, self.keys))
        schema_ddl = ", ".join(
            f"{identifier(column)} {data_type}" for column, data_type in columns
        )
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet
            CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {self.count} BUCKETS LOCATION {quote(path)}"""
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
