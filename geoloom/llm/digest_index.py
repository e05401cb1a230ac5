"""Incremental exact deduplication against a persistent index of SHA-256 digests."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from geoloom.filesystem import FileSystem
from geoloom.functions.sql import quote
from geoloom.llm.rows import (
    IDENTITY_COLUMNS,
    TEXT,
    select_identity,
    deduplicate_by_identity,
)
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, union_all
from geoloom.session import (
    materialize,
    drop_materialized,
    get_shuffle_partitions,
    new_temp_path,
)
from geoloom.sources.buckets import BucketSpec

_ENTRY_FIELDS = [("digest", "binary"), ("keep_id", "bigint"), ("attempt", "string")]
_CHECKSUM = (
    "concat_ws(':', count(*), sum(CAST(xxhash64(doc_id, digest) AS decimal(28))))"
)
_GROUP_AGGREGATES = ("max(struct(doc_id, serial)) AS last", "count(*) AS group_size")


class DigestIndex:
    """Index with one entry per distinct text, stored as Parquet files bucketed and sorted by digest.

    Only the incoming batch is shuffled, to match the index's buckets; the index is never shuffled or rewritten. Entries
    become visible once their batch's commit file exists, so an interrupted batch is safe to retry. Concurrent writers
    are not supported. ``buckets`` is fixed by the first batch. Without a ``folder``, the index is temporary and lasts
    for the lifetime of the application.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        folder = str(folder or new_temp_path(spark))
        self._spark = spark
        self._storage = FileSystem(spark, folder)
        self.folder = self._storage.qualified(folder)
        commits = self._commits()
        num_buckets = (
            commits[0]["buckets"]
            if commits
            else buckets or get_shuffle_partitions(spark.range(0))
        )
        self.buckets = BucketSpec(["digest"], num_buckets)

    def entries(self) -> DataFrame:
        """Return each committed ``digest``, the ``keep_id`` of its retained row and the ``attempt`` that wrote it."""
        return self._entries([commit["attempt"] for commit in self._current().values()])

    def add(self, docs: DataFrame, batch_id: str, instalments: int = 1) -> DataFrame:
        """Append new digests to the index and return the deduplication result for every row.

        Returns the IDENTITY_COLUMNS, ``digest``, ``keep_id``, ``kept`` and ``group_size`` (the number of rows in this
        batch with the same text). If another batch already indexed a text, that batch's row is retained. Otherwise
        exactly one row is kept: the one with the largest bigint ``doc_id``, even if that row is duplicated. Null ids
        sort lowest, and null and empty texts are equal. Adding the same rows under the same ``batch_id`` is idempotent.
        Adding different rows under an existing ``batch_id`` replaces that batch and invalidates its old entries.

        To limit shuffle size, ``instalments`` splits the batch into that many chunks by descending id range. Each chunk
        is anti-joined with the index and the earlier chunks. This does not affect the result.
        """
        hashed_docs = materialize(
            select_identity(
                docs,
                f"unhex(sha2({TEXT}, 256)) AS digest",
                "monotonically_increasing_id() AS serial",
            )
        )
        quantiles = ", ".join(
            f"{i}D / {instalments}" for i in range(instalments, 0, -1)
        )
        checksum, upper_bounds = hashed_docs.selectExpr(
            _CHECKSUM, f"percentile_approx(doc_id, array({quantiles}))"
        ).first()
        other_commits = self._current()
        commit = other_commits.pop(batch_id, {})
        is_new = commit.get("checksum") != checksum
        if is_new:
            commit = {
                "batch": batch_id,
                "attempt": uuid.uuid4().hex,
                "checksum": checksum,
                "buckets": self.buckets.count,
            }
        attempts = [entry["attempt"] for entry in (*other_commits.values(), commit)]
        chunks = []
        chunk_expr = " + ".join(
            [
                "0",
                *(
                    f"int(coalesce(doc_id <= {bound}, true))"
                    for bound in (upper_bounds or [])[1:]
                ),
            ]
        )
        for i in range(instalments):
            chunks.append(
                materialize(
                    aggregate(
                        hashed_docs.filter(f"{chunk_expr} = {i}"),
                        ["digest"],
                        *_GROUP_AGGREGATES,
                    )
                )
            )
            if is_new:
                self._append(chunks[-1], attempts)
        if is_new:
            self._storage.publish(
                f"{self.folder}/commits/{len(self._commits()):08}",
                json.dumps(commit).encode(),
            )

        merge_exprs = ("max(last) AS last", "sum(group_size) AS group_size")
        groups = aggregate(
            self.buckets.deal(union_all(*chunks)), ["digest"], *merge_exprs
        )
        resolved_groups = materialize(
            groups.join(self._entries(attempts).hint("merge"), "digest", "left")
        )
        drop_materialized(*chunks)
        kept_expr = (
            f"attempt <=> {quote(commit['attempt'])} AND serial = last.serial AS kept"
        )
        return join_back(hashed_docs, resolved_groups, ["digest"]).selectExpr(
            *IDENTITY_COLUMNS, "digest", "keep_id", "group_size", kept_expr
        )

    def deduplicate(
        self, docs: DataFrame, batch_id: str, instalments: int = 1
    ) -> DataFrame:
        """Index a batch with :meth:`add` and return its deduplicated rows."""
        return deduplicate_by_identity(
            docs, self.add(docs, batch_id, instalments), "kept"
        )

    def _append(self, groups: DataFrame, attempts: list[str]) -> None:
        """Append the digests not yet written by any of ``attempts``, tagged with the last attempt."""
        new_groups = self._unknown(groups, attempts)
        entries = new_groups.selectExpr(
            "digest",
            "bigint(last.doc_id) AS keep_id",
            f"{quote(attempts[-1])} AS attempt",
        )
        self.buckets.append(entries, f"{self.folder}/entries")

    def _unknown(self, groups: DataFrame, attempts: list[str]) -> DataFrame:
        return self.buckets.deal(groups).join(
            self._entries(attempts).hint("merge"), "digest", "left_anti"
        )

    def _entries(self, attempts: list[str]) -> DataFrame:
        self._storage.make_folder(f"{self.folder}/entries")
        return self.buckets.read(
            self._spark, f"{self.folder}/entries", _ENTRY_FIELDS
        ).filter(col("attempt").isin(attempts))

    def _current(self) -> dict[str, dict]:
        """Return the latest commit for each batch."""
        return {commit["batch"]: commit for commit in self._commits()}

    def _commits(self) -> list[dict]:
        names = filter(str.isdigit, self._storage.names(f"{self.folder}/commits"))
        return [
            json.loads(self._storage.read(f"{self.folder}/commits/{name}"))
            for name in names
        ]
