"""A stored table with exactly-once upserts from streaming micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from geoloom.session import get_shuffle_partitions
from geoloom.sources.buckets import BucketSpec
from geoloom.sources.store import Store

FILES_PER_BATCH = 1000
MAX_PARTS = 16


class UpsertTable:
    """A merge-on-read table of parts identically bucketed by ``keys``, each holding the changes from a batch range.

    A batch shuffles and writes only its own rows. Parts are read and merged bucket by bucket, without a shuffle, and
    a large old part is compacted only once the newer ones have grown to half its size. ``combine`` reduces rows to
    one per key. It must give the same result however its input is split and recombined, which makes the table
    independent of micro-batch boundaries.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._store, self._folder = store, f"{name}/parts"
        self._keys, self._combine = keys, combine

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. An already committed batch that is replayed after a restart is skipped."""
        parts = self._parts()
        if parts and parts[-1].stop > batch_id:
            return
        buckets = self._buckets(parts) or BucketSpec(
            self._keys, get_shuffle_partitions(rows)
        )
        parts.append(range(batch_id, batch_id + 1))
        self._write(parts[-1], buckets.deal(self._combine(rows)), buckets)
        if len(parts) > MAX_PARTS:
            parts_to_compact = self._worth_merging(parts)
            self._write(
                range(parts_to_compact[0].start, batch_id + 1),
                self._merged(parts_to_compact),
                buckets,
            )

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key and return those not yet in the table. Keys must not be null."""
        deduplicated = rows.dropDuplicates(list(self._keys))
        parts = self._parts()
        if not parts:
            return deduplicated
        return (
            self._buckets(parts)
            .deal(deduplicated)
            .join(self._merged(parts).hint("merge"), list(self._keys), "left_anti")
        )

    def read(self, schema_template: Callable[[], DataFrame] | None = None) -> DataFrame:
        """Read the current table. Before the first batch it is empty, with the schema of ``schema_template()``."""
        parts = self._parts()
        return (
            self._merged(parts)
            if parts or not schema_template
            else self._combine(schema_template()).limit(0)
        )

    def _parts(self) -> list[range]:
        """Return the batch range of each committed part not superseded by compaction, oldest first."""
        batch_ranges = [
            range(*map(int, name.split("-")))
            for name in self._store.children(self._folder)
        ]
        parts = []
        for part in sorted(
            batch_ranges, key=lambda batch_range: (batch_range.start, -batch_range.stop)
        ):
            if (not parts or part.start >= parts[-1].stop) and self._store.location(
                self._name(part)
            ):
                parts.append(part)
        return parts

    def _worth_merging(self, parts: list[range]) -> list[range]:
        sizes = [self._store.size(self._name(part)) for part in parts]
        start_index = next(
            (i for i in range(len(parts)) if sizes[i] <= 2 * sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        return parts[start_index:]

    def _name(self, part: range) -> str:
        return f"{self._folder}/{part.start:012}-{part.stop:012}"

    def _buckets(self, parts: list[range]) -> BucketSpec | None:
        return (
            BucketSpec(self._keys, self._note(parts[0])["buckets"]) if parts else None
        )

    def _note(self, part: range) -> dict:
        return self._store.note(self._store.location(self._name(part)))

    def _write(self, part: range, rows: DataFrame, buckets: BucketSpec) -> None:
        metadata = json.dumps({"buckets": buckets.count, "columns": rows.dtypes})
        self._store.publish(
            self._name(part), lambda folder: buckets.append(rows, folder), metadata
        )

    def _merged(self, parts: list[range]) -> DataFrame:
        # Use a single scan: Spark 4.1 plans a union of bucketed scans as bucketed, but does not execute it that way.
        version_paths = (
            self._store.location(self._name(part)).removeprefix(
                f"{self._store.folder}/"
            )
            for part in parts
        )
        path_glob = f"{self._store.folder}/{{{','.join(version_paths)}}}"
        rows = self._buckets(parts).read(
            self._store.spark, path_glob, self._note(parts[0])["columns"]
        )
        return rows if len(parts) == 1 else self._combine(rows)


def process_available_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run ``process_batch`` on each available micro-batch, resuming from the checkpoint in the store."""
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.folder}/{name}/checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
