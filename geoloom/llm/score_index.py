"""Exact top-k inner product search within score ranges, backed by a distributed GNAT index.

The top-level *routing tree* takes its split points from a bounded sample, and its distance ranges from all rows. Each
leaf maps to *shards* of bounded size, each a subtree serialized as one row; heavily duplicated vectors are spread
across many shards. Queries are routed, in batches of bounded size, to the shards that the routing tree cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoloom.llm.gnat import FAN_OUT, Gnat
from geoloom.llm.score_search import RangeQueries, TopK, BoundingSphere, Subtree
from geoloom.llm.words import mix64
from geoloom.llm.workers import lists, map_batches, make_struct_array
from geoloom.operators.tables import aggregate
from geoloom.session import (
    materialize,
    materialize_and_count,
    get_parallelism,
    drop_materialized,
    get_shuffle_partitions,
)

COMPONENTS_PER_SHARD = 4_000_000
COMPONENTS_PER_BATCH = 4_000_000
MAX_SAMPLE_COMPONENTS = 8_000_000
MIN_ROWS_PER_SHARD = 2_000
SAMPLES_PER_SHARD = 64

_ROW_SCHEMA = "id bigint, label bigint, vector binary"
_QUERY_SCHEMA = (
    f"query bigint, {_ROW_SCHEMA}, floors array<bigint>, ceilings array<bigint>"
)
_MATCH_SCHEMA = "query bigint, window bigint, id bigint, score bigint"
_SHARD_SCHEMA = "shard bigint, subtree binary, crown_ranges array<struct<place: bigint, least: double, greatest: double>>"


class ScoreIndex:
    """Vector index over rows of non-null bigint ``id``, ``label`` and ``vector`` values. Duplicate rows count once.

    Shorter vectors are zero-padded. The sample is capped by MAX_SAMPLE_COMPONENTS and does not affect results. Raises
    ValueError if a score could overflow a bigint. ``rows`` holds the rows in the packed format required for queries.
    """

    def __init__(self, rows: DataFrame):
        squared_norm = "aggregate(vector, 0D, (total, component) -> total + double(component) * component)"
        count, dimensions, max_squared_norm = rows.selectExpr(
            "count(*)", "max(size(vector))", f"max({squared_norm})"
        ).first()
        if (max_squared_norm or 0) >= 2**62:
            raise ValueError(
                "The vectors are too long for exact scores; use a smaller scale"
            )
        self._sphere = sphere = BoundingSphere(
            dimensions or 1, math.ceil((max_squared_norm or 1) * (1 + 1e-12))
        )
        rows_per_core = max(
            MIN_ROWS_PER_SHARD, math.ceil(count / get_parallelism(rows))
        )
        rows_per_shard = min(
            rows_per_core, math.ceil(COMPONENTS_PER_SHARD / sphere.dimensions)
        )

        def pack_vectors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield batch.select(["id", "label"]).append_column(
                "vector", sphere.pack(batch["vector"])
            )

        self.rows = materialize(map_batches(rows, pack_vectors, _ROW_SCHEMA))
        self._crown = self._fit_crown(count, rows_per_shard)
        self._shards = self._grow_shards()

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each score window of each query.

        With ``same_label``, matches have the query's label but a different id; otherwise they have a different label.
        ``queries`` is a subset of ``rows``, with a unique bigint ``query`` and inclusive window bounds in the arrays
        ``floors`` and ``ceilings``. Returns ``query``, 0-based ``window``, ``id``, ``score`` and 1-based ``rank``, by
        descending score and then by id. Each query first searches its own shard to tighten its lower bounds before it
        is routed to other shards.
        """
        queries, count = materialize_and_count(
            queries.select(*StructType.fromDDL(_QUERY_SCHEMA).names)
        )
        num_batches = max(
            1, math.ceil(count * self._sphere.dimensions / COMPONENTS_PER_BATCH)
        )
        sphere = self._sphere

        def tighten_bounds(subtree: Subtree, shard_queries: pa.Table) -> pa.Table:
            return TopK(sphere, subtree, shard_queries, k, same_label).narrowed()

        def find_matches(subtree: Subtree, shard_queries: pa.Table) -> pa.Table:
            return TopK(sphere, subtree, shard_queries, k, same_label).matches()

        narrowed = self._in_shards(
            queries, num_batches, self._crown.home, tighten_bounds, _QUERY_SCHEMA
        )
        matches = self._in_shards(
            narrowed, num_batches, self._crown.within_reach, find_matches, _MATCH_SCHEMA
        )
        rank_expr = "row_number() OVER (PARTITION BY query, window ORDER BY score DESC, id) AS rank"
        top_k = materialize(matches.selectExpr("*", rank_expr).where(f"rank <= {k}"))
        drop_materialized(queries)
        return top_k

    def _fit_crown(self, count: int, rows_per_shard: int) -> _RoutingTree:
        """Fit a routing tree with a few shards per leaf, or more once the sample size limit is reached."""
        sphere = self._sphere
        sample_size = min(
            SAMPLES_PER_SHARD * (count // rows_per_shard + 1),
            MAX_SAMPLE_COMPONENTS // sphere.dimensions,
        )
        sample = (
            self.rows.select("vector")
            .sample(min(1.0, sample_size / max(count, 1)), seed=0)
            .toArrow()
        )
        vectors = (
            sphere.unpack(sample["vector"])
            if len(sample)
            else np.zeros((1, sphere.dimensions))
        )
        tree = Gnat.fit(sphere.lifted(vectors), SAMPLES_PER_SHARD * FAN_OUT / 2)

        def assign_leaves(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"leaf": tree.insert(sphere.lifted(sphere.unpack(batch["vector"])))[1]}
            )

        shard_counts = np.zeros(tree.children.size, np.int64)
        leaves = map_batches(self.rows.select("vector"), assign_leaves, "leaf bigint")
        for leaf, size in leaves.groupBy("leaf").count().collect():
            shard_counts[leaf] = math.ceil(size / rows_per_shard)
        return _RoutingTree(
            sphere, tree, np.cumulative_sum(shard_counts, include_initial=True)
        )

    def _grow_shards(self) -> DataFrame:
        """Build and materialize the shard subtrees, and update the routing tree's distance ranges from all rows."""
        sharded = map_batches(
            self.rows, self._crown.home, f"{_ROW_SCHEMA}, shard bigint"
        ).repartition(self._tasks(1), "shard")
        build_shard = self._crown.grow
        shards = materialize(
            sharded.distinct()
            .groupBy("shard")
            .applyInArrow(lambda rows: build_shard(rows), _SHARD_SCHEMA)
        )
        ranges = aggregate(
            shards.selectExpr("inline(crown_ranges)"),
            ["place"],
            "min(least)",
            "max(greatest)",
        )
        indices, min_distances, max_distances = (
            column.to_numpy() for column in ranges.toArrow().columns
        )
        (
            self._crown.tree.least.flat[indices],
            self._crown.tree.greatest.flat[indices],
        ) = (min_distances, max_distances)
        return shards.drop("crown_ranges")

    def _in_shards(
        self,
        queries: DataFrame,
        num_batches: int,
        route_fn: Callable,
        search_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Route queries to shards with ``route_fn``, then apply ``search_fn`` to each subtree and query batch."""
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def search_shard(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(shard_queries) or not len(shard):
                return empty_result
            return search_fn(
                Subtree.from_bytes(shard["subtree"][0].as_py()),
                shard_queries.drop_columns(["shard", "batch"]),
            )

        routed = map_batches(queries, route_fn, f"{_QUERY_SCHEMA}, shard bigint")
        routed, shards = (
            df.selectExpr("*", f"{batch_expr} AS batch").repartition(
                self._tasks(num_batches), "shard", "batch"
            )
            for df, batch_expr in (
                (routed, f"pmod(xxhash64(query), {num_batches})"),
                (self._shards, f"explode(sequence(0L, {num_batches - 1}L))"),
            )
        )
        return (
            routed.groupBy("shard", "batch")
            .cogroup(shards.groupBy("shard", "batch"))
            .applyInArrow(search_shard, schema)
        )

    def _tasks(self, num_batches: int) -> int:
        return max(
            get_shuffle_partitions(self.rows),
            int(self._crown.first_shards[-1]) * num_batches // 4,
        )


@dataclass(frozen=True)
class _RoutingTree:
    """Top-level tree that routes rows to shards. Leaf n owns the shards ``first_shards[n]:first_shards[n + 1]``."""

    sphere: BoundingSphere
    tree: Gnat
    first_shards: np.ndarray

    def home(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Append the ``shard`` that each indexed row is assigned to."""
        _, leaves = self.tree.insert(
            self.sphere.lifted(self.sphere.unpack(rows["vector"]))
        )
        shard_offsets = (
            mix64(rows["id"].to_numpy().view(np.uint64)).view(np.int64)
            % np.diff(self.first_shards)[leaves]
        )
        yield rows.append_column(
            "shard", pa.array(self.first_shards[leaves] + shard_offsets)
        )

    def within_reach(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Replicate each query for every ``shard`` that may overlap its score windows."""
        range_queries = RangeQueries(self.sphere, queries)
        for leaf, query_indices in self.tree.visit(
            range_queries.centres, range_queries.meet
        ):
            leaf_queries = queries.take(query_indices)
            for shard in range(*self.first_shards[leaf : leaf + 2]):
                yield leaf_queries.append_column(
                    "shard", pa.array(np.full(len(query_indices), shard))
                )

    def grow(self, rows: pa.Table) -> pa.Table:
        """Build and serialize one shard, along with the routing tree distance ranges that cover its rows."""
        subtree = Subtree.grow(self.sphere, rows)
        updated_tree, _ = self.tree.insert(self.sphere.lifted(subtree.vectors))
        indices = np.flatnonzero(np.isfinite(updated_tree.least))
        ranges = make_struct_array(
            place=indices,
            least=updated_tree.least.flat[indices],
            greatest=updated_tree.greatest.flat[indices],
        )
        routing_ranges = lists(np.zeros(len(indices)), 1, ranges)
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "subtree": [subtree.to_bytes()],
                "crown_ranges": routing_ranges,
            }
        )
