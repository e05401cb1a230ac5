"""Pretraining data pipeline: toxicity filtering, exact and near deduplication, decontamination and sequence packing.

Each stage takes the session, the previous stage's output, and ``sf_dir``, the directory of the input tables. All
stages except the last only filter rows and preserve any extra columns. Null text is treated as empty, long text is
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.llm.decontamination import drop_leaks
from geoloom.llm.digest_index import DigestIndex
from geoloom.llm.jobs import (
    INCREMENTAL_BATCHES,
    fit_toxicity,
    pack_for_training,
    read_table,
)
from geoloom.llm.simhash import drop_near_duplicates
from geoloom.session import materialize, drop_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Empty texts and non-toxic duplicates are kept."""
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including empty text, keeping exactly one row with the largest id per text."""
    return DigestIndex(spark).deduplicate(docs, str(sf_dir), INCREMENTAL_BATCHES)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near duplicates (SimHash distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited benchmark item. Each row is checked independently."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into 4096-token sequences, keeping similar documents adjacent."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
