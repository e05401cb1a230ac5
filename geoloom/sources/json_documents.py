"""Load directories of JSON files into tables of parsed documents and profile their structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.geometry import register
from geoloom.functions.sql import evaluate_once
from geoloom.operators.tables import aggregate, union_all
from geoloom.session import run_concurrently, materialize, drop_materialized
from geoloom.sources.files import Files
from geoloom.sources.store import Store
from geoloom.sources.text import decode

# Spark's size limit for a single variant value.
MAX_DOCUMENT_BYTES = 128 * 2**20


def read_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its ``file_name``, ``size``, and either a variant ``document`` or a ``problem``.

    Files may have any name but must contain exactly one UTF-8 JSON value, nested at most 1,000 levels deep. Duplicate
    keys keep the last value. Each file is parsed by the task that reads it, so contents are never shuffled.
    """
    listing = Files.below(register(spark), folder).listing
    contents_df = Files(listing.filter(f"size <= {MAX_DOCUMENT_BYTES}")).contents()
    decoded_df = contents_df.selectExpr("*", evaluate_once(decode("content"), "text"))
    parsed_df = decoded_df.selectExpr(
        "*", evaluate_once("geo_json_value(text)", "document")
    )
    problem_expr = "CASE WHEN text IS NULL THEN 'encoding' WHEN document IS NULL THEN 'not one JSON value' END AS problem"
    oversized_df = listing.filter(f"size > {MAX_DOCUMENT_BYTES}").selectExpr(
        "file_name", "size", "'too large' AS problem"
    )
    return parsed_df.selectExpr(
        "file_name", "size", "document", problem_expr
    ).unionByName(oversized_df, allowMissingColumns=True)


def load_json_folder(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load valid files into ``json_documents``, record rejected files in ``json_rejects``, and profile both.

    Returns :func:`profile_paths` of the stored documents, with each rejected file as a value of type 'broken' at '$'.
    """
    store = Store(spark, output)
    files = materialize(read_json_documents(spark, folder))
    documents, rejects = run_concurrently(
        spark,
        lambda: store.write(
            "json_documents", files.filter("problem IS NULL").drop("problem")
        ),
        lambda: store.write(
            "json_rejects", files.filter("problem IS NOT NULL").drop("document")
        ),
    )
    drop_materialized(files)
    reject_counts = rejects.selectExpr(
        "file_name", "'$' AS path", "'broken' AS json_type", "1L AS n_values"
    )
    return union_all(profile_paths(documents), _aggregate_across_files(reject_counts))


def profile_paths(documents: DataFrame) -> DataFrame:
    """Compute ``n_values``, ``n_files`` and ``first_file`` for each ``path`` and ``json_type`` at any depth.

    Paths start with '$' for the root, followed by '.<key>' for an object member or '[]' for an array element.
    """
    return _aggregate_across_files(
        documents.selectExpr("file_name", "inline(geo_json_paths(document))")
    )


def _aggregate_across_files(counts: DataFrame) -> DataFrame:
    agg_exprs = (
        "sum(n_values) AS n_values",
        "count(*) AS n_files",
        "min(file_name) AS first_file",
    )
    return aggregate(counts, ["path", "json_type"], *agg_exprs)
