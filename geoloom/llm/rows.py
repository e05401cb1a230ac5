"""Join per-document results back to the source documents.

The join key is the document id plus a hash of its text, so null and duplicate ids do not cause mismatches. During
the join, all document columns are nested in a single struct to avoid column name collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoloom.functions.sql import identifier
from geoloom.operators.tables import (
    aggregate,
    first_per_key,
    join_groups,
    columns_except,
    union_all,
)
from geoloom.session import materialize_and_count

TEXT = "coalesce(string(text), '')"
IDENTITY_COLUMNS = ["doc_id", "text_hash"]


def select_identity(docs: DataFrame, *columns: str) -> DataFrame:
    """Select each document's IDENTITY_COLUMNS and any additional column expressions."""
    return docs.selectExpr("doc_id", f"xxhash64({TEXT}) AS text_hash", *columns)


def join_on_identity(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``results`` onto ``docs``. ``results`` must be unique on IDENTITY_COLUMNS."""
    result_columns = columns_except(results, *IDENTITY_COLUMNS)
    joined = join_groups(
        select_identity(docs, "struct(*) AS _document"),
        results,
        IDENTITY_COLUMNS,
        "left",
    )
    return joined.selectExpr(
        unpack_struct("_document", docs, *result_columns), *result_columns
    )


def deduplicate_by_identity(
    docs: DataFrame, decisions: DataFrame, keep_condition: str
) -> DataFrame:
    """Return one row of ``docs`` for each IDENTITY_COLUMNS key that satisfies ``keep_condition`` in ``decisions``.

    ``decisions`` must have one row per row of ``docs``. Rejected keys are removed with an anti join, so no text is
    shuffled if they are few enough for Spark to broadcast. Only rows with duplicate keys are sorted, using a hash of
    the whole row as the tiebreaker.
    """
    key_stats = aggregate(
        decisions,
        IDENTITY_COLUMNS,
        f"any({keep_condition}) AS stays",
        "count(*) AS copies",
    )
    flagged_keys, num_duplicate_keys = materialize_and_count(
        key_stats.filter("NOT stays OR copies > 1").drop("copies"), "stays"
    )
    keyed_docs = select_identity(docs, "struct(*) AS document")
    deduplicated = join_groups(keyed_docs, flagged_keys, IDENTITY_COLUMNS, "left_anti")
    if num_duplicate_keys:
        duplicates = join_groups(
            keyed_docs, flagged_keys.filter("stays"), IDENTITY_COLUMNS, "left_semi"
        )
        deduplicated = union_all(
            deduplicated,
            first_per_key(duplicates, IDENTITY_COLUMNS, "xxhash64(string(document))"),
        )
    return deduplicated.select("document.*")


def unpack_struct(struct_name: str, source_df: DataFrame, *excluded: str) -> str:
    """Return a select expression that expands a struct of ``source_df``'s columns, omitting the ``excluded`` ones."""
    conflicts = [
        identifier(name) for name in source_df.columns if name.lower() in excluded
    ]
    return (
        f"{struct_name}.* EXCEPT ({', '.join(conflicts)})"
        if conflicts
        else f"{struct_name}.*"
    )
