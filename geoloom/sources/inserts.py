"""Idempotent inserts of keyed batches into a stored layer.

A batch's idempotency key and checksum are recorded in the same file that commits its rows. The insert is therefore
atomic even if the job is interrupted, and later sessions can distinguish a retry from a different batch reusing a key.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from geoloom.functions.sql import identifier
from geoloom.operators.layers import require_same_srid, get_srid
from geoloom.operators.ranking import add_row_number
from geoloom.operators.tables import assign
from geoloom.sources.store import Store

_LOG = logging.getLogger(__name__)


class InsertResult(NamedTuple):
    """The status of a batch insert ('appended', 'repeated' or 'conflict') and the serial IDs assigned to its rows."""

    key: str
    status: str
    serials: range = range(0)


def insert_idempotent(
    store: Store,
    name: str,
    batch_df: DataFrame,
    batch_key: str,
    order: str,
    id_column: str = "fid",
) -> InsertResult:
    """Append a batch to a stored layer unless its key is already committed, assigning ``id_column`` by ``order``.

    Serial IDs continue without gaps. For a committed key, the same rows in any order return 'repeated' and different
    rows log and return a 'conflict'; neither modifies the layer. An empty batch also consumes its key. Rows are
    partitioned and clustered like the layer, whose existing files are neither modified nor read. Raises ValueError if
    the columns or the coordinate system do not match the layer's.
    """
    layer = store.read(name)
    metadata = store.note(store.location(name))
    require_same_srid(get_srid(batch_df), get_srid(layer))
    batch_df = batch_df.drop("srid")
    committed_checksums = metadata.get("deliveries", {})
    if batch_key in committed_checksums:
        if committed_checksums[batch_key] == _compute_checksum(batch_df):
            return InsertResult(batch_key, "repeated")
        _LOG.warning(
            "Delivery %r is refused: %s already holds other rows under that key",
            batch_key,
            name,
        )
        return InsertResult(batch_key, "conflict")

    append_count = len(metadata.get("extends", ()))
    recorded_append_count, last_id = metadata.get("last_serials", {}).get(
        id_column, (None, None)
    )
    if recorded_append_count != append_count:
        last_id = layer.selectExpr(f"coalesce(max({id_column}), 0)").first()[0]
    numbered_df = add_row_number(batch_df, id_column, [order])
    checksum = _compute_checksum(numbered_df.drop(id_column))
    serials = range(last_id + 1, last_id + 1 + checksum[0])
    insert_df = assign(
        numbered_df,
        **{id_column: f"{id_column} + {last_id}", "srid": str(get_srid(layer))},
    )
    last_serials = {id_column: (append_count + 1, serials.stop - 1)}
    store.append(
        name,
        insert_df,
        deliveries=committed_checksums | {batch_key: checksum},
        last_serials=last_serials,
    )
    return InsertResult(batch_key, "appended", serials)


def _compute_checksum(df: DataFrame) -> list[int]:
    """Return the row count and two exact sums of row hashes, independent of row and column order."""
    hash_inputs = []
    for name, dtype in sorted(df.dtypes):
        column = identifier(name)
        # Spark's hash functions skip nulls and do not support maps.
        hash_inputs += [
            f"{column} IS NULL",
            f"to_json({column}, map('timeZone', 'UTC'))" if "<" in dtype else column,
        ]
    sum_exprs = (
        f"sum(CAST(xxhash64({seed}, {', '.join(hash_inputs)}) AS decimal(28)))"
        for seed in range(2)
    )
    return [int(total or 0) for total in df.selectExpr("count(*)", *sum_exprs).first()]
