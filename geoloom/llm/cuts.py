"""Remove duplicate spans from text, extending each span as far as it matches the retained copy word for word.

Overlapping spans are merged into one span with two boundaries, stored in ``edges``. A boundary has an offset ``at``
and an outward direction ``step`` (-1 or 1). Only the hashes of a few context words outside each boundary are
shuffled from the retained copy to its duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, posexplode

from geoloom.llm.rows import IDENTITY_COLUMNS, TEXT, join_on_identity, select_identity
from geoloom.llm.words import Words, letters, split_words
from geoloom.llm.workers import iter_text_chunks, lists, map_batches, make_struct_array
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, join_groups
from geoloom.session import materialize, drop_materialized

_KEPT_BOUNDARY_COLUMNS = ["keep_id", "keep_hash", "keep_at", "step"]


def remove_duplicate_spans(
    docs: DataFrame, duplicates: DataFrame, margin: int
) -> DataFrame:
    """Remove spans from ``text``, extending each by up to ``margin`` words per side, and list them in ``removed``.

    ``duplicates`` has the ``IDENTITY_COLUMNS``, ``start`` and ``end`` of word-aligned spans, plus the same fields for
    the retained copy as ``keep_id``, ``keep_hash``, ``keep_start`` and ``keep_end``.
    """

    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, boundaries in batches:
            yield from (
                _expand_and_remove_spans(
                    chunk, boundaries.slice(offset, len(chunk)), margin
                )
                for offset, chunk in iter_text_chunks(texts)
            )

    remove_spans_udf = arrow_udf(
        remove_spans, "struct<text: string, spans: array<struct<start: int, end: int>>>"
    )
    joined = join_on_identity(
        docs,
        _boundaries_with_kept_context(docs, duplicates, margin).withColumnRenamed(
            "edges", "removed"
        ),
    )
    deduplicated = joined.withColumn(
        "removed", remove_spans_udf(expr(TEXT), expr("coalesce(removed, array())"))
    )
    return deduplicated.withColumns(
        {"text": col("removed.text"), "removed": col("removed.spans")}
    )


def _boundaries_with_kept_context(
    docs: DataFrame, duplicates: DataFrame, margin: int
) -> DataFrame:
    """Collect each document's sorted boundaries as ``edges``, with the retained copy's context hashes in ``beyond``."""
    boundaries = materialize(_span_boundaries(duplicates))
    retained = boundaries.selectExpr(
        "keep_id AS doc_id", "keep_hash AS text_hash", "keep_at AS at", "step"
    )
    lookups = materialize(
        aggregate(
            retained.distinct(),
            IDENTITY_COLUMNS,
            "collect_list(struct(at, step)) AS edges",
        )
    )
    source_docs = join_groups(
        select_identity(docs, f"{TEXT} AS text"), lookups, IDENTITY_COLUMNS
    )
    schema = f"keep_id {dict(lookups.dtypes)['doc_id']}, keep_hash bigint, keep_at int, step int, beyond array<bigint>"
    contexts = materialize(
        map_batches(
            source_docs, partial(_read_boundary_context, margin=margin), schema
        ).distinct()
    )
    agg_expr = "sort_array(collect_list(struct(at, step, beyond))) AS edges"
    doc_boundaries = materialize(
        aggregate(
            join_back(boundaries, contexts, _KEPT_BOUNDARY_COLUMNS, "inner"),
            IDENTITY_COLUMNS,
            agg_expr,
        )
    )
    drop_materialized(boundaries, lookups, contexts)
    return doc_boundaries


def _span_boundaries(duplicates: DataFrame) -> DataFrame:
    """Return each boundary's ``IDENTITY_COLUMNS``, ``at`` and ``step``, and its location in the retained copy."""
    agg_expr = "sort_array(collect_set(struct(start, end, keep_id, keep_hash, keep_start, keep_end))) AS spans"
    spans = aggregate(duplicates, IDENTITY_COLUMNS, agg_expr)
    outermost_udf = arrow_udf(_outermost_spans, spans.schema["spans"].dataType)
    return spans.select(
        *IDENTITY_COLUMNS, posexplode(outermost_udf("spans")).alias("number", "span")
    ).selectExpr(
        *IDENTITY_COLUMNS,
        "IF(number % 2 = 0, span.start, span.end) AS at",
        "IF(number % 2 = 0, -1, 1) AS step",
        "span.keep_id",
        "span.keep_hash",
        "IF(number % 2 = 0, span.keep_start, span.keep_end) AS keep_at",
    )


def _outermost_spans(spans: pa.Array) -> pa.Array:
    """For each sorted span list, return the opening and closing span of every overlapping run, interleaved."""
    flat = spans.flatten()
    doc_indices = _parent_indices(spans)
    runs = _find_overlap_runs(
        doc_indices, flat.field("start").to_numpy(), flat.field("end").to_numpy()
    )
    span_indices = np.stack(runs, axis=1).ravel()
    return lists(doc_indices[span_indices], len(spans), flat.take(span_indices))


def _find_overlap_runs(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the spans that start first and end last in each overlapping run within a document."""
    order = np.lexsort((starts, doc_indices))
    starts, ends = (
        offsets[order] + (doc_indices[order] << 32) for offsets in (starts, ends)
    )
    max_ends = np.maximum.accumulate(ends)
    is_run_start = starts > np.append(-1, max_ends[:-1])
    return (
        order[is_run_start],
        order[np.searchsorted(max_ends, max_ends[np.roll(is_run_start, -1)])],
    )


def _read_boundary_context(
    batch: pa.RecordBatch, margin: int
) -> Iterator[pa.RecordBatch]:
    for offset, texts in iter_text_chunks(batch["text"]):
        boundaries = batch["edges"].slice(offset, len(texts))
        flat = boundaries.flatten()
        row_indices = offset + _parent_indices(boundaries)
        _, hashes = _boundary_context(split_words(texts, letters()), boundaries, margin)
        yield pa.record_batch(
            {
                "keep_id": batch["doc_id"].take(row_indices),
                "keep_hash": batch["text_hash"].take(row_indices),
                "keep_at": flat.field("at"),
                "step": flat.field("step"),
                "beyond": lists(
                    np.repeat(np.arange(len(flat)), margin),
                    len(flat),
                    pa.array(hashes.ravel()),
                ),
            }
        )


def _boundary_context(
    words: Words, boundaries: pa.ListArray, margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the word just inside each boundary and the hashes of the ``margin`` words outside it.

    Positions past either end of the text are padded with zeros.
    """
    flat = boundaries.flatten()
    doc_indices = _parent_indices(boundaries)
    steps = flat.field("step").to_numpy()
    inner = np.searchsorted(
        words.starts, words.text_starts[doc_indices] + flat.field("at").to_numpy()
    ) - (steps > 0)
    outer = inner[:, None] + steps[:, None] * np.arange(1, margin + 1)
    in_bounds = (words.bounds[doc_indices, None] <= outer) & (
        outer < words.bounds[doc_indices + 1, None]
    )
    return inner, words.hashes.view(np.int64).take(outer, mode="clip") * in_bounds


def _expand_and_remove_spans(
    texts: list[str], boundaries: pa.ListArray, margin: int
) -> pa.StructArray:
    flat = boundaries.flatten()
    counts = boundaries.value_lengths().to_pylist()
    words = split_words(
        [text if count else "" for text, count in zip(texts, counts)], letters()
    )
    inner, hashes = _boundary_context(words, boundaries, margin)
    matches = (
        hashes == flat.field("beyond").flatten().to_numpy().reshape(hashes.shape)
    ) & (hashes != 0)
    expanded = inner + flat.field("step").to_numpy() * np.logical_and.accumulate(
        matches, axis=1
    ).sum(axis=1)

    doc_indices, (starts, ends) = _parent_indices(boundaries)[::2], words.span(
        expanded[::2], expanded[1::2] + 1
    )
    first_indices, last_indices = _find_overlap_runs(doc_indices, starts, ends)
    merged = make_struct_array(
        start=starts[first_indices].astype(np.int32),
        end=ends[last_indices].astype(np.int32),
    )
    spans = lists(doc_indices[first_indices], len(texts), merged)
    return make_struct_array(
        text=pa.array(list(map(_remove_spans, texts, spans.to_pylist())), pa.string()),
        spans=spans,
    )


def _remove_spans(text: str, spans: list[dict]) -> str:
    offsets = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        len(text),
    ]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _parent_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())
