"""Helpers for running NumPy code on executors over text chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from geoloom.filesystem import FileSystem
from geoloom.session import new_temp_path

CHUNK_BYTES = 1_000_000


def iter_text_chunks(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(start row index, texts)`` chunks of about ``size`` bytes, without splitting any text.

    Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    encoded = texts.cast(pa.large_binary())
    lengths = pc.binary_length(encoded).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(lengths) // size, prepend=-1)
    ).tolist()
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield start, [
            (text or b"").decode(errors="replace")
            for text in encoded[start:stop].to_pylist()
        ]


def map_texts(
    text: Column | str,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF, returning one value per text."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(chunk) for _, chunk in iter_text_chunks(texts, size))

    ship_package(SparkContext.getOrCreate())
    return arrow_udf(process_chunks, return_type)(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch of ``df`` and return the yielded rows as a DataFrame."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)

    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(process_batches, schema)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(parent_indices: np.ndarray, num_lists: int, values: pa.Array) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


@lru_cache(maxsize=1)
def ship_package(context: SparkContext) -> None:
    """Make this package importable on executors that do not have it installed."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_temp_path(spark)}.zip"
    fs = FileSystem(spark, path)
    fs.publish(path, buffer.getvalue())
    context.addPyFile(fs.qualified(path))
