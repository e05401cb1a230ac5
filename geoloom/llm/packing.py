"""Pack documents into training sequences, ordered along a Hilbert curve to keep similar documents together."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geoloom.llm.tokenizing import ID_TYPE, Vocabulary
from geoloom.llm.words import mix64
from geoloom.llm.workers import map_texts, make_struct_array
from geoloom.operators.ranking import add_exclusive_prefix_sum
from geoloom.operators.tables import aggregate
from geoloom.session import materialize

KEY_BITS = 63
MAX_DIMENSIONS = 8
CHUNK_BYTES = 6_000_000


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 4096,
    dimensions: int = 6,
) -> DataFrame:
    """Concatenate documents in ``curve_key`` order and split them into sequences of ``sequence_length`` tokens.

    Only the last sequence can be shorter. Returns a row per piece: ``doc_id``, ``doc_tokens``, the ``start`` in its
    document, its ``length``, ``sequence_id``, the ``offset`` in that sequence, ``curve_key``, and ``ids`` as
    little-endian uint32. Other input columns are dropped. Every row is packed, including duplicates and rows with a
    null id; a null or empty text encodes to just the end token. Ties are broken by ``doc_id``, so duplicate texts
    can spread across range partitions.
    """
    if sequence_length < 1 or not 2 <= dimensions <= MAX_DIMENSIONS:
        raise ValueError(
            f"sequence_length must be positive and dimensions from 2 to {MAX_DIMENSIONS}"
        )

    def encode(texts: list[str]) -> pa.Array:
        ids, bounds = vocabulary.encode(texts)
        bits = KEY_BITS // dimensions
        cells = np.minimum(
            random_projection(ids, bounds)[:, :dimensions] * (1 << bits),
            (1 << bits) - 1,
        ).astype(np.int64)
        id_bytes = pa.array(
            [ids[start:stop].tobytes() for start, stop in pairwise(bounds)], pa.binary()
        )
        return make_struct_array(
            curve_key=hilbert_keys(cells, bits),
            doc_tokens=np.diff(bounds),
            ids=id_bytes,
        )

    encoded_col = map_texts(
        "text",
        encode,
        "struct<curve_key: bigint, doc_tokens: bigint, ids: binary>",
        CHUNK_BYTES,
    )
    encoded = docs.select("doc_id", encoded_col.alias("encoded"))
    materialized = materialize(
        encoded.selectExpr(
            "doc_id", "encoded.*", "monotonically_increasing_id() AS serial"
        ),
        "zstd",
    )
    offsets = add_exclusive_prefix_sum(
        materialized.drop("ids"),
        "first",
        "doc_tokens",
        ["curve_key", "doc_id", "serial"],
    )

    id_width = ID_TYPE.itemsize
    seq_len = sequence_length
    sequence_id_expr = f"explode(sequence(first div {seq_len}, (first + length(ids) div {id_width} - 1) div {seq_len})) AS sequence_id"
    pieces = materialized.join(offsets.select("serial", "first"), "serial").selectExpr(
        "*", sequence_id_expr
    )
    with_bounds = pieces.selectExpr(
        "*",
        f"greatest(sequence_id * {seq_len} - first, 0) AS start",
        f"least((sequence_id + 1) * {seq_len} - first, doc_tokens) AS stop",
    )
    return with_bounds.selectExpr(
        "doc_id",
        "doc_tokens",
        "start",
        "stop - start AS length",
        "sequence_id",
        f"(first + start) % {seq_len} AS offset",
        "curve_key",
        f"substring(ids, int(start * {id_width} + 1), int((stop - start) * {id_width})) AS ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens`` and ``ids`` per sequence, padded unless its length is a power of two."""
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        "sum(length) AS n_tokens",
        "sort_array(collect_list(struct(offset, ids))).ids AS parts",
    )
    padded_bytes = f"int(IF(bit_count(n_tokens) = 1, n_tokens, {sequence_length}) * {ID_TYPE.itemsize})"
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    concat_expr = "aggregate(parts, X'', (head, part) -> concat(head, part))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"rpad({concat_expr}, {padded_bytes}, X'{pad_hex}') AS ids",
    )


def random_projection(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Project each document's bag of token ids into the unit hypercube of dimension MAX_DIMENSIONS.

    Each token's direction vector comes from the bytes of its hash. The sum of these vectors, weighted by the square
    roots of the counts and normalized, is approximately Gaussian on each axis. The logistic function then maps it
    to an approximately uniform distribution.
    """
    hash_bytes = (
        mix64(np.arange(1, ids.max() + 2, dtype="<u8"))
        .view(np.uint8)
        .reshape(-1, MAX_DIMENSIONS)
    )
    directions = ((hash_bytes / 255 - 0.5) * np.sqrt(12)).astype(np.float32)
    bags = (
        np.unique(ids[start:stop], return_counts=True)
        for start, stop in pairwise(bounds)
    )
    sums = np.array(
        [
            np.sqrt(counts, dtype=np.float32) @ directions.take(tokens, axis=0)
            for tokens, counts in bags
        ]
    )
    return 0.5 + 0.5 * np.tanh(0.85 * sums / np.sqrt(np.diff(bounds))[:, None])


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2 ** bits`` (Skilling 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            upper_half = (axis >> level & 1).astype(bool)
            swap_bits = np.where(upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(upper_half, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code: each bit of the key is the parity of all bits so far.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
