"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays in files that workers memory-map.

The workload is memory-bound, so rows use a columnar layout with the narrowest unsigned dtypes that fit. Tables are
range-partitioned by key, so a lookup of sorted keys reads each shard once, in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from geoloom.llm.words import combine_hashes, mix64

# Well below Linux's default limit of 65,530 memory mappings per process, even for a model with many tables.
MAX_MAPPED_SHARDS = 4_000
# Rows per hashing batch, sized to fit in the CPU cache.
CACHED_ROWS = 8_192

Rows = Sequence[np.ndarray]

_UINT64 = np.dtype("<u8")


def hash_rows(rows: Rows) -> np.ndarray:
    """Compute a 64-bit hash for each row of small integers."""
    keys = np.empty(len(rows[0]), np.uint64)
    for start in range(0, len(keys), CACHED_ROWS):
        keys[start : start + CACHED_ROWS] = combine_hashes(
            mix64(field[start : start + CACHED_ROWS] + np.uint64(1)) for field in rows
        )
    return keys


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the indices that sort ``keys``, and each group's start offset in that order.

    ``np.sort`` is several times faster than ``np.argsort``, so the indices are packed into the keys' low bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys.take(order)
    starts = np.flatnonzero(
        sorted_keys != np.append(~sorted_keys[:1], sorted_keys[:-1])
    )
    return sorted_keys.take(starts), order, starts


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that reconstruct ``keys`` from them."""
    unique_keys, order, starts = group_keys(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(keys))
    )
    return unique_keys, inverse.astype(np.int64)


def shard_slices(
    sorted_keys: np.ndarray, shards: int, shards_per_group: int = 1
) -> Iterator[tuple[int, slice]]:
    """Split the keys into non-empty (shard id, slice) pairs. A group of shards is identified by its first shard."""
    shard_ids = (
        ((sorted_keys >> 33) * np.uint64(shards) >> 31)
        // shards_per_group
        * shards_per_group
    )
    starts = np.flatnonzero(np.diff(shard_ids.view(np.int64), prepend=-1)).tolist()
    return zip(
        shard_ids[starts].tolist(), map(slice, starts, [*starts[1:], len(shard_ids)])
    )


def shard_of(key: str, shards: int) -> str:
    """Return a SQL expression for the shard id of a bigint key, consistent with :func:`shard_slices`."""
    return f"int(shiftright(shiftrightunsigned({key}, 33) * {shards}, 31))"


def compress(rows: Rows) -> bytes:
    """Compress rows for the shuffle. Each field is split into byte planes, omitting all-zero high-order planes."""
    widths = [(int(field.max(initial=0)).bit_length() + 7) // 8 for field in rows]
    planes = b"".join(
        (field >> 8 * k).astype(np.uint8)
        for field, width in zip(rows, widths)
        for k in range(width)
    )
    header = np.array([len(rows), len(rows[0])], _UINT64)
    return header.tobytes() + bytes(widths) + pa.compress(planes, "zstd", asbytes=True)


def decompress(block: bytes) -> Rows:
    num_fields, num_rows = np.frombuffer(block, _UINT64, 2).tolist()
    widths = block[16 : 16 + num_fields]
    data = pa.decompress(
        memoryview(block)[16 + num_fields :],
        sum(widths) * num_rows,
        "zstd",
        asbytes=True,
    )
    planes = iter(np.frombuffer(data, np.uint8).reshape(sum(widths), num_rows))
    rows = [np.zeros(num_rows, np.min_scalar_type(256**width - 1)) for width in widths]
    for field, width in zip(rows, widths):
        for byte_index in range(width):
            field |= next(planes).astype(field.dtype) << 8 * byte_index
    return rows


def serialize_shard(sorted_keys: np.ndarray, rows: Rows) -> bytes:
    """Serialize a shard with dictionary-encoded rows.

    The layout is a header of three counts, the keys, the distinct rows, and each key's dictionary code in the narrowest
    dtype that fits.
    """
    unique_hashes, codes = distinct_keys(hash_rows(rows))
    unique_indices = np.zeros(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    header = np.array([len(sorted_keys), len(rows), len(unique_hashes)])
    arrays = [
        array.astype(_UINT64)
        for array in (header, sorted_keys, *(field[unique_indices] for field in rows))
    ]
    return b"".join(
        array.tobytes()
        for array in [*arrays, codes.astype(np.min_scalar_type(len(unique_hashes)))]
    )


class MemoryMappedTable:
    """Lookup table backed by the shard files in ``paths``, where None marks an empty shard.

    Shards are memory-mapped lazily. The first MAX_MAPPED_SHARDS accessed are cached; others are remapped per lookup.
    """

    def __init__(self, paths: Sequence[str | None], fields: int):
        self._paths, self._fields = paths, fields
        self._mapped: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def find(self, keys: np.ndarray) -> Rows:
        """Look up the row for each key, returning zeros for missing keys."""
        unique_keys, inverse = distinct_keys(keys)
        result = np.zeros((self._fields, len(unique_keys)), np.uint64)
        for shard, key_slice in shard_slices(unique_keys, len(self._paths)):
            if self._paths[shard] is not None:
                shard_keys, rows, codes = self._shard(shard)
                indices = np.searchsorted(shard_keys[:-1], unique_keys[key_slice])
                result[:, key_slice] = rows.take(codes[indices], axis=1) * (
                    shard_keys[indices] == unique_keys[key_slice]
                )
        return [
            field.astype(np.min_scalar_type(field.max(initial=0))).take(inverse)
            for field in result
        ]

    def _shard(self, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if shard in self._mapped:
            return self._mapped[shard]
        with pa.memory_map(self._paths[shard]) as file:
            buffer = file.read_buffer()
        num_keys, num_fields, num_distinct = np.frombuffer(buffer, _UINT64, 3).tolist()
        data = np.frombuffer(buffer, _UINT64, 3 + num_keys + num_fields * num_distinct)
        codes = np.frombuffer(
            buffer, np.min_scalar_type(num_distinct), num_keys, data.nbytes
        )
        arrays = (
            data[3 : 3 + num_keys],
            data[3 + num_keys :].reshape(num_fields, num_distinct),
            codes,
        )
        if len(self._mapped) < MAX_MAPPED_SHARDS:
            self._mapped[shard] = arrays
        return arrays
