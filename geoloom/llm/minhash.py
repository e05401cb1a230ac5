"""MinHash LSH over shingle sets (Broder 1997), with exact Jaccard similarity to verify candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from geoloom.llm.words import combine_hashes, mix64

SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_hashes: int = 128
    ) -> LshBanding:
        """Return the most selective banding within ``max_hashes`` that reaches ``recall`` at exactly ``similarity``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "similarity must be above 0 and at most 1, and recall between 0 and 1"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of band keys per set. Sets must be non-empty and concatenated in ``shingles`` at ``offsets``."""
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)) | 1
        minhashes = np.array(
            [np.minimum.reduceat(shingles * seed, offsets) for seed in seeds]
        )
        return combine_hashes(minhashes.reshape(self.rows, self.bands, len(offsets))).T


def similar_sets(
    shingles: np.ndarray, sizes: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a mask of set pairs with at least the given Jaccard similarity. Sets are concatenated in ``shingles``."""
    sort_order = np.argsort(shingles)
    values = shingles[sort_order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[sort_order]
    is_duplicate = np.append(False, values[1:] == values[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    set_ids = set_ids[is_shared]
    num_shared = int(columns.max(initial=-1)) + 1
    intersections = np.zeros((len(sizes), len(sizes)))
    for step in range(math.ceil(num_shared / SHINGLES_PER_MATMUL)):
        chunk = slice(
            *np.searchsorted(
                columns, [step * SHINGLES_PER_MATMUL, (step + 1) * SHINGLES_PER_MATMUL]
            )
        )
        membership = np.zeros(
            (len(sizes), min(num_shared, SHINGLES_PER_MATMUL)), np.float32
        )
        membership[set_ids[chunk], columns[chunk] % SHINGLES_PER_MATMUL] = 1
        intersections += membership @ membership.T
    return intersections / (sizes[:, None] + sizes - intersections) >= similarity
