"""Select non-overlapping n-grams (pieces) as lookup keys for test items, avoiding common phrases where possible."""

from __future__ import annotations

import numpy as np

from geoloom.llm.words import Words, concat_ranges, shingles

# Piece size in words -> expected random matches in documents, expressed as an equivalent number of items.
EXPECTED_RANDOM_HITS = {1: 400.0, 2: 20.0, 3: 1.0, 4: 0.1, 6: 0.01}
PIECES_PER_SECTION = 8
SECTION_WORDS = 48
SECTIONS_PER_BATCH = 10_000


def select_rare_pieces(
    items: Words, piece_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word indices and sizes of ``piece_counts`` non-overlapping pieces per item.

    Each item must have at least as many words as pieces. A piece's cost is its number of other occurrences across
    the items plus its EXPECTED_RANDOM_HITS. Items are split into sections of a few pieces, and dynamic programming
    finds the minimum-cost selection in each.
    """
    section_counts = -(-piece_counts // PIECES_PER_SECTION)
    item_ids = np.repeat(np.arange(len(piece_counts)), section_counts)
    section_indices = concat_ranges(np.zeros_like(section_counts), section_counts)
    first_piece, stop_piece = (
        (section_indices + offset) * piece_counts[item_ids] // section_counts[item_ids]
        for offset in (0, 1)
    )
    lengths = np.diff(items.bounds)[item_ids]
    section_starts, section_stops = (
        items.bounds[item_ids] + piece * lengths // piece_counts[item_ids]
        for piece in (first_piece, stop_piece)
    )

    costs = {}
    for size, random_hits in EXPECTED_RANDOM_HITS.items():
        _, ngram_ids, frequencies = np.unique(
            shingles(items.hashes, size), return_inverse=True, return_counts=True
        )
        costs[size] = np.append(
            frequencies[ngram_ids] - 1 + random_hits, np.inf
        ).astype(np.float32)
    batches = (
        slice(offset, offset + SECTIONS_PER_BATCH)
        for offset in range(0, len(item_ids) + 1, SECTIONS_PER_BATCH)
    )
    starts, sizes = np.hstack(
        [
            _select_min_cost_pieces(
                costs,
                section_starts[batch],
                section_stops[batch],
                (stop_piece - first_piece)[batch],
            )
            for batch in batches
        ]
    )
    return starts, sizes


def _select_min_cost_pieces(
    costs: dict[int, np.ndarray],
    starts: np.ndarray,
    stops: np.ndarray,
    piece_counts: np.ndarray,
) -> np.ndarray:
    """Return the starts and sizes of the minimum-cost pieces within the first SECTION_WORDS words of each section."""
    shape = (SECTION_WORDS + 1, PIECES_PER_SECTION + 1, len(starts))
    # DP tables indexed by (words used, pieces placed, section): minimum cost and size of the piece ending there, if any.
    min_cost = np.full(shape, np.inf, np.float32)
    last_size = np.zeros(shape, np.int8)
    min_cost[0, 0] = 0
    for end in range(1, SECTION_WORDS + 1):
        min_cost[end] = min_cost[end - 1]
        for size in (size for size in costs if size <= end):
            cost = np.where(
                starts + end <= stops,
                costs[size].take(starts + end - size, mode="clip"),
                np.inf,
            )
            total = min_cost[end - size, :-1] + cost
            last_size[end, 1:][total < min_cost[end, 1:]] = size
            np.minimum(min_cost[end, 1:], total, out=min_cost[end, 1:])

    selected = [np.zeros((2, 0), np.int64)]
    sections = np.arange(len(starts))
    ends = np.full(len(starts), SECTION_WORDS)
    while piece_counts.any():
        sizes = last_size[ends, piece_counts, sections]
        ends = np.maximum(ends - np.maximum(sizes, 1), 0)
        piece_counts = piece_counts - (sizes > 0)
        selected.append(np.stack([starts + ends, sizes])[:, sizes > 0])
    return np.hstack(selected)
