"""Derive token labels from document labels by finding cue words that predict the positive class."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from geoloom.llm.word_forms import Tokens
from geoloom.llm.words import shingles

MIN_ODDS_RATIO = 10
MIN_FAMILY_TEXTS = 3
CLEAN_MARGIN = 3


def label_tokens(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """Return a mask of cue tokens: words overrepresented in positive documents after correcting for multiple testing.

    Words too rare to test individually are grouped by prefix, longest first. After each round, positive documents
    that contain a cue are excluded, so that cues in the remaining ones are easier to detect.
    """
    prefix_groups = [
        np.unique(row, return_inverse=True)[1] for row in tokens.prefixes[::-1]
    ]
    active_docs = _non_duplicate_mask(tokens, labels)
    cues = np.zeros(len(prefix_groups[0]), bool)
    postings = _distinct_pairs(tokens.numbers, tokens.owners)
    while True:
        postings = postings[:, active_docs[postings[1]] & ~cues[postings[0]]]
        new_cues = _select_cues(
            postings, prefix_groups, labels, at_least_one=not cues.any()
        )
        if not new_cues.any():
            return cues[tokens.numbers]
        cues |= new_cues
        covered_docs = postings[1, new_cues[postings[0]]]
        active_docs[covered_docs] = ~labels[covered_docs]


def _select_cues(
    postings: np.ndarray,
    prefix_groups: list[np.ndarray],
    labels: np.ndarray,
    at_least_one: bool,
) -> np.ndarray:
    """Run one round of cue selection over the distinct (word, document) pairs in ``postings``."""
    is_positive = labels[postings[1]]
    vocab_size = len(prefix_groups[0])
    positives, negatives = (
        np.bincount(postings[0, mask], minlength=vocab_size)
        for mask in (is_positive, ~is_positive)
    )
    base_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
    threshold = np.log1p(vocab_size * (1 + len(prefix_groups)))
    scores = _log_likelihood_ratio(positives, negatives, base_rate) * (positives > 1)
    cues = scores > (
        min(threshold, 0.8 * scores.max(initial=0)) if at_least_one else threshold
    )
    candidates = ~cues & (negatives < positives + CLEAN_MARGIN)
    for group_ids in prefix_groups:
        pooled = (
            np.bincount(group_ids, counts * candidates, vocab_size)
            for counts in (positives, negatives)
        )
        word_ids, doc_indices = postings[:, is_positive & candidates[postings[0]]]
        doc_counts = np.bincount(
            _distinct_pairs(group_ids[word_ids], doc_indices)[0], minlength=vocab_size
        )
        significant = (
            (_log_likelihood_ratio(*pooled, base_rate) > threshold)
            & (doc_counts >= MIN_FAMILY_TEXTS)
        )[group_ids]
        cues |= significant & candidates & (positives > 0) & (positives >= negatives)
        candidates &= ~significant
    return cues


def _log_likelihood_ratio(
    positives: np.ndarray, negatives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the observed positive rate to ``base_rate``; zero below ``MIN_ODDS_RATIO``."""
    rate = np.clip(
        positives / np.maximum(positives + negatives, 1), base_rate, 1 - 1e-12
    )
    ratio = positives * np.log(rate / base_rate) + negatives * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return ratio * (
        positives * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * negatives
    )


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = np.sort(first << 32 | second)
    return np.array(np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32))


def _non_duplicate_mask(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """Return a mask that excludes likely duplicates: documents sharing a MinHash and label with an earlier one."""
    is_unique = np.ones(len(labels), bool)
    seen = set()
    for doc_index, (start, stop) in enumerate(pairwise(tokens.bounds)):
        hashes = tokens.forms[0].take(tokens.numbers[start:stop])
        dedup_keys = {
            (shingles(hashes, length).min(), labels[doc_index])
            for length in (4, 5)
            if length <= len(hashes)
        }
        is_unique[doc_index] = seen.isdisjoint(dedup_keys)
        seen |= dedup_keys
    return is_unique
