"""Toxic span tagging with a word-level conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from geoloom.llm.crf import Chain, ChainCrf
from geoloom.llm.cues import label_tokens
from geoloom.llm.rows import TEXT
from geoloom.llm.word_forms import Tokens
from geoloom.llm.words import letters, concat_ranges, split_words
from geoloom.llm.workers import iter_text_chunks, lists, map_texts, make_struct_array
from geoloom.operators.tables import aggregate, union_all

TRAINING_STEPS = 200
PASSAGES_PER_STEP = 256
PASSAGE_WORDS = 24
CHUNK_BYTES = 250_000

# Prior weights for the document features. Before fitting, the score depends only on the most toxic word.
PRIOR_WEIGHTS = np.array([-6.0, 12, 0, 0, 0, 0])
PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of ``documents`` and ``characters`` per class (toxic and clean) in the training sample.

    Whole documents are sampled by hash, so the same rows produce the same tagger regardless of partitioning.
    """

    documents: int = 2_000
    characters: int = 4_000_000


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF tagger whose features are a word, its prefixes, its suffix and its two neighbours.

    ``weights`` map a text's top three marginals and its length to a score, so a word that is harmless in isolation
    may count only in combination with others. A tagger trained on no toxic words, e.g. without labels, flags nothing.
    """

    crf: ChainCrf
    weights: np.ndarray

    @classmethod
    def from_spans(
        cls, docs: DataFrame, limit: SampleLimit = SampleLimit()
    ) -> ToxicityTagger:
        """Fit on texts with a ``spans`` array of toxic (``start``, ``end``) ranges. Rows where it is null are ignored."""
        labelled = docs.filter("spans IS NOT NULL").selectExpr(
            f"{TEXT} AS text", "spans", "size(spans) > 0 AS toxic"
        )
        candidates = _draw(
            labelled.selectExpr("*", "xxhash64(text, spans) AS draw").dropDuplicates(
                ["draw"]
            ),
            limit,
        )
        sample = _collect_sample(candidates, limit)
        tokens = _tokenize_sample(sample)
        token_labels = np.zeros(len(tokens.numbers), bool)
        for token_offset, row in zip(tokens.bounds, sample.to_pylist()):
            words = split_words([row["text"]], letters())
            starts = words.starts - words.text_starts[0]
            ends = words.ends - words.text_starts[0]
            for span in row["spans"]:
                token_labels[
                    token_offset
                    + np.flatnonzero((ends > span["start"]) & (starts < span["end"]))
                ] = True
        return cls._fit(
            tokens, token_labels, np.array(sample["toxic"].to_pylist(), bool)
        )

    @classmethod
    def from_labels(
        cls, docs: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
    ) -> ToxicityTagger:
        """Fit on document-level ``labels`` (``doc_id``, ``toxic``); see :func:`label_tokens`.

        Labels with a null or unknown id or a null value are ignored. Conflicting labels resolve to toxic.
        """
        deduplicated = aggregate(
            labels.filter("toxic IS NOT NULL"),
            ["doc_id"],
            "max(boolean(toxic)) AS toxic",
        )
        matched = deduplicated.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled = broadcast(
            _draw(matched.selectExpr("*", "xxhash64(doc_id) AS draw"), limit)
        )
        sample = _collect_sample(
            docs.selectExpr("doc_id", f"{TEXT} AS text")
            .join(sampled, "doc_id")
            .distinct(),
            limit,
        )
        tokens = _tokenize_sample(sample)
        doc_labels = np.array(sample["toxic"].to_pylist(), bool)
        return cls._fit(tokens, label_tokens(tokens, doc_labels), doc_labels)

    @classmethod
    def _fit(
        cls, tokens: Tokens, token_labels: np.ndarray, labels: np.ndarray
    ) -> ToxicityTagger:
        """Fit the CRF on texts whose token labels agree with their document label, and the weights on all texts."""
        is_consistent = labels == (
            np.bincount(tokens.owners[token_labels], minlength=len(labels)) > 0
        )
        if not (is_consistent & labels).any():
            return cls(ChainCrf(), PRIOR_WEIGHTS)
        crf = ChainCrf().fit(
            _training_batches(tokens, token_labels, is_consistent[tokens.owners])
        )
        batch_bounds = np.append(tokens.bounds[::50], len(token_labels))
        marginals = [
            crf.marginals(tokens.chain(np.arange(start, stop)))
            for start, stop in pairwise(batch_bounds)
        ]
        return cls(
            crf,
            _fit_logistic_regression(
                _document_features(tokens.bounds, np.concatenate(marginals)), labels
            ),
        )

    def tag(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Return a struct column of ``score``, ``expected_words`` and ``spans``. Requires no shuffle.

        ``score`` is the probability that the text is toxic, or 0 if the text is null or has no words.
        ``expected_words`` is the sum of the marginals. ``spans`` holds the (``start``, ``end``) code point offsets of
        each run of words with marginals at or above ``threshold``.
        """
        schema = "struct<score: double, expected_words: double, spans: array<struct<start: bigint, end: bigint>>>"
        return map_texts(
            text, lambda texts: self._tag(texts, threshold), schema, CHUNK_BYTES
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, including empty texts and duplicates."""
        return docs.filter(self.tag("text", threshold)["score"] < threshold)

    def _tag(self, texts: list[str], threshold: float) -> pa.Array:
        words = split_words(texts, letters())
        chain = Tokens.of(words).chain(np.arange(len(words.hashes)))
        marginals = self.crf.marginals(chain)
        toxic = marginals >= threshold
        continues = toxic & np.roll(toxic, 1) & ~chain.first
        first_words = np.flatnonzero(toxic & ~continues)
        last_words = np.flatnonzero(toxic & ~np.roll(continues, -1))
        starts, ends = words.span(first_words, last_words + 1)
        return make_struct_array(
            score=_sigmoid(_document_features(words.bounds, marginals) @ self.weights)
            * (np.diff(words.bounds) > 0),
            expected_words=np.bincount(words.owners, marginals, len(texts)).astype(
                float
            ),
            spans=lists(
                words.owners[first_words],
                len(texts),
                make_struct_array(start=starts, end=ends),
            ),
        )


def _draw(df: DataFrame, limit: SampleLimit) -> DataFrame:
    return union_all(
        *(
            df.filter(cond).orderBy("draw").limit(limit.documents)
            for cond in ("toxic", "NOT toxic")
        )
    )


def _collect_sample(candidates: DataFrame, limit: SampleLimit) -> pa.Table:
    cumulative_length = (
        "sum(length(text)) OVER (PARTITION BY toxic ORDER BY draw, text) AS so_far"
    )
    eligible = candidates.filter(f"length(text) <= {limit.characters}").selectExpr(
        "*", cumulative_length
    )
    sample = eligible.filter(f"so_far <= {limit.characters}").toArrow()
    return sample.sort_by([("draw", "ascending"), ("text", "ascending")])


def _tokenize_sample(sample: pa.Table) -> Tokens:
    chunks = [
        texts
        for _, texts in iter_text_chunks(sample["text"].combine_chunks(), CHUNK_BYTES)
    ] or [[]]
    return Tokens.join([Tokens.of(split_words(texts, letters())) for texts in chunks])


def _training_batches(
    tokens: Tokens, labels: np.ndarray, is_valid: np.ndarray
) -> Iterator[tuple[Chain, np.ndarray]]:
    """Yield batches of random passages of the tokens selected by ``is_valid``.

    Toxic words are rare, so they are oversampled: each batch adds PASSAGES_PER_STEP // 8 passages centred on one.
    """
    valid = np.flatnonzero(is_valid)
    toxic = np.flatnonzero(labels & is_valid)
    rng = np.random.default_rng(0)
    for _ in range(TRAINING_STEPS):
        centres = np.append(
            rng.choice(valid, PASSAGES_PER_STEP),
            rng.choice(toxic, PASSAGES_PER_STEP // 8),
        )
        indices = concat_ranges(
            centres - PASSAGE_WORDS // 2, np.full(len(centres), PASSAGE_WORDS)
        ) % len(labels)
        indices = indices[is_valid[indices]]
        yield tokens.chain(indices), labels[indices].astype(np.int64)


def _document_features(bounds: np.ndarray, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, the top three marginals, and the top two times the scaled log length."""
    top_marginals = np.zeros((len(bounds) - 1, 3))
    for row, (start, stop) in zip(top_marginals, pairwise(bounds)):
        row[: stop - start] = np.sort(marginals[start:stop])[:-4:-1]
    log_length = np.log10(np.maximum(np.diff(bounds), 1) / 100)[:, None]
    return np.hstack(
        [np.ones_like(log_length), top_marginals, top_marginals[:, :2] * log_length]
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, L2-regularised towards PRIOR_WEIGHTS, using Newton's method with clipped steps."""
    weights = PRIOR_WEIGHTS.copy()
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - PRIOR_STRENGTH * (
            weights - PRIOR_WEIGHTS
        )
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
