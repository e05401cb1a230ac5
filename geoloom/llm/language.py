"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al. 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from geoloom.llm.words import HASH_MULTIPLIER, join_texts, letters
from geoloom.llm.workers import map_texts, make_struct_array
from geoloom.operators.tables import aggregate

UNDETERMINED = "und"
BUCKET_BITS = 18
DIMENSIONS = 16
LONGEST_SUBWORD = 4
PASSAGE_CHARACTERS = 2_000
MAX_LANGUAGES = 2_000
MIN_STEPS = 2_000
MIN_CALIBRATION_PASSAGES = 20
WINDOW_SIZE = 1 << 15

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class Calibration:
    """Scales logits to produce calibrated probabilities. Texts with fewer subwords get lower confidence."""

    scale: float = 1.0
    half_trust_at: float = 8.0

    def probabilities(self, logits: np.ndarray, num_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.scale * num_subwords / (num_subwords + self.half_trust_at))[:, None]
        )

    @classmethod
    def fit(
        cls, logits: np.ndarray, num_subwords: np.ndarray, labels: np.ndarray
    ) -> Calibration:
        """Maximize held-out likelihood by grid search, with label smoothing as in Platt (1999)."""
        smoothing = 1 / (len(labels) + 2)
        targets = (
            np.eye(logits.shape[1])[labels] * (1 - smoothing)
            + smoothing / logits.shape[1]
        )
        grid = (
            cls(*params)
            for params in product(np.geomspace(0.125, 8, 25), np.geomspace(1, 1024, 11))
        )
        return max(
            grid,
            key=lambda model: (
                targets * np.log(model.probabilities(logits, num_subwords) + 1e-300)
            ).sum(),
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier over case-insensitive subwords of 2 to LONGEST_SUBWORD characters, including word boundaries."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_passages: int = 6_000,
        epochs: int = 2,
        learning_rate: float = 0.1,
    ) -> LanguageIdentifier:
        """Train with SGD to predict ``lang`` from ``text``, and calibrate on a 20% holdout set.

        Up to ``max_passages`` passages of PASSAGE_CHARACTERS are sampled by hash from all parts of the distinct
        texts, with an equal quota per language. Rows with a null language or no letters are ignored.
        """
        sample = _sample_passages(docs, max_passages)
        languages = sorted({language for language, _ in sample})
        rng = np.random.default_rng(0)
        examples = [
            _build_examples(text, languages.index(language), rng)
            for language, text in sample
        ]
        num_held_out = (
            len(examples) // 5 if len(examples) >= 5 * MIN_CALIBRATION_PASSAGES else 0
        )
        training, held_out = (
            sum(split, [])
            for split in (
                examples[: len(examples) - num_held_out],
                examples[::-1][:num_held_out],
            )
        )
        embeddings, weights = _train_sgd(
            training, len(languages), epochs, learning_rate, rng
        )
        if len(languages) < DIMENSIONS:
            embeddings, weights = embeddings @ weights, np.eye(len(languages))
        calibration = Calibration()
        if held_out:
            logits = np.array(
                [
                    counts @ embeddings[ids] @ weights / counts.sum()
                    for ids, counts, _ in held_out
                ]
            )
            num_subwords = np.array([counts.sum() for _, counts, _ in held_out], float)
            calibration = Calibration.fit(
                logits, num_subwords, np.array([label for *_, label in held_out])
            )
        return cls(languages, embeddings, weights, calibration)

    def identify(self, text: Column | str, min_confidence: float = 0.7) -> Column:
        """Return a struct of the predicted ``language``, its calibrated ``confidence`` and an ``accepted`` flag.

        The result is UNDETERMINED with confidence 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the language that sorts first. Does not trigger a shuffle.
        """
        return_type = "struct<language: string, confidence: double, accepted: boolean>"
        return map_texts(
            text, lambda texts: self._identify(texts, min_confidence), return_type
        )

    def _identify(self, texts: list[str], min_confidence: float) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            sums, num_subwords = self._embed(texts)
            logits = sums @ self.weights / np.maximum(num_subwords, 1)[:, None]
            probs[:, 1:] = (
                self.calibration.probabilities(logits, num_subwords)
                * has_letter[:, None]
            )
        best = probs.argmax(axis=1)
        confidence = probs.max(axis=1)
        language = pa.array([UNDETERMINED, *self.languages]).take(best)
        return make_struct_array(
            language=language,
            confidence=confidence,
            accepted=(best > 0) & (confidence >= min_confidence),
        )

    def _embed(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of subword embeddings and the subword count for each text."""
        codes, text_starts = join_texts(texts)
        boundaries = text_starts[:-1] - 1
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        num_subwords = np.zeros(len(texts))
        for start in range(0, len(codes), WINDOW_SIZE):
            ids = subword_ids(codes[start : start + WINDOW_SIZE + LONGEST_SUBWORD])[
                :, :WINDOW_SIZE
            ]
            in_window = slice(
                np.searchsorted(boundaries, start, "right") - 1,
                np.searchsorted(boundaries, start + WINDOW_SIZE),
            )
            offsets = np.maximum(boundaries[in_window] - start, 0)
            sums[in_window] += np.add.reduceat(
                sum(self.embeddings.take(row, axis=0) for row in ids),
                offsets,
                dtype=float,
            )
            num_subwords[in_window] += np.add.reduceat(
                np.count_nonzero(ids, axis=0), offsets
            )
        return sums, num_subwords


def subword_ids(codes: np.ndarray) -> np.ndarray:
    """Return subword hash buckets by length and start position. Bucket 0 means no subword and has no embedding."""
    count = len(codes)
    multiplier = np.uint64(HASH_MULTIPLIER)
    values = np.append(letters().take(codes), np.zeros(LONGEST_SUBWORD, np.uint64))
    ids = np.zeros((LONGEST_SUBWORD - 1, count), np.int64)
    hashes = values[:count] * multiplier
    within_word = np.ones(count, bool)
    for offset, row in enumerate(ids, 1):
        last_chars = values[offset : offset + count]
        hashes = (hashes + last_chars) * multiplier
        np.multiply((hashes >> (64 - BUCKET_BITS)).view(np.int64), within_word, out=row)
        within_word &= last_chars != 0
    return ids


def _sample_passages(docs: DataFrame, max_passages: int) -> list[tuple[str, str]]:
    """Sample (language, passage) pairs, interleaved by language. Most documents are filtered out before the shuffle."""
    labelled = docs.selectExpr("string(lang) AS lang", "string(text) AS text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    text_counts = (
        aggregate(labelled, ["lang"], "approx_count_distinct(text) AS texts")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(text_counts) > min(MAX_LANGUAGES, max_passages):
        raise ValueError(
            f"Cannot learn more than {min(MAX_LANGUAGES, max_passages)} languages"
        )
    if len(text_counts) == 0:
        return []
    quota = max_passages // len(text_counts)
    with_counts = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(text_counts)), "lang"
    )
    passages = with_counts.filter(f"pmod(xxhash64(text), texts) < {quota}").selectExpr(
        "lang",
        f"explode(regexp_extract_all(text, '(?s).{{1,{PASSAGE_CHARACTERS}}}', 0)) AS passage",
    )
    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(1, passage), passage) AS turn"
    sampled = (
        passages.distinct()
        .selectExpr(rank_expr, "lang", "passage")
        .filter(f"turn <= {quota}")
    )
    return [(language, passage) for _, language, passage in sorted(sampled.collect())]


def _build_examples(
    passage: str, label: int, rng: np.random.Generator
) -> list[Example]:
    """Build (distinct subword ids, counts, label) examples for a passage and a short random excerpt of it."""
    words = passage.split()
    start = rng.integers(max(len(words), 1))
    examples = []
    for text in (passage, " ".join(words[start : start + rng.integers(1, 13)])):
        ids = subword_ids(join_texts([text])[0])
        buckets, counts = np.unique(ids[ids > 0].astype(np.int32), return_counts=True)
        if len(buckets):
            examples.append((buckets, counts.astype(np.float32), label))
    return examples


def _train_sgd(
    examples: list[Example],
    num_classes: int,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and softmax weights with one example per step, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, num_classes)).astype(
        np.float32
    )
    num_steps = max(epochs * len(examples), MIN_STEPS) if examples else 0
    for step, index in enumerate(rng.permutation(num_steps).tolist()):
        ids, counts, label = examples[index % len(examples)]
        frequencies = counts / counts.sum()
        vectors = embeddings[ids]
        mean = frequencies @ vectors
        error = _softmax(mean @ weights)
        error[label] -= 1
        error *= learning_rate * (1 - step / num_steps)
        # Divide by the squared norm so that the update to the mean embedding does not depend on text length.
        embeddings[ids] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), weights @ error
        )
        weights -= np.outer(mean, error) / (1 + mean @ mean)
    return embeddings, weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
