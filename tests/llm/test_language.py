import random

import numpy as np
import pytest

from geoloom.llm.language import BUCKET_BITS, LONGEST_SUBWORD, LanguageIdentifier
from geoloom.llm.words import HASH_MULTIPLIER, letters
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    colliding_columns_preserved,
    make_dataframe,
    reference_words,
    generate_text,
    make_dataframe_with_collisions,
)

TRAINING_ROWS = [
    (k, generate_text(3 + k % 80, k, language), language)
    for language in SYLLABLES
    for k in range(400 if language == "north" else 60)
]


def predict_languages(spark, identifier, texts, **options):
    return [
        row[0]
        for row in make_dataframe(spark, enumerate(texts))
        .select(identifier.identify("text", **options))
        .collect()
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (1, None, "north"),
        (2, "", "empty"),
        (3, "12 34", "digits"),
        (None, generate_text(9, 0), None),
    ]
    return LanguageIdentifier.fit(
        make_dataframe_with_collisions(
            spark,
            TRAINING_ROWS + TRAINING_ROWS[:5] * 50 + invalid_rows,
            "doc_id text lang",
        )
    )


def test_predicts_language_of_held_out_texts(spark, identifier):
    assert identifier.languages == sorted(SYLLABLES)
    held_out = [
        (language, generate_text(4 + k, f"new{k}", language).upper())
        for language in SYLLABLES
        for k in range(40)
    ]
    predictions = predict_languages(spark, identifier, [text for _, text in held_out])
    assert [prediction.language for prediction in predictions] == [
        language for language, _ in held_out
    ]
    assert all(
        prediction.accepted and prediction.confidence <= 1 for prediction in predictions
    )


def test_rejects_text_in_unknown_script(spark, identifier):
    (prediction,) = predict_languages(
        spark,
        identifier,
        ["αυτό είναι ένα κείμενο σε άλλη γραφή που δεν έχει μάθει ποτέ κανείς"],
    )
    assert prediction.language in SYLLABLES and not prediction.accepted


def test_prediction_uses_full_text_regardless_of_batch_position(spark, identifier):
    text = f"{generate_text(9_000, 0, 'south')} {generate_text(12_000, 0, 'east')} {generate_text(9_000, 1, 'east')}"
    docs_df = make_dataframe(
        spark, enumerate([text, "", generate_text(7, 0), text])
    ).coalesce(1)
    first, _, _, last = (
        row[0] for row in docs_df.select(identifier.identify("text")).collect()
    )
    assert first.language == "east" and first.confidence == pytest.approx(
        last.confidence, abs=1e-9
    )


def test_handles_edge_case_rows(spark, identifier):
    rows = (
        make_dataframe_with_collisions(spark, [*EDGE_CASE_ROWS, (11, "2024")])
        .withColumn("guess", identifier.identify("text"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and colliding_columns_preserved(rows)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.guess.language in SYLLABLES
            if has_letter
            else row.guess == ("und", 0.0, False)
        )


def test_capped_training_sample_is_independent_of_partitioning(spark):
    docs_df = make_dataframe(spark, TRAINING_ROWS, "doc_id text lang")
    first, second = (
        LanguageIdentifier.fit(docs_df.repartition(num_partitions), max_passages=30)
        for num_partitions in (1, 5)
    )
    assert first.languages == sorted(SYLLABLES) and np.array_equal(
        first.embeddings, second.embeddings
    )


def test_handles_empty_input_and_single_language(spark, identifier):
    assert predict_languages(spark, identifier, []) == []
    empty_model, single_language_model = (
        LanguageIdentifier.fit(make_dataframe(spark, rows, "doc_id text lang"))
        for rows in ([], TRAINING_ROWS[:1])
    )
    assert predict_languages(spark, empty_model, ["ka ko"]) == [("und", 0.0, False)]
    assert predict_languages(spark, single_language_model, ["le li"]) == [
        ("north", 1.0, True)
    ]


def reference_prediction(identifier, text):
    """Compute the expected language and confidence by extracting and hashing each subword individually."""
    embeddings = []
    for word in map(" {} ".format, reference_words(text)):
        for size in range(2, LONGEST_SUBWORD + 1):
            for start in range(len(word) - size + 1):
                subword_hash = sum(
                    int(letters()[ord(c)]) * HASH_MULTIPLIER ** (size - k)
                    for k, c in enumerate(word[start:][:size])
                )
                embeddings.append(
                    identifier.embeddings[subword_hash % 2**64 >> 64 - BUCKET_BITS]
                )
    logit_scale = (
        identifier.calibration.scale
        * len(embeddings)
        / (len(embeddings) + identifier.calibration.half_trust_at)
    )
    exp_logits = np.exp(
        logit_scale * np.mean(embeddings, axis=0, dtype=float) @ identifier.weights
    )
    return identifier.languages[exp_logits.argmax()], pytest.approx(
        exp_logits.max() / exp_logits.sum(), abs=1e-5
    )


def test_predictions_match_reference_subword_average(spark, identifier):
    texts = [
        f"{generate_text(k % 4, k).upper()}, {generate_text(1 + k % 3, k, 'south')}\n{generate_text(k % 2, k, 'east')}"
        for k in range(60)
    ]
    assert [
        prediction[:2] for prediction in predict_languages(spark, identifier, texts)
    ] == [reference_prediction(identifier, t) for t in texts]


def test_confidence_is_calibrated_to_accuracy(spark):
    rng = random.Random(0)
    weights = {"coast": [3] * 5 + [2] * 6, "inland": [2] * 5 + [3] * 6}

    def generate_dialect_sample(num_words):
        label = rng.choice(list(weights))
        return (
            " ".join(
                "".join(rng.choices(SYLLABLES["north"], weights[label], k=2))
                for _ in range(num_words)
            ),
            label,
        )

    identifier = LanguageIdentifier.fit(
        make_dataframe(
            spark, [generate_dialect_sample(40) for _ in range(3000)], "text lang"
        )
    )
    texts, labels = zip(
        *(generate_dialect_sample(rng.randint(1, 40)) for _ in range(6000))
    )
    results = sorted(
        (prediction.confidence, prediction.language == label)
        for prediction, label in zip(
            predict_languages(spark, identifier, texts), labels
        )
    )
    mean_confidence, accuracy = np.reshape(results, (4, -1, 2)).mean(axis=1).T
    assert (
        accuracy == pytest.approx(mean_confidence, abs=0.05)
        and mean_confidence[0] < 0.65
        and mean_confidence[-1] > 0.85
    )
