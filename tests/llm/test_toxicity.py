import math
import random
import re
from itertools import product

import numpy as np
import pytest

from geoloom.llm.crf import Chain, ChainCrf
from geoloom.llm.toxicity import SampleLimit, ToxicityTagger
from geoloom.llm.word_forms import Tokens
from geoloom.llm.words import letters, split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    colliding_columns_preserved,
    make_dataframe,
    generate_text,
    make_dataframe_with_collisions,
)

# These insults are made up for the test.
INSULTS = ["blorfish", "blorfhead", "blorfing", "wibbler", "quazzy"]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    return f"{generate_text(rng.randint(0, 60), seed)} {rng.choice(INSULTS)} {generate_text(rng.randint(0, 60), -seed)}"


def tags(spark, tagger, texts):
    return [
        row[0]
        for row in make_dataframe(spark, enumerate(texts))
        .select(tagger.tag("text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    docs = [
        (k, insulting(k) if k % 5 == 0 else generate_text(5 + k % 120, k))
        for k in range(100, 600)
    ]
    near_duplicates = [
        (k, f"{generate_text(40, 'copied', 'south')} wibbler {k}")
        for k in range(600, 700)
    ]
    labels = [(k, int(k % 5 == 0 or k >= 600)) for k in range(100, 700)]
    edge_case_labels = [
        (1, 0),
        (2, 1),
        (7, None),
        (None, 1),
        (9, 0),
        (100, 0),
        (101, 0),
        (9999, 1),
    ]
    return ToxicityTagger.from_labels(
        make_dataframe_with_collisions(spark, docs + near_duplicates + EDGE_CASE_ROWS),
        make_dataframe(spark, labels + edge_case_labels, "doc_id toxic"),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 9])
def test_marginals_and_gradients_match_brute_force(length):
    rng = np.random.default_rng(length)
    crf = ChainCrf(bias=0.3)
    crf.weights[:length], crf.transitions[:] = rng.normal(0, 2, length), rng.normal(
        0, 1, (2, 2)
    )
    chain = Chain(np.arange(length)[None], np.arange(length) % 5 == 0)

    def count_transitions(states):
        return np.bincount(
            (2 * np.roll(states, 1) + states)[~chain.first], minlength=4
        ).reshape(2, 2)

    label_sequences = np.array(list(product((0, 1), repeat=length)))
    counts = np.array([count_transitions(states) for states in label_sequences])
    probs = np.exp(
        label_sequences @ (crf.weights[:length] + 0.3)
        + (counts * crf.transitions).sum(axis=(1, 2))
    )
    probs /= probs.sum()
    assert crf.marginals(chain) == pytest.approx(probs @ label_sequences, abs=1e-6)
    observed_labels = label_sequences[len(label_sequences) // 3]
    expected = count_transitions(observed_labels) - np.tensordot(probs, counts, 1)
    assert crf.gradients(chain, observed_labels)[1] == pytest.approx(expected, abs=1e-6)


def test_classifies_held_out_texts_and_locates_toxic_spans(spark, tagger):
    texts = [insulting(k) for k in range(1000, 1050)]
    for text, tag in zip(texts, tags(spark, tagger, texts)):
        assert tag.score >= 0.5
        assert [text[span.start : span.end] for span in tag.spans] == [
            w for w in text.split() if w in INSULTS
        ]
    assert all(
        tag.score < 0.5 and not tag.spans
        for tag in tags(spark, tagger, [generate_text(200, k) for k in range(50)])
    )


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, tagger):
    assert tags(spark, tagger, [generate_text(40, "copied", "south")])[0].score < 0.5


def test_detects_insults_at_end_of_long_text_and_in_unseen_forms(spark, tagger):
    long_text = f"😀 {generate_text(80_000, 'long')} QUAZZY"
    long_text_tag, unseen_form_tag = tags(
        spark, tagger, [long_text, "ka ko blorfishly tu"]
    )
    assert long_text_tag.spans == [(len(long_text) - 6, len(long_text))]
    assert unseen_form_tag.spans == [(6, 16)]


def test_learns_phrases_from_labelled_spans(spark):
    prefixes = [generate_text(k % 30, k) + " " for k in range(200)]
    rows = [
        (
            f"{prefix}rotten egg {generate_text(9, prefix)}",
            [(len(prefix), len(prefix) + 10)],
        )
        for prefix in prefixes[:60]
    ]
    rows += [
        (f"{prefix}{'boiled egg' if k % 2 else 'rotten wood'} ka", [])
        for k, prefix in enumerate(prefixes[60:])
    ]
    rows += [(None, []), ("x", None)]
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start int, end int>>"
    )
    predictions = tags(
        spark,
        ToxicityTagger.from_spans(labelled_df),
        ["ko rotten egg tu", "ko boiled egg ka", "rotten wood ka"],
    )
    assert [tag.spans for tag in predictions] == [[(3, 13)], [], []]


def test_drop_toxic_preserves_non_toxic_edge_case_rows(spark, tagger):
    non_toxic_rows = tagger.drop_toxic(
        make_dataframe_with_collisions(
            spark, [*EDGE_CASE_ROWS, (8, insulting(1)), (None, insulting(2))]
        )
    ).collect()
    assert [
        row[:2] for row in non_toxic_rows
    ] == EDGE_CASE_ROWS and colliding_columns_preserved(non_toxic_rows)
    assert tags(spark, tagger, [None, "", "?!"]) == [(0.0, 0.0, [])] * 3
    assert tagger.drop_toxic(make_dataframe(spark, [])).count() == 0


def test_drops_no_rows_when_training_sample_is_empty(spark):
    docs_df = make_dataframe(spark, [(k, insulting(k)) for k in range(20)])
    for labels, sample_limit in [
        ([], SampleLimit()),
        ([(k, 1) for k in range(20)], SampleLimit(characters=5)),
    ]:
        untrained_tagger = ToxicityTagger.from_labels(
            docs_df, make_dataframe(spark, labels, "doc_id toxic"), sample_limit
        )
        assert untrained_tagger.drop_toxic(docs_df).count() == 20


def reference_tags(tagger, text):
    """Compute tags with word-by-word forward-backward, using features from only each word and its two neighbours."""
    words = list(re.finditer(r"[^\W_]+", text))

    def compute_potentials(k):
        context = split_words(
            [" ".join(word[0] for word in words[max(k - 1, 0) : k + 2])], letters()
        )
        features = (
            Tokens.of(context)
            .chain(np.arange(len(context.hashes)))
            .features[:, min(k, 1)]
        )
        return np.append(
            1, np.exp(tagger.crf.weights[features].sum() + tagger.crf.bias)
        )

    transitions = np.exp(tagger.crf.transitions)
    emissions = list(map(compute_potentials, range(len(words))))
    forward, backward = emissions[:1], [np.ones(2)]
    for forward_emission, backward_emission in zip(emissions[1:], emissions[::-1]):
        forward.append(forward[-1] @ transitions * forward_emission / forward[-1].sum())
        backward.insert(
            0, transitions @ (backward_emission * backward[0]) / backward[0].sum()
        )
    marginals = [(a * b)[1] / (a @ b) for a, b in zip(forward, backward)]

    top1, top2, top3 = [*sorted(marginals, reverse=True), 0, 0][:3]
    log_length = math.log10(len(words) / 100)
    odds = math.exp(
        tagger.weights @ [1, top1, top2, top3, top1 * log_length, top2 * log_length]
    )
    runs = re.finditer(
        "1+", "".join(str(int(marginal >= 0.5)) for marginal in marginals)
    )
    return (
        odds / (1 + odds),
        sum(marginals),
        [(words[run.start()].start(), words[run.end() - 1].end()) for run in runs],
    )


def test_scores_and_spans_match_reference_implementation(spark, tagger):
    texts = [
        *map(insulting, range(12)),
        generate_text(30, "clean"),
        "Quazzy",
        "😀 Wibbler, blorfish! ka ko to quazzy",
    ]
    for text, actual in zip(texts, tags(spark, tagger, texts)):
        *expected_scores, expected_spans = reference_tags(tagger, text)
        assert (
            actual[:2] == pytest.approx(expected_scores, abs=1e-4)
            and actual.spans == expected_spans
        )
