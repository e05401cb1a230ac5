import random
from collections import Counter

import numpy as np
import pytest

from geoloom.llm import substring_dedup
from geoloom.llm.minhash import LshBanding, similar_sets
from geoloom.llm.paragraphs import ParagraphConfig
from geoloom.llm.substring_dedup import remove_duplicate_paragraphs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    colliding_columns_preserved,
    apply_random_edits,
    make_dataframe,
    generate_text,
    make_dataframe_with_collisions,
)


def jaccard(left, right):
    left, right = (
        set(zip(*(text.split()[k:] for k in range(5)))) for text in (left, right)
    )
    return len(left & right) / len(left | right)


def test_lsh_banding_meets_target_recall_at_threshold():
    banding = LshBanding.tuned(0.8, 0.999)
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.2) < 0.01
    hashes = np.random.default_rng(0).integers(0, 2**64, (2000, 100), np.uint64)
    left_keys, right_keys = (
        banding.keys(sets.ravel(), np.arange(2000) * 90)
        for sets in (hashes[:, :90], hashes[:, 10:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.995
    with pytest.raises(ValueError):
        LshBanding.tuned(0.01, 0.999)


def test_similarity_threshold_is_inclusive():
    sets = [np.arange(0, 9000), np.arange(1000, 10_000), np.arange(1001, 10_001)]
    is_similar = similar_sets(np.concatenate(sets), np.array([9000] * 3), 0.8)
    assert (is_similar[0, 1], is_similar[0, 2], is_similar[1, 2]) == (True, False, True)


def test_removes_short_duplicate_paragraphs_unless_below_min_words(spark):
    lines = [
        generate_text(num_words, f"line{num_words}") for num_words in (19, 20, 33, 35)
    ]
    duplicates = [*lines[:3], f"{lines[3].rpartition(' ')[0]} changed"]
    texts = [f"a{k}\n{line}\nb{k}" for k, line in enumerate(lines + duplicates)]
    cleaned = sorted(
        remove_duplicate_paragraphs(make_dataframe(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in cleaned] == texts[:5] + [
        f"a{k}\n\nb{k}" for k in (5, 6, 7)
    ]


def test_matches_long_near_duplicates_of_different_lengths(spark):
    lengths = [(4090, 4100), (12_200, 12_400), (30_000, 16_000)]
    originals = [
        generate_text(num_words, f"long{k}") for k, (num_words, _) in enumerate(lengths)
    ]
    duplicates = [
        apply_random_edits(generate_text(num_words, f"long{k}"), num_words // 100, k)
        for k, (_, num_words) in enumerate(lengths)
    ]
    rows = remove_duplicate_paragraphs(
        make_dataframe(spark, enumerate(originals + duplicates))
    ).collect()
    *cleaned, excerpt = (row.text for row in sorted(rows))
    assert cleaned == [*originals, "", ""]
    assert excerpt.count("zz") < duplicates[-1].count("zz") / 3


def test_sliced_comparison_of_long_lines_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHINGLES_PER_SLICE", 3000)
    texts = [apply_random_edits(generate_text(5000, k % 4), 40, k) for k in range(10)]
    cleaned = sorted(
        remove_duplicate_paragraphs(make_dataframe(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in cleaned] == texts[:4] + [""] * 6


def test_removes_duplicate_substring_from_all_but_first_document(spark):
    config = ParagraphConfig()
    passages = [
        generate_text(config.passage_words + k % 3 * 40, f"passage{k}")
        for k in range(30)
    ]
    short_passage = generate_text(config.min_words - 1, "short")
    texts = [
        f"{generate_text(k, k)} a{k} {passages[k % 30]} b{k} {generate_text(70, -k - 1)} c{k} {short_passage}"
        for k in range(90)
    ]
    for row in remove_duplicate_paragraphs(
        make_dataframe(spark, enumerate(texts)), config
    ).collect():
        text = texts[row.doc_id]
        passage = passages[row.doc_id % 30]
        if row.doc_id < 30:
            assert (row.text, row.removed) == (text, [])
        else:
            ((start, end),) = row.removed
            assert text[start:end] == passage and row.text == text[:start] + text[end:]


@pytest.mark.parametrize(
    "rule",
    [ParagraphConfig(), ParagraphConfig(min_words=50), ParagraphConfig(min_words=10)],
)
def test_removed_span_stops_at_mismatch_or_text_boundary(spark, rule):
    first = generate_text(80, "first", "east")
    second = generate_text(55, "second", "south")
    prefix = generate_text(30, "head")
    suffix = generate_text(30, "tail")
    rows = [
        (None, first, first),
        (1, f"one {second} two", f"one {second} two"),
        (1, f"one {second} two", f"one {second} two"),
        (2, f"😀 before {first.upper()} {suffix}", f"😀 before  {suffix}"),
        (3, second.replace(" ", ",\n"), ""),
        (4, f"{first} between {second} two three", " between  three"),
        (4, f"{first} between {second} two three", " between  three"),
        (5, f"{prefix} one other {second}", f"{prefix} one other "),
    ]
    cleaned = remove_duplicate_paragraphs(
        make_dataframe(spark, rows).coalesce(1), rule
    ).collect()
    assert Counter((row.doc_id, row.text) for row in cleaned) == Counter(
        (doc_id, expected) for doc_id, _, expected in rows
    )


def test_removes_words_in_windows_seen_in_earlier_documents(spark):
    rng = random.Random(3)
    source_docs = [generate_text(200, f"stock{k}").split() for k in range(60)]
    texts = [" ".join(words) for words in source_docs]
    for k in range(30):
        excerpts = (
            words[rng.randrange(100) :][: rng.randint(50, 100)]
            for words in source_docs[2 * k : 2 * k + 2]
        )
        texts.append(
            " ".join(
                f"before{k} {' '.join(words)} after{k} {generate_text(9, -k)}"
                for words in excerpts
            )
        )

    seen, expected = set(), []
    for words in map(str.split, texts):
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        duplicate_indices = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(50)
        }
        expected.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
        seen.update(windows)
    assert [
        row.text.split()
        for row in sorted(
            remove_duplicate_paragraphs(
                make_dataframe(spark, enumerate(texts))
            ).collect()
        )
    ] == expected


def test_handles_edge_case_rows(spark):
    duplicates = [
        (20, generate_text(60, "twice").upper()),
        (21, generate_text(60, "no id")),
        (22, apply_random_edits(generate_text(70_000, "long"), 300, 0)),
    ]
    repeated_lines_row = (23, "\n".join([generate_text(60, "refrain")] * 3))
    docs_df = make_dataframe_with_collisions(
        spark, [*EDGE_CASE_ROWS, *duplicates, repeated_lines_row]
    ).selectExpr("*", "0 AS removed")
    rows = remove_duplicate_paragraphs(docs_df).collect()
    expected = [
        (doc_id, text or "") for doc_id, text in [*EDGE_CASE_ROWS, repeated_lines_row]
    ] + [(k, "") for k, _ in duplicates]
    assert sorted(
        str((row.doc_id, row.text.strip(" ") if row.removed else row.text))
        for row in rows
    ) == sorted(map(str, expected))
    assert colliding_columns_preserved(rows) and {
        row.doc_id for row in rows if row.removed
    } == {20, 21, 22}


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_input_without_eligible_paragraphs_is_unchanged(spark, rows):
    assert sorted(
        remove_duplicate_paragraphs(make_dataframe(spark, rows)).collect()
    ) == [(*row, []) for row in rows]
