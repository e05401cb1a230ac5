from collections import Counter
from dataclasses import replace
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from geoloom.llm import tokenizing
from geoloom.llm.packing import assemble_sequences, hilbert_keys, pack
from geoloom.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_dataframe,
    generate_text,
    get_vocabulary_path,
    make_dataframe_with_collisions,
)

END_ID = 2


def load_word_vocabulary():
    return Vocabulary.from_file(
        get_vocabulary_path("word_bpe_49k.json"),
        END_ID,
        word_by_word=True,
        detached=".,",
    )


def collect_sorted(segments_df):
    return sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize(
    "name, word_by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packs_each_token_of_edge_case_rows_exactly_once(
    spark, settings, name, word_by_word
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *EDGE_CASE_ROWS,
        *((k, generate_text(k % 90, k)) for k in range(100, 200)),
        *((k, "copy") for k in range(200, 300)),
    ]
    vocabulary = Vocabulary.from_file(get_vocabulary_path(name), END_ID, word_by_word)
    documents, position = [], 0
    for segment in collect_sorted(
        pack(
            make_dataframe_with_collisions(spark, rows), vocabulary, sequence_length=500
        )
    ):
        assert (
            divmod(position, 500) == (segment.sequence_id, segment.offset)
            and 0 < segment.length <= 500 - segment.offset
        )
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            documents[-1][0],
            len(documents[-1][2]),
        )
        documents[-1][2].extend(unpack_token_ids(segment))
        position += segment.length

    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID))
        for doc_id, text in rows
    ]
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in documents) == Counter(
        expected
    )
    assert all(count == len(ids) for _, count, ids in documents)


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2_000)
    cached_vocabulary = load_word_vocabulary()
    for seed in range(5):
        texts = [
            generate_text(300, seed),
            " ",
            f"{generate_text(9, seed, 'east')} \u00a0 \u0301a",
        ]
        expected = replace(cached_vocabulary, word_by_word=False).encode(texts)
        assert all(map(np.array_equal, cached_vocabulary.encode(texts), expected))


def test_hilbert_order_mostly_clusters_documents_by_language(spark):
    languages = list(SYLLABLES)
    docs_df = make_dataframe(
        spark, [(k, generate_text(150, k, languages[k % 3])) for k in range(300)]
    )
    segments = collect_sorted(pack(docs_df, load_word_vocabulary()))
    assert all(
        first.curve_key <= second.curve_key for first, second in pairwise(segments)
    )
    assert len(list(groupby(segment.doc_id % 3 for segment in segments))) < 30


@pytest.mark.parametrize("words, last", [(15, 4), (16, 12)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, words, last):
    segments_df = pack(
        make_dataframe(spark, [(1, "a " * words)]),
        load_word_vocabulary(),
        sequence_length=12,
    )
    sequences = sorted(
        assemble_sequences(segments_df, pad_id=7, sequence_length=12).collect()
    )
    packed_ids = [
        token
        for segment in collect_sorted(segments_df)
        for token in unpack_token_ids(segment)
    ]
    assert [len(unpack_token_ids(sequence)) for sequence in sequences] == [12, last]
    assert unpack_token_ids(sequences[0]) + unpack_token_ids(
        sequences[1]
    ) == packed_ids + [7] * (12 + last - len(packed_ids))


def test_handles_empty_input(spark):
    assert (
        assemble_sequences(
            pack(make_dataframe(spark, []), load_word_vocabulary()), pad_id=0
        ).count()
        == 0
    )


def test_word_level_encoding_with_split_punctuation_matches_tokenizer():
    path = get_vocabulary_path("word_bpe_49k.json")
    rng = np.random.default_rng(0)
    fragments = [
        *"aaaZé1..,,!' \n中İ",
        "'s",
        "\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choice(fragments, size % 30)) for size in range(3000)] + [
        generate_text(5000, "plain")
    ]
    ids, offsets = Vocabulary.from_file(
        path, END_ID, word_by_word=True, detached=".,"
    ).encode(texts)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*encoding.ids, END_ID] for encoding in expected
    ]
