import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from geoloom.llm import jobs, token_counts
from geoloom.llm.token_counts import TokenCounter, load_counter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    colliding_columns_preserved,
    column,
    make_dataframe,
    generate_text,
    get_vocabulary_path,
    make_dataframe_with_collisions,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(get_vocabulary_path("piece_bpe_32k.model"))


def assert_counts(counter, reference_tokenizer, texts):
    assert counter.count_texts(texts).to_pylist() == list(
        map(len, reference_tokenizer.encode(texts, num_threads=1))
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\r\n\t\0;)<s>0xA1theé́中😀"), min_size=1))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert_counts(counter, library, texts)


def test_counts_match_sentencepiece_for_every_piece_in_context(counter, library):
    pieces = [library.id_to_piece(n) for n in range(library.get_piece_size())]
    rng = random.Random(0)
    assert_counts(
        counter,
        library,
        [piece.join(rng.choices(pieces, k=2)).replace("▁", " ") for piece in pieces],
    )
    assert_counts(
        counter,
        library,
        [" " * length + suffix for length in range(40) for suffix in ("", "the", "\n")],
    )


def test_merges_only_distinct_out_of_vocabulary_pre_tokens(counter, monkeypatch):
    merged = []
    original_counts = token_counts._CachedMerger.counts
    monkeypatch.setattr(
        token_counts._CachedMerger,
        "counts",
        lambda self, texts: merged.extend(texts) or original_counts(self, texts),
    )
    counter.count_texts(["the house of the flibbertigibbet, the flibbertigibbet"])
    assert merged == ["▁flibbertigibbet"]


def test_cache_size_is_bounded(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_PRE_TOKENS", 100)
    for seed in range(20):
        assert_counts(counter, library, [generate_text(80, seed)])
    assert len(token_counts._get_merger(counter.model)._known) < 300


def test_handles_edge_case_rows(spark, counter, library):
    rows = (
        make_dataframe_with_collisions(spark, EDGE_CASE_ROWS)
        .withColumn("n_tokens", counter.count("text"))
        .collect()
    )
    assert [row.n_tokens for row in rows] == [
        len(library.encode(text or "")) for _, text in EDGE_CASE_ROWS
    ]
    assert (
        colliding_columns_preserved(rows)
        and make_dataframe(spark, []).select(counter.count("text")).collect() == []
    )


def test_job_counts_sample_corpus_without_shuffle(spark, source, library):
    texts = {
        doc_id: text or ""
        for doc_id, text in column(source, "documents", "text").items()
    }
    counts = {doc_id: len(library.encode(text)) for doc_id, text in texts.items()}
    result_df = jobs.token_counts(spark, source)
    assert sorted(result_df.collect()) == [
        (doc_id, len(texts[doc_id].encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id in sorted(texts)
    ]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def from_json(request):
    """Return a counter loaded from tokenizer JSON and a reference count function backed by ``tokenizers``."""
    path = get_vocabulary_path(request.param)
    tokenizer = Tokenizer.from_file(path)
    return load_counter(path), lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    " ",
    "\n",
    "'s",
    "The",
    "</w>",
    "İΣ",
    "e\u0301",
]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_counts_match_json_tokenizer_for_arbitrary_text(from_json, texts):
    counter, reference_count = from_json
    assert counter.count_texts(texts).to_pylist() == list(map(reference_count, texts))


def test_handles_edge_case_rows_with_json_tokenizer(spark, from_json):
    counter, reference_count = from_json
    rows = (
        make_dataframe_with_collisions(spark, EDGE_CASE_ROWS)
        .withColumn("n_tokens", counter.count("text"))
        .collect()
    )
    assert [row.n_tokens for row in rows] == [
        reference_count(text) for _, text in EDGE_CASE_ROWS
    ] and colliding_columns_preserved(rows)


def make_small_token_counter(folder, added=(), splitter=None, **options):
    """Build a small BPE counter in which the token ``abc`` is unreachable because ``b`` and ``c`` merge first."""
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(
        models.BPE(vocab, [("b", "c"), ("a", "b"), ("ab", "c")], **options)
    )
    tokenizer.pre_tokenizer = splitter or pre_tokenizers.WhitespaceSplit()
    tokenizer.add_tokens(list(added))
    tokenizer.save(str(folder / "small.json"))
    return load_counter(str(folder / "small.json"))


def test_unreachable_vocabulary_entry_is_not_counted_as_one_token(tmp_path):
    counter = make_small_token_counter(tmp_path, added=["cc", "cca"])
    assert counter.count_texts(["abc", "ab bc", "ccab"]).to_pylist() == [2, 2, 2]


@pytest.mark.parametrize(
    "options",
    [
        {"dropout": 0.5},
        {"added": [AddedToken("x", lstrip=True)]},
        {
            "splitter": pre_tokenizers.Sequence(
                [pre_tokenizers.Metaspace(prepend_scheme="first")]
            )
        },
    ],
)
def test_rejects_unsupported_tokenizer_configs(tmp_path, options):
    with pytest.raises(ValueError):
        make_small_token_counter(tmp_path, **options)
