import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from geoloom.llm import hash_arrays, ngram_counts
from geoloom.llm.hash_arrays import (
    MemoryMappedTable,
    compress,
    decompress,
    serialize_shard,
    shard_slices,
)
from geoloom.llm.kneser_ney import KneserNeyModel, tokenize
from geoloom.llm.ngram_counts import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_kneser_ney,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    colliding_columns_preserved,
    make_dataframe,
    generate_text,
    make_dataframe_with_collisions,
)

START, END = "start", "end"


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceModel:
    """Reference Kneser-Ney implementation backed by dictionaries keyed on word tuples."""

    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter(token for text in texts for token in tokens(text))
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts([counts_of_counts[k] for k in (1, 2, 3, 4)]),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return zip(*(padded[k:] for k in range(self.order)))

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.unigrams) + 1)
        )
        if ngram[:-1] not in self.sums:
            return lower_order_prob
        (total, discount_mass), count = self.sums[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, text):
        words = tokens(text)
        smoothed_total = self.unigrams.total() + 0.5 * (len(self.unigrams) + 1)
        log_prob = sum(
            n * math.log10(self.chance(ngram))
            for ngram, n in Counter(self.ngrams(text)).items()
        )
        unigram_log_prob = sum(
            math.log10((self.unigrams[word] + 0.5) / smoothed_total) for word in words
        )
        return (
            len(words),
            sum(word in self.unigrams for word in words),
            log_prob,
            10 ** (-log_prob / len(words)),
            unigram_log_prob,
        )


def make_zipf_texts(count, seed):
    rng = random.Random(seed)
    words = generate_text(1500, "vocabulary").split()
    return [
        " ".join(rng.choices(words, [1 / (k + 1) for k in range(1500)], k=k % 60))
        for k in range(count)
    ]


def assert_scores(spark, model, reference_model, rows):
    scored_rows = (
        make_dataframe_with_collisions(spark, rows)
        .withColumn("scores", model.score("text"))
        .collect()
    )
    assert len(scored_rows) == len(rows) and colliding_columns_preserved(scored_rows)
    for row in scored_rows:
        assert tuple(row.scores) == pytest.approx(
            reference_model.scores(row.text), rel=1e-9
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_counts, "ROWS_PER_SHARD", 500)
    texts = make_zipf_texts(300, seed=1)
    model = train_kneser_ney(make_dataframe(spark, enumerate(texts)), order)
    reference_model = ReferenceModel(texts, order)
    assert any(discounts != FALLBACK_DISCOUNTS for discounts in model.discounts)
    assert len(model.ngrams[-1].files) > 10
    assert_scores(
        spark,
        model,
        reference_model,
        list(enumerate([*texts[:40], *make_zipf_texts(60, seed=2), "never seen KA"])),
    )
    for context in [(START,) * (order - 1), tuple(tokens(texts[30])[: order - 1])]:
        assert sum(
            reference_model.chance((*context, word))
            for word in [*reference_model.unigrams, b"unknown"]
        ) == pytest.approx(1)


def test_multi_hop_shuffle_matches_reference_model(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "ROWS_PER_SHARD", 2)
    texts = make_zipf_texts(55, seed=4)
    model = train_kneser_ney(make_dataframe(spark, enumerate(texts)), order=2)
    assert len(model.ngrams[-1].files) > ngram_counts.FAN_OUT
    assert_scores(spark, model, ReferenceModel(texts, 2), list(enumerate(texts)))


def test_blocks_per_chunk_stay_bounded_as_shard_count_grows():
    rows = np.random.default_rng(0).zipf(1.2, (4, 400_000)).astype(np.uint64) % 10**6
    small_corpus_blocks, large_corpus_blocks = (
        ngram_counts._partition_into_blocks(rows, 3, num_shards)
        for num_shards in (100, 300_000)
    )
    assert (
        len(large_corpus_blocks) <= ngram_counts.FAN_OUT
        and large_corpus_blocks.nbytes < 1.3 * small_corpus_blocks.nbytes
    )
    assert ngram_counts._shard_spans_per_hop(30_000_000) == [50_000, 84, 1]


def test_memory_mapped_shard_count_is_capped(tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "MAX_MAPPED_SHARDS", 3)
    keys = np.sort(np.random.default_rng(0).integers(0, 2**64, 500, np.uint64))
    for shard, key_slice in shard_slices(keys, 10):
        (tmp_path / str(shard)).write_bytes(
            serialize_shard(keys[key_slice], keys[None, key_slice] % 7)
        )
    table = MemoryMappedTable([f"{tmp_path}/{shard}" for shard in range(10)], fields=1)
    assert np.array_equal(table.find(keys)[0], keys % 7) and len(table._mapped) == 3


def test_distinguishes_keys_differing_only_in_low_bits():
    rng = np.random.default_rng(1)
    keys = np.append(
        rng.integers(0, 2**64, 5000, np.uint64), rng.integers(0, 900, 5000, np.uint64)
    )
    unique_keys, inverse_indices = hash_arrays.distinct_keys(keys)
    assert np.array_equal(unique_keys, np.unique(keys)) and np.array_equal(
        unique_keys[inverse_indices], keys
    )


def test_thue_morse_word_hash_does_not_collide_with_complement():
    hashes, _ = tokenize(
        [
            "".join(pair[n.bit_count() % 2] for n in range(2048))
            for pair in ("ab", "ba", "AB")
        ]
    )
    assert hashes[0] == hashes[4] != hashes[2]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 25, 15]) == pytest.approx([0.5, 1.25, 1.8])
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([10, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


def test_saved_model_scores_edge_case_rows_and_rejects_overwrite(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (11, "a b c a " * 150_000)]
    model_dir = str(tmp_path / "a model")
    train_kneser_ney(make_dataframe_with_collisions(spark, rows), folder=model_dir)
    assert_scores(
        spark,
        KneserNeyModel.load(spark, model_dir),
        ReferenceModel([text for _, text in rows], 3),
        rows,
    )
    with pytest.raises(FileExistsError):
        train_kneser_ney(make_dataframe(spark, rows), folder=model_dir)


def test_supports_model_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    texts = make_zipf_texts(30, seed=3)
    model = train_kneser_ney(
        make_dataframe(spark, enumerate(texts)),
        order=2,
        folder="viewfs://models/all/one",
    )
    assert_scores(spark, model, ReferenceModel(texts, 2), list(enumerate(texts)))


def test_handles_empty_input(spark):
    model = train_kneser_ney(make_dataframe(spark, []))
    assert_scores(spark, model, ReferenceModel([], 3), [(1, "ka ko"), (2, None)])
    assert_scores(spark, model, ReferenceModel([], 3), [])


def test_compression_round_trip():
    rows = np.array([[0, 0, 0], [1, 255, 7], [256, 2**40, 2**64 - 1]], np.uint64)
    assert np.array_equal(decompress(compress(rows)), rows)
