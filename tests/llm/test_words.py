import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import regex

from geoloom.llm.buckets import EDGE_SCHEMA, cluster, find_collisions
from geoloom.llm.words import letters, non_blanks, split_words
from geoloom.llm.workers import iter_text_chunks
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "alphabet, pattern, fold",
    [
        (letters, regex.compile(r"[\p{L}\p{M}\p{N}]+"), str.lower),
        (
            non_blanks,
            re.compile(r"[^\x20\x09-\x0d]+"),
            lambda word: word.encode().lower(),
        ),
    ],
)
def test_split_words_returns_correct_offsets_and_consistent_hashes(
    alphabet, pattern, fold
):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "ONE one É é " + "X" * 200_000
    ]
    words = split_words(texts, alphabet())
    matches = [
        (text_index, match)
        for text_index, text in enumerate(texts)
        for match in pattern.finditer(text)
    ]
    indices = np.arange(len(words.hashes))
    assert list(zip(words.owners, *words.span(indices, indices + 1))) == [
        (n, *match.span()) for n, match in matches
    ]
    lowercased = [fold(match[0]) for _, match in matches]
    assert (
        len(set(zip(lowercased, words.hashes)))
        == len(set(lowercased))
        == len(set(words.hashes))
    )


def test_chunking_preserves_text_boundaries_and_replaces_invalid_utf8():
    texts = pa.array([b"abc", None, b"x" * 50, b"\xff", b"de"]).view(pa.string())
    chunks = list(iter_text_chunks(texts, size=10))
    assert [offset for offset, _ in chunks] == [0, 2]
    assert [text for _, chunk in chunks for text in chunk] == [
        "abc",
        "",
        "x" * 50,
        "�",
        "de",
    ]


def test_clusters_dense_bucket_with_linear_work_and_finds_single_edge_node(spark):
    group_sizes = []

    def compare(groups_df):
        node_lists = [row.nodes for row in groups_df.collect()]
        group_sizes.extend(map(len, node_lists))
        edges = {
            (a, b)
            for nodes in node_lists
            for a, b in combinations(nodes, 2)
            if b < 600 or (a, b) == (77, 900)
        }
        return spark.createDataFrame(sorted(edges), EDGE_SCHEMA)

    members = [*product(range(3), range(600)), (0, 900), (0, 901), (8, 902), (9, 0)]
    collisions_df = find_collisions(
        spark.createDataFrame(members, "bucket long, node long")
    )
    components = dict(cluster(collisions_df, compare, group_size=20).collect())
    assert (
        sorted(components) == [*range(600), 900] and len(set(components.values())) == 1
    )
    assert max(group_sizes) <= 40 and sum(group_sizes) < 2 * len(members)
