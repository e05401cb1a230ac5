import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from geoloom.llm import simhash
from geoloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    pivot_table,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    colliding_columns_preserved,
    make_dataframe,
    brute_force_components,
    generate_text,
    make_dataframe_with_collisions,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[k : k + 3]), 42)
        for k in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(first, second):
    return ((first ^ second) % 2**64).bit_count()


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_components_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_GROUP", 16)
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    values = {value - 2**63 for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    components = dict(fingerprint_components(fingerprints_df, max_distance).collect())
    expected = brute_force_components(
        values, lambda a, b: hamming_distance(a, b) <= max_distance
    )
    assert (
        brute_force_components(
            values, lambda a, b: components.get(a, a) == components.get(b, b)
        )
        == expected
    )


def test_pivot_filter_prunes_nearly_all_false_positive_pairs():
    table = pivot_table(np.random.default_rng(0).integers(0, 2**32, 300, np.uint64))
    candidate_mask = np.abs(table[:, :, None] - table[:, None, :]).max(axis=0) <= 3
    assert candidate_mask.sum() - 300 < 10


def test_groups_in_batch_share_pivot_tables(monkeypatch):
    rng, table_sizes = random.Random(1), []
    monkeypatch.setattr(
        simhash,
        "pivot_table",
        lambda values: table_sizes.append(len(values)) or pivot_table(values),
    )
    groups = [
        list(
            {
                base_fingerprint ^ rng.getrandbits(8)
                for _ in range(rng.choice([1, 2, 2, 3, 5]))
            }
        )
        for base_fingerprint in (rng.getrandbits(64) - 2**63 for _ in range(2000))
    ]
    batch = pa.record_batch({"nodes": pa.array(groups, pa.list_(pa.int64()))}).slice(7)
    roots = {
        edge["dst"]: edge["src"]
        for edges in simhash._find_near_duplicate_edges(batch, 3)
        for edge in edges.to_pylist()
    }
    assert len(table_sizes) == 4 and not roots.keys() & {
        node for nodes in groups[:7] for node in nodes
    }
    for nodes in groups[7:]:
        expected = brute_force_components(
            nodes, lambda a, b: hamming_distance(a, b) <= 3
        )
        assert (
            brute_force_components(
                nodes, lambda a, b: roots.get(a, a) == roots.get(b, b)
            )
            == expected
        )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (0, generate_text(60, "twice").upper().replace(" ", "\n")),
        (0, "one"),
        (0, "ONE"),
    ]
    deduplicated_rows = drop_near_duplicates(
        make_dataframe_with_collisions(
            spark, [*rows, (None, generate_text(60, "no id"))]
        )
    ).collect()
    assert sorted(str(row.doc_id) for row in deduplicated_rows) == sorted(
        map(str, [0, 0, 1, 4, 6, 8, 8, 9, 10, None])
    )
    assert colliding_columns_preserved(deduplicated_rows) and all(
        row[:2] in rows for row in deduplicated_rows
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_dataframe(spark, [])).count() == 0
