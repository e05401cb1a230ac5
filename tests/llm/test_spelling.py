import random
import re
from collections import Counter, defaultdict

import pytest

from geoloom.llm import spelling
from geoloom.llm.spelling import group_variants
from tests.llm.corpora import column, make_dataframe


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if first == second or len(longer) - len(shorter) > 1:
        return False
    mismatch_index = next(
        (k for k, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        longer[mismatch_index + 1 :]
        == shorter[mismatch_index + (len(shorter) == len(longer)) :]
    )


def reference_variants(occurrences, min_length=6, min_count=5, ratio=5):
    """Find variants by comparing all words that share a prefix or suffix, since a single edit preserves one of them."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= min_length and n >= min_count
    }
    affix_length = min_length // 2
    words_by_affix = defaultdict(set)
    affixes = {
        word: (word[:affix_length], word[len(word) - affix_length :]) for word in counts
    }
    for word, (prefix, suffix) in affixes.items():
        words_by_affix[prefix].add(word)
        words_by_affix[suffix].add(word)
    neighbours = {
        w: [
            other
            for other in words_by_affix[prefix] | words_by_affix[suffix]
            if is_one_edit_apart(w, other)
        ]
        for w, (prefix, suffix) in affixes.items()
    }
    top_neighbours = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbours.items()
        if counts[candidate] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def collect_variants(spark, counts, **options):
    occurrences = list(Counter(counts).elements())
    variants_df = group_variants(
        make_dataframe(spark, [(word, "mine") for word in occurrences], "word rank"),
        **options,
    )
    rows = sorted(map(tuple, variants_df.collect()))
    assert rows == reference_variants(occurrences, **options)
    return {row[0]: row[1:] for row in rows}


def test_variants_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = {"colour" + "s" * k: 2 ** (9 - k) for k in range(10)}
    variants = collect_variants(
        spark,
        chain | {"bellow": 1, "yellow": 2, "fellow": 2, "below": 9, None: 3},
        min_count=1,
        ratio=2,
    )
    assert {variants[word][1] for word in chain} == {"colour"}
    assert (
        variants["bellow"] == ("fellow", "fellow", 1, 2, 2) and "below" not in variants
    )


def test_compares_full_words_regardless_of_length(spark):
    rng, counts = random.Random(2), {}
    for length in (
        spelling.MAX_UNHASHED_PREFIX_LENGTH,
        spelling.MAX_UNHASHED_PREFIX_LENGTH + 1,
        2 * spelling.MAX_UNHASHED_PREFIX_LENGTH + 2,
        5_000,
    ):
        word = "".join(rng.choices("abü", k=length))
        for position in (0, length // 2, length - 1):
            counts |= {
                word[:position] + replacement + word[position + 1 :]: 1
                for replacement in ("", "z", "zz")
            }
        counts[word] = 5
    collect_variants(spark, counts, min_count=1)


def test_long_word_rotations_use_linear_space():
    assert (
        sum(len(prefix) for prefix, _ in spelling._rotation_prefixes("xy" * 50_000))
        < 100 * 100_000
    )


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="ratio"):
        group_variants(make_dataframe(spark, [], "word"), ratio=1)
