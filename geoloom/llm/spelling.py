"""Group spelling variants with their more frequent forms, using sorted Permuterm rotations (Garfield 1976).

Each word gets a terminator and is rotated so that each character comes last once. Rotations that match in all but
that character form a *prefix range*: their words differ by one substitution. The word with that character deleted has
the prefix itself as a rotation, so it falls in the same range. A range therefore holds at most one word per character
of the alphabet, plus one, regardless of word frequency.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from geoloom.functions.sql import quote
from geoloom.llm.rows import TEXT
from geoloom.llm.workers import map_batches
from geoloom.operators.ranking import add_row_number
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate
from geoloom.session import (
    materialize,
    materialize_and_count,
    drop_materialized,
    get_shuffle_partitions,
)

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
MAX_UNHASHED_PREFIX_LENGTH = 32
ROTATIONS_PER_BATCH = 50_000

# Neither byte occurs in UTF-8.
_TERMINATOR, _DIGEST_MARK = b"\xff", b"\xfe"
# A rotation equals its range's prefix (_BARE), or adds a character that differs from the previous one (_FRESH) or
# repeats it (_DOUBLED). Deleting either of two equal adjacent characters gives the same word, so only the first counts.
_BARE, _FRESH, _DOUBLED = range(3)
_ROTATION_SCHEMA = pa.schema(
    {"prefix": pa.binary(), "ending": pa.int8(), "rank": pa.int64()}
)


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    ``letter_pattern`` is a regex character class. Null and empty texts yield no words. Rows are not deduplicated.
    """
    words_expr = (
        f"regexp_extract_all({TEXT}, {quote(f'{letter_pattern}{{{min_length},}}+')}, 0)"
    )
    lowercase_expr = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return docs.selectExpr("doc_id", f"explode({words_expr}) AS run").selectExpr(
        "doc_id", f"{lowercase_expr} AS word"
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is its frequency, and ``n_near`` counts the words at edit distance 1 (one inserted, deleted or substituted
    code point). The most frequent of these, or the lexicographically smallest on ties, is its ``form`` if ``form_n`` is
    at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of forms. Null words
    are ignored, there is no maximum word length, and empty input gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or two words could be each other's form")
    counts = aggregate(
        occurrences.filter(f"length(word) >= {min_length}"), ["word"], "count(*) AS n"
    )
    counts = materialize(counts.filter(f"n >= {min_count}"))
    words = add_row_number(counts, "rank", [desc("n"), "word"])
    neighbours = materialize(_find_neighbours(words))
    form_lookup = words.selectExpr("rank AS best", "word AS form", "n AS form_n")
    candidates = join_back(
        neighbours.join(words, "rank"),
        form_lookup,
        ["best"],
        "inner",
        sample_from=neighbours,
    )
    forms = materialize(
        candidates.filter(f"form_n >= {ratio} * n").select(
            "rank", "best", "form", "form_n"
        )
    )
    joined = words.join(neighbours, "rank", "left").join(
        _with_roots(forms), "rank", "left"
    )
    return joined.selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0L) AS n_near",
        "form_n",
    )


def _find_neighbours(words: DataFrame) -> DataFrame:
    """Return the ``rank``, neighbour count (``n_near``) and ``best`` neighbour rank of each word that has neighbours.

    Rotations are sorted and each prefix range is scanned once with window functions, which avoids enumerating pairs.
    """
    repartitioned = words.select("word", "rank").repartition(
        get_shuffle_partitions(words), "rank"
    )
    rotations = map_batches(
        repartitioned, _generate_rotations, "prefix binary, ending tinyint, rank bigint"
    )
    prefix_window = f"""OVER (PARTITION BY prefix ORDER BY ending = {_BARE}, rank
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    longer_word_rank = f"IF(ending = {_BARE}, NULL, rank)"
    range_stats = rotations.selectExpr(
        "ending",
        "rank",
        f"count({longer_word_rank}) {prefix_window} AS n_longer",
        f"count_if(ending = {_FRESH}) {prefix_window} AS n_fresh",
        f"min({longer_word_rank}) {prefix_window} AS first",
        f"nth_value({longer_word_rank}, 2) {prefix_window} AS second",
        f"min(IF(ending = {_BARE}, rank, NULL)) {prefix_window} AS shorter",
    )
    neighbours = range_stats.selectExpr(
        "rank",
        f"IF(ending = {_BARE}, n_fresh, n_longer - 1 + int(ending = {_FRESH} AND shorter IS NOT NULL)) AS n_near",
        f"IF(ending = {_BARE}, first, least(IF(rank = first, second, first), shorter)) AS best",
    )
    return aggregate(
        neighbours.filter("n_near > 0"),
        ["rank"],
        "sum(n_near) AS n_near",
        "min(best) AS best",
    )


def _generate_rotations(words: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    pairs = zip(words["word"].to_pylist(), words["rank"].to_pylist())
    rotations = (
        (prefix, ending, rank)
        for word, rank in pairs
        for prefix, ending in _rotation_prefixes(word)
    )
    for rows in batched(rotations, ROTATIONS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), _ROTATION_SCHEMA)


def _rotation_prefixes(word: str) -> Iterator[tuple[bytes, int]]:
    """Yield each rotation in full and, unless it ends in the terminator, without its last character."""
    unhashed_sizes = range(min(len(word), MAX_UNHASHED_PREFIX_LENGTH) + 1)
    prefixes = [word[:size].encode() for size in unhashed_sizes] + _hash_long_prefixes(
        word
    )
    suffixes = [
        word[len(word) - size :].encode() for size in unhashed_sizes
    ] + _hash_long_prefixes(word[::-1])
    for offset, suffix in enumerate(reversed(suffixes)):
        yield suffix + _TERMINATOR + prefixes[offset], _BARE
        if offset:
            is_doubled = offset > 1 and word[offset - 1] == word[offset - 2]
            yield suffix + _TERMINATOR + prefixes[offset - 1], (
                _DOUBLED if is_doubled else _FRESH
            )


def _hash_long_prefixes(word: str) -> list[bytes]:
    """Hash each prefix longer than MAX_UNHASHED_PREFIX_LENGTH characters, so that rotations take linear space."""
    if len(word) <= MAX_UNHASHED_PREFIX_LENGTH:
        return []
    hasher = hashlib.blake2b(word[:MAX_UNHASHED_PREFIX_LENGTH].encode(), digest_size=16)
    digests = []
    for character in word[MAX_UNHASHED_PREFIX_LENGTH:]:
        hasher.update(character.encode())
        digests.append(_DIGEST_MARK + hasher.digest())
    return digests


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` by pointer doubling. Counts grow geometrically along a chain of forms, so this converges quickly."""
    current = forms.selectExpr("*", "form AS root")
    changed = True
    while changed:
        next_hops = current.selectExpr("rank AS best", "struct(best, root) AS onward")
        update_exprs = (
            "inline(array(coalesce(onward, struct(best, root))))",
            "onward IS NOT NULL AS moved",
        )
        updated = join_back(current, next_hops, ["best"]).selectExpr(
            "rank", "form", "form_n", *update_exprs
        )
        previous, (current, changed) = current, materialize_and_count(updated, "moved")
        drop_materialized(previous)
    return current.drop("best", "moved")
