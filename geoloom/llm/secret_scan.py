"""Detect credentials by regex pattern, and random strings by their low characters-per-token ratio."""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame

from geoloom.llm.workers import map_texts

# Maps each secret kind to a pattern and the minimum length of its last group, or of the match if it has no groups.
KNOWN_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
RANDOM_KIND = "random"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Strings that look random but are public: MD5 and SHA digests, integrity hashes, UUIDs, ULIDs and content ids.
_DIGEST = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?i:(?:0x)?(?:[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32}))
        | sha(?:1|256|384|512)-[A-Za-z0-9+/]+
        | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
        | [0-7][0-9A-HJKMNP-TV-Z]{25}
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
# Words and numbers, alone or joined as in snake_case, kebab-case, paths and camelCase.
_IDENTIFIER = re.compile(
    r"(?:(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)[0-9]*+(?:[_/+-]|$))++"
)
# Runs of same-case letters that are too long to assume they are a word or an abbreviation.
_LONG_RUN = re.compile(r"[a-z]{8,}|[A-Z]{8,}")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def secret_spans(
    text: Column | str, vocabulary: str, max_ratio: float = 1.9, min_length: int = 16
) -> Column:
    """Return (``kind``, ``start``, ``end``) spans in code points, sorted by start. Null or empty text gives ``[]``.

    Matches of KNOWN_PATTERNS are always reported, even if kinds overlap. Any other run of ``min_length`` or more base64
    characters is reported as RANDOM_KIND if it has at most ``max_ratio`` characters per token and is not a digest or
    identifier. Long runs of letters in an identifier must tokenize like words, i.e. above ``max_ratio``.
    ``vocabulary`` is the path to a tiktoken rank file; it is read on the driver and sent to the executors.
    """
    ranks = Path(vocabulary).read_bytes()
    candidate_pattern = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}")

    def scan(texts: list[str]) -> pa.Array:
        encoding = _load_encoding(ranks)
        spans_per_text = _find_known_spans(texts)
        for text, spans in zip(texts, spans_per_text):
            spans += _find_random_spans(
                text, spans, candidate_pattern, encoding, max_ratio
            )
            spans.sort(key=lambda span: span[1])
        return pa.array(spans_per_text, _SPANS_TYPE)

    return map_texts(
        text, scan, "array<struct<kind: string, start: bigint, end: bigint>>"
    )


def find_secrets(
    docs: DataFrame, vocabulary: str, max_ratio: float = 1.9, min_length: int = 16
) -> DataFrame:
    """Add a ``secrets`` column with each row's :func:`secret_spans`. Preserves duplicate rows and does not shuffle."""
    return docs.withColumn(
        "secrets", secret_spans("text", vocabulary, max_ratio, min_length)
    )


def _find_known_spans(texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Find KNOWN_PATTERNS spans. Few texts match, so prefiltering in Arrow is much faster than running ``re`` on all."""
    column = pa.array(texts, pa.large_string())
    spans_per_text = [[] for _ in texts]
    for kind, (pattern, min_length) in KNOWN_PATTERNS.items():
        has_match = pc.match_substring_regex(
            column, pattern.pattern, ignore_case=bool(pattern.flags & re.I)
        )
        for row in pc.indices_nonzero(has_match).to_pylist():
            matches = pattern.finditer(texts[row])
            spans_per_text[row] += [
                (kind, *match.span())
                for match in matches
                if len(match[pattern.groups]) >= min_length
            ]
    return spans_per_text


def _find_random_spans(
    text: str,
    known_spans: list[tuple[str, int, int]],
    candidate_pattern: re.Pattern,
    encoding: tiktoken.Encoding,
    max_ratio: float,
) -> list[tuple[str, int, int]]:
    reported_mask = bytearray(len(text))
    for _, start, end in known_spans:
        reported_mask[start:end] = b"\1" * (end - start)
    return [
        (RANDOM_KIND, *match.span())
        for match in candidate_pattern.finditer(text)
        if not _is_identifier(_DIGEST.sub("", match[0]), encoding, max_ratio)
        and reported_mask.find(0, *match.span()) >= 0
        and _has_low_chars_per_token(match[0], encoding, max_ratio)
    ]


def _is_identifier(string: str, encoding: tiktoken.Encoding, max_ratio: float) -> bool:
    if not _IDENTIFIER.fullmatch(string):
        return False
    return not any(
        _has_low_chars_per_token(run, encoding, max_ratio)
        for run in _LONG_RUN.findall(string)
    )


def _has_low_chars_per_token(
    string: str, encoding: tiktoken.Encoding, max_ratio: float
) -> bool:
    return len(string) <= max_ratio * _count_tokens(string, encoding)


def _count_tokens(
    string: str, encoding: tiktoken.Encoding, chunk_size: int = 1024
) -> int:
    """Count tokens in chunks, because BPE merging is quadratic in the length of an unbroken run."""
    return sum(
        len(encoding.encode_ordinary(string[start : start + chunk_size]))
        for start in range(0, len(string), chunk_size)
    )


@lru_cache(maxsize=1)
def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "secret_scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
