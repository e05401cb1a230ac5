"""Corpus processing jobs. Each applies one operator to a table in the ``source`` directory and returns per-row results.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label). ``tokenizers`` is the directory of
vocabulary files and defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from geoloom.llm.boilerplate import drop_boilerplate, url_host, extract_visible_text
from geoloom.llm.decontamination import flag_leaks
from geoloom.llm.digest_index import DigestIndex
from geoloom.llm.hard_negatives import mine_hard_negatives
from geoloom.llm.language import LanguageIdentifier
from geoloom.llm.ngram_counts import train_kneser_ney
from geoloom.llm.packing import pack
from geoloom.llm.secret_scan import KNOWN_PATTERNS, RANDOM_KIND, find_secrets
from geoloom.llm.simhash import near_duplicate_classes
from geoloom.llm.spelling import group_variants, word_occurrences
from geoloom.llm.substring_dedup import remove_duplicate_paragraphs
from geoloom.llm.token_counts import load_counter
from geoloom.llm.tokenizing import Vocabulary
from geoloom.llm.toxicity import ToxicityTagger

FOLD = "crc32(string(doc_id)) % 5"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 4096
INCREMENTAL_BATCHES = 2
MIN_VARIANT_LENGTH = 6
ANCHOR_FILTER = "vec_id % 50 = 0"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Locate benchmark items in each document, allowing edits to up to 25% of an item's words.

    Matches too short to be conclusive are reported separately in ``short_matches``.
    """
    flagged = flag_leaks(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        f"{_format_structs('leaks', 'item_id', 'distance', 'start', 'end')} AS matches",
        f"{_format_structs('short_hits', 'item_id', 'distance', 'start', 'end')} AS short_matches",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity and return the offsets of toxic words. Fold 0 is held out."""
    tags = fit_toxicity(spark, source).tag("text")
    tagged = read_table(spark, source, "documents").select("doc_id", tags.alias("tags"))
    return tagged.selectExpr(
        "doc_id",
        f"{FOLD} <=> 0 AS held_out",
        "tags.score",
        "int(tags.score >= 0.5) AS predicted",
        f"{_format_structs('tags.spans', 'start', 'end')} AS spans",
    )


def fit_toxicity(spark: SparkSession, source: str) -> ToxicityTagger:
    """Train a toxicity tagger on the labels outside fold 0."""
    labels = read_table(spark, source, "labels").filter(f"{FOLD} <> 0")
    return ToxicityTagger.from_labels(read_table(spark, source, "documents"), labels)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language and flag predictions confident enough to accept. Fold 0 is held out."""
    docs = read_table(spark, source, "documents")
    prediction = LanguageIdentifier.fit(docs.filter(f"NOT {FOLD} <=> 0")).identify(
        "text"
    )
    return docs.select("doc_id", prediction.alias("guess")).selectExpr(
        "doc_id",
        f"{FOLD} <=> 0 AS held_out",
        "guess.language AS lang_pred",
        "guess.confidence AS score",
        "guess.accepted",
    )


def document_perplexities(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a Kneser-Ney trigram model of the corpus and a unigram baseline. Fold 1 is held out."""
    docs = read_table(spark, source, "documents")
    model = train_kneser_ney(docs.filter(f"NOT {FOLD} <=> 1"), order=3)
    return docs.select("doc_id", model.score("text").alias("scores")).selectExpr(
        "doc_id",
        f"{FOLD} <=> 1 AS held_out",
        "scores.n_tokens",
        "scores.n_known",
        f"{model.tokens}L AS train_tokens",
        "scores.unigram_log10 AS base_score",
        "scores.log10_probability AS score",
        "scores.perplexity",
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the pieces with a checksum instead of token ids."""
    return pack_for_training(read_table(spark, source, "documents"), tokenizers).drop(
        "ids"
    )


def pack_for_training(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences using word-level BPE. Each piece has its token ids and their CRC-32."""
    path = _vocabulary_path(tokenizers, "word_bpe_49k.json")
    vocabulary = Vocabulary.from_file(
        path, END_OF_DOCUMENT_ID, word_by_word=True, detached=".,"
    )
    pieces = pack(docs, vocabulary, sequence_length=CONTEXT_TOKENS)
    checksum = "crc32(ids) AS ids_crc32"
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove paragraphs and passages seen in an earlier document, returning the cleaned text and removed spans."""
    cleaned = remove_duplicate_paragraphs(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "size(removed) AS n_removed",
        "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start) AS removed_chars",
        f"{_format_structs('removed', 'start', 'end')} AS removed_spans",
        "text",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    components = near_duplicate_classes(
        read_table(spark, source, "documents"), shingle_words=3, max_distance=3
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_duplicates(
    spark: SparkSession, source: str, index: str | None = None
) -> DataFrame:
    """Add the documents to the digest ``index`` (a new one by default) and report which copy of each text is kept."""
    dedup_results = DigestIndex(spark, index).add(
        read_table(spark, source, "documents"), str(source), INCREMENTAL_BATCHES
    )
    return dedup_results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def document_secrets(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """List the spans of secrets in each document, with counts and a digest of those that match a known pattern."""
    docs = read_table(spark, source, "documents")
    scanned = find_secrets(docs, _vocabulary_path(tokenizers, "byte_bpe_50k.tiktoken"))
    known_secrets = f"filter(secrets, span -> span.kind <> '{RANDOM_KIND}')"
    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in KNOWN_PATTERNS
        ),
        f"sha2({_format_structs(known_secrets, 'kind', 'start', 'end')}, 256) AS base_sha256",
        f"{_format_structs('secrets', 'kind', 'start', 'end')} AS spans",
    )


def pages_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Extract the text of each web page, removing boilerplate lines repeated across its host.

    A line is boilerplate if it appears on at least five and over 2% of the host's pages, or at least two and over 30%.
    """
    pages = read_table(spark, source, "pages")
    return drop_boilerplate(
        pages.select(
            "page_id",
            url_host("url").alias("host"),
            extract_visible_text("html").alias("text"),
        )
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each word with 6+ letters and 5+ occurrences to a spelling one edit away that is at least 5x as frequent."""
    words = word_occurrences(read_table(spark, source, "documents"), MIN_VARIANT_LENGTH)
    return group_variants(words, MIN_VARIANT_LENGTH)


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizers: str | None = None,
    vocabulary: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the 4096-token context window."""
    counter = load_counter(_vocabulary_path(tokenizers, vocabulary))
    counts = read_table(spark, source, "documents").select(
        "doc_id", "text", counter.count("text").alias("n_tokens")
    )
    n_bytes = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return counts.selectExpr(
        "doc_id", n_bytes, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def hard_negatives(spark: SparkSession, source: str) -> DataFrame:
    """Mine five positives for every 50th embedding, and three negatives per positive at 50-95% of its score."""
    return mine_hard_negatives(read_table(spark, source, "embeddings"), ANCHOR_FILTER)


def expected_result_sql(job: str) -> str:
    """Return the DuckDB query that computes a job's expected result from the input tables. Not every job has one."""
    return resources.files(__package__).joinpath(f"{job}.sql").read_text("utf-8")


def _format_structs(array_expr: str, *fields: str) -> str:
    """Return SQL that formats a struct array as a string, joining fields with colons and structs with commas."""
    values = ", ".join(f"string(entry.{field})" for field in fields)
    return (
        f"array_join(transform({array_expr}, entry -> concat_ws(':', {values})), ',')"
    )


def _vocabulary_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
