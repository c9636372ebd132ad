"""Queries that run the corpus operators with production settings on the tables in a directory.

A `.sql` file named after a query contains its DuckDB reference implementation, which the tests
compare the query against.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.compression_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from terrace.llm.decontamination import mark_contamination
from terrace.llm.jaccard_join import jaccard_join
from terrace.llm.language_id import fit_language_model, identify_languages
from terrace.llm.licenses import known_licenses, scan_licenses
from terrace.llm.line_frequency import remove_frequent_lines
from terrace.llm.mixing import MixConfig, cyclic_weights, plan_mix
from terrace.llm.text_statistics import with_text_statistics
from terrace.llm.token_planes import read_token_planes, write_token_planes
from terrace.llm.url_filter import Rule, classify_urls
from terrace.sources.workspace import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

MIX_CONFIG = MixConfig(cyclic_weights([5, 2, 1]))

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Gambling, pharmacy, adult, spam and tracking sites, blocked under every domain they rotate among.
BLOCKED_SITES = (
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
)
BLOCKED_PARENT_DOMAINS = ("example.com", "example.net", "example.org")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


def store_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the documents as token planes, read them back, and return a checksum per document.

    Without a `path`, files are written to the shared scratch folder and deleted at application exit.
    """
    spark = docs.sparkSession
    scratch = None if path else create_scratch_folder(spark, "tokens")
    write_token_planes(
        docs, path or scratch.uri, resolve_tokenizer_path(), EOS_TOKEN_ID
    )
    if scratch:
        scratch.discard_at_exit()
    stored = read_token_planes(spark, path or scratch.uri)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels from four of five folds."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_in_fold(0, of=5)))


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into compressed planes and return each document's offset and checksum."""
    return store_tokens(read_table(spark, data_dir, "documents"))


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass length and repetition checks and have enough non-boilerplate text."""
    with_stats = with_text_statistics(read_table(spark, data_dir, "documents"))
    return remove_frequent_lines(with_stats).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (F.col("kept") & ~F.col("base_failed")).alias("kept"),
        "n_lines_removed",
        "n_words_removed",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2, 1."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the domain blocklist."""
    domains = [
        f"{site}.{parent}"
        for site in BLOCKED_SITES
        for parent in BLOCKED_PARENT_DOMAINS
    ]
    blocklist = spark.tvf.explode(F.lit(domains)).toDF("domain")
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), blocklist, URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licenses that match all or part of each document."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), known_licenses(spark)
    )
    licenses = F.array_join("licenses", ",").alias("licenses")
    return scanned.select("doc_id", licenses, "whole_text_license", "license_category")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.array_compact("matches.item_id"))
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` modulo `of` equals `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
