"""Boilerplate removal based on each line's document frequency. Uses no Python UDFs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    text_or_empty,
    unique_column_name,
    with_lookup_struct,
    word_count,
)
from terrace.operators.joins import balanced_join
from terrace.sources.workspace import materialize


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for a line's document frequency and for a document's remaining words."""

    max_host_documents: int = 6
    max_corpus_documents: int = 100
    min_words_left: int = 10
    min_percent_left: int = 30


def remove_frequent_lines(
    docs: DataFrame, host_col: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Add `clean_text`, `n_lines_removed`, `n_words_removed`, `n_words_left` and `kept`.

    A line is removed if it appears in too many distinct documents of the same host or of the whole
    corpus. Line comparison ignores case, punctuation, whitespace and numeric values. `kept` is
    false if the count or percentage of remaining words is below its threshold.

    Lines without words are never removed. Null hosts form their own group. Rows with the same id,
    text and host count as one document, and each gets the result. A null text stays null and is
    not kept.
    """
    removals = _find_lines_to_remove(
        _filter_candidate_lines(_explode_lines(docs, host_col), limits), limits
    )
    lookup_col = unique_column_name(docs, "_removal")
    total_col = unique_column_name(docs, "_words")
    with_counts = docs.withColumn(total_col, word_count(text_or_empty()))
    positions = F.col(lookup_col)["lines"]
    words_removed = F.coalesce(F.col(lookup_col)["n_words"], F.lit(0))
    words_left = F.col(total_col) - words_removed
    meets_min_percent = 100 * words_left >= limits.min_percent_left * F.col(total_col)
    output_cols = {
        "clean_text": F.when(positions.isNull(), F.col("text")).otherwise(
            _remove_lines_at(positions)
        ),
        "n_lines_removed": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
        "n_words_removed": words_removed,
        "n_words_left": words_left,
        "kept": meets_min_percent & (words_left >= limits.min_words_left),
    }
    joined = with_lookup_struct(
        with_counts, document_key(host_col), removals, lookup_col
    )
    return joined.withColumns(output_cols).drop(lookup_col, total_col)


def normalize_line(line: Column) -> Column:
    """Lowercase a line, strip non-alphanumeric characters, and replace each number with 0."""
    alphanumeric = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", "")
    return F.regexp_replace(alphanumeric, r"\p{N}+", "0")


def _explode_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Materialize one compact row per line, so lines can be counted without shuffling text."""
    lines = docs.select(
        document_key(host_col).alias("key"),
        F.xxhash64(host_col).alias("host"),
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    return materialize(
        lines.filter(F.col("line").rlike(WORD_PATTERN)).select(
            "key",
            "host",
            "position",
            F.xxhash64(normalize_line(F.col("line"))).alias("digest"),
            word_count(F.col("line")).alias("n_words"),
        )
    )


def _filter_candidate_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """Materialize the lines whose occurrence count exceeds the lower frequency threshold.

    No other line can be frequent, and most lines are rare. Counting occurrences prunes them by
    digest alone, whereas counting documents also shuffles a key and a host for each line.
    """
    threshold = min(limits.max_host_documents, limits.max_corpus_documents)
    candidates = (
        lines.groupBy("digest")
        .count()
        .filter(F.col("count") > threshold)
        .select("digest")
    )
    return materialize(
        balanced_join(lines, materialize(candidates), "digest", "left_semi")
    )


def _find_lines_to_remove(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """Return the positions and total word count of frequent lines, per affected document `key`."""
    host_counts = materialize(
        lines.groupBy("digest", "host").agg(F.count_distinct("key").alias("on_host"))
    )
    corpus_counts = host_counts.groupBy("digest").agg(F.sum("on_host").alias("overall"))
    frequent_in_corpus = corpus_counts.filter(
        F.col("overall") > limits.max_corpus_documents
    )
    frequent = balanced_join(host_counts, frequent_in_corpus, "digest", "left").filter(
        (F.col("on_host") > limits.max_host_documents) | F.isnotnull("overall")
    )
    # Materialize so Spark knows this table's size and only shuffles the lines if it is large.
    boilerplate = materialize(frequent.select("digest", "host"))
    lines_to_remove = balanced_join(lines, boilerplate, ["digest", "host"], "left_semi")
    per_document = lines_to_remove.groupBy("key").agg(
        F.collect_set(F.struct("position", "n_words")).alias("removed")
    )
    return per_document.selectExpr(
        "key",
        "removed.position AS lines",
        "aggregate(removed, 0L, (total, line) -> total + line.n_words) AS n_words",
    )


def _remove_lines_at(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(
            F.transform(remaining, lambda position: lines[position]), "\n"
        )

    return let(F.split("text", "\n"), join_remaining_lines)
