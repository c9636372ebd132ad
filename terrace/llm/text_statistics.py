"""Per-document statistics for flagging short or repetitive text. Uses no Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.columns import WORD_PATTERN, let, text_or_empty, with_struct_fields

SYMBOL_PATTERN = "[#*$%&|<>]"


def with_text_statistics(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    ngram_size: int = 8,
) -> DataFrame:
    """Add five counts and a failure flag. Words are split on ASCII whitespace; null text has none.

    - `n_words` and `word_chars`: the number of words and of code points in them
    - `n_symbols`: markup or decorative characters
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line
    - `n_repeat_words`: words covered by any n-gram of `ngram_size` words that occurs more than once
    - `base_failed`: fewer than `min_words` words, or over `max_repeat_percent` of them repeated
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(words: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, ngram_size),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    return with_struct_fields(
        docs, let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_stats)
    ).withColumn(
        "base_failed",
        (n_words < min_words) | (100 * n_repeated > max_repeat_percent * n_words),
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count words in repeated n-grams, skipping the sort when all n-gram hashes are distinct."""
    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size))
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, ngram_size)).alias("words"),
            start.alias("start"),
        ),
    )
    n_covered = let(
        let(F.sort_array(ngrams), _find_repeated_ngram_starts),
        lambda repeat_starts: _count_covered_positions(repeat_starts, ngram_size),
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(n_covered)
    )


def _find_repeated_ngram_starts(sorted_runs: Column) -> Column:
    def equals_neighbour(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(sorted_runs, index - 1)
        next_ngram = F.get(sorted_runs, index + 1)
        return (ngram["words"] == prev_ngram["words"]) | (
            ngram["words"] == next_ngram["words"]
        )

    return F.sort_array(F.filter(sorted_runs, equals_neighbour)["start"])


def _count_covered_positions(starts: Column, ngram_size: int) -> Column:
    """Count the distinct positions covered by the n-grams at `starts`, which must be ascending."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            F.lit(ngram_size), start - F.get(starts, index - 1)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
