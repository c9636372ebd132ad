from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from terrace.llm.line_frequency import LineLimits, remove_frequent_lines
from terrace.llm.text_statistics import with_text_statistics
from terrace.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    split_words,
)
from tests.support import row_multiset, create_df, get_physical_plan, recorded_writes

LIMITS = LineLimits(max_host_documents=2, max_corpus_documents=4, min_words_left=2)
REPETITIVE_TEXT = st.lists(
    st.sampled_from(["a ", "a ", "a ", "b\t", "é#\n", "\n"]), max_size=60
)


def reference_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def run_line_removal(spark, rows):
    docs = with_clashing_columns(
        create_df(spark, "doc_id long, source string, text string", rows)
    )
    return row_multiset(
        remove_frequent_lines(docs, limits=LIMITS).select(
            "doc_id", "clean_text", "kept"
        )
    )


@given(texts=st.lists(REPETITIVE_TEXT.map("".join), min_size=20, max_size=20))
def test_text_statistics_match_reference_implementation(spark, texts):
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "a " * 8, "a " * 9]))
    assert row_multiset(with_text_statistics(documents(spark, rows))) == row_multiset(
        (doc_id, text, *reference_text_stats(text)) for doc_id, text in rows
    )


def test_line_over_host_limit_is_removed_only_from_that_host(spark):
    rows = [
        (1, None, "Page 1 of 9\nfirst own words\n\nmore"),
        (2, None, "second own words\nPAGE 22 of 90!"),
        (3, None, "page 3  of 9\npage 4 of 9\nlittle left"),
        (4, "b", "Page 1 of 9\nfourth own words"),
    ]
    assert run_line_removal(spark, rows) == row_multiset(
        [
            (1, "first own words\n\nmore", True),
            (2, "second own words", True),
            (3, "little left", False),
            (4, "Page 1 of 9\nfourth own words", True),
        ]
    )


def test_line_over_corpus_limit_is_removed_from_all_hosts(spark):
    rows = [(n, host, f"text of {host}\nShare this") for n, host in enumerate("abcde")]
    assert run_line_removal(spark, rows) == row_multiset(
        (n, f"text of {host}", True) for n, host, _ in rows
    )


def test_duplicate_lines_and_rows_count_as_one_document(spark):
    text = "the refrain\nthe refrain\nthe refrain"
    rows = [*[(1, "a", text)] * 3, (None, "a", text), (2, "a", None), (3, "a", "")]
    assert run_line_removal(spark, rows) == row_multiset(
        (doc_id, doc_text, bool(doc_text)) for doc_id, _, doc_text in rows
    )


def test_distinct_count_runs_once_and_only_for_frequent_lines(spark):
    rows = [
        (n, "a", f"own {'x' * n}\nmore {'y' * n}" + "\nShare" * (n < 3))
        for n in range(30)
    ]
    docs = create_df(spark, "doc_id long, source string, text string", rows)
    with recorded_writes() as writes:
        result_df = remove_frequent_lines(docs, limits=LIMITS)
    assert row_multiset(
        result_df.filter("n_lines_removed = 1").select("doc_id")
    ) == row_multiset([(0,), (1,), (2,)])
    assert "count(distinct" not in get_physical_plan(result_df)
    assert [write.row_count for write in writes if "count(distinct" in write.plan] == [
        1
    ]


@pytest.mark.parametrize(
    ("host_limit", "corpus_limit", "broadcast"), [(2, 9, "-1"), (9, 2, "10m")]
)
def test_stricter_limit_is_exact_with_nulls_and_duplicates(
    spark, host_limit, corpus_limit, broadcast
):
    expected = [
        (None, "thrice\ntwice", "twice"),
        (1, "thrice\nown", "own"),
        *[(1, "thrice\ntwice\ntwice", "twice\ntwice")] * 2,
        (2, None, None),
        (3, "", ""),
    ]
    rows = [(doc_id, None, text) for doc_id, text, _ in expected]
    docs = create_df(spark, "doc_id long, source string, text string", rows)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        result_df = remove_frequent_lines(
            docs, limits=LineLimits(host_limit, corpus_limit)
        )
        assert row_multiset(
            result_df.select("doc_id", "text", "clean_text")
        ) == row_multiset(expected)


def test_handles_empty_corpus_and_no_frequent_lines(spark):
    assert run_line_removal(spark, []) == row_multiset([])
    assert run_line_removal(spark, [(1, "a", "own words")]) == row_multiset(
        [(1, "own words", True)]
    )
