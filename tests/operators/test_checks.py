from datetime import date

import pytest
from pyspark.sql import functions as F

from terrace.operators import checks
from terrace.operators.checks import (
    Check,
    ChecksFailedError,
    build_check_report,
    enforce_checks,
)
from tests.support import row_multiset, create_df


@pytest.fixture
def rows(spark):
    early, late = date(2024, 1, 1), date(2024, 1, 2)
    values = [(1, early, late), (1, late, late), (2, late, early), (None, None, early)]
    return create_df(spark, "key int, starts date, ends date", values)


def run_check(df, check):
    return tuple(build_check_report(df, [check]).select("observed", "passed").first())


def test_checks_report_observed_count_and_status(spark, rows):
    assert run_check(rows, checks.has_rows()) == ("4", True)
    assert run_check(rows, checks.not_null("key", "starts")) == ("1", False)
    assert run_check(rows, checks.unique("key")) == ("1", False)
    assert run_check(rows, checks.unique("key", "starts")) == ("0", True)
    assert run_check(rows, checks.dates_in_order("starts", "ends")) == ("1", False)
    assert run_check(rows, checks.dates_in_order("starts", "ends", strict=True)) == (
        "2",
        False,
    )
    assert run_check(
        rows, checks.foreign_key_exists(create_df(spark, "key int", [(1,)]), "key")
    ) == ("1", False)


def test_empty_table_fails_row_count_and_passes_uniqueness(rows):
    report_df = build_check_report(
        rows.limit(0), [checks.has_rows(), checks.unique("key")]
    )
    assert row_multiset(report_df.select("check_name", "passed")) == row_multiset(
        [("row_count", False), ("repeated_keys(key)", True)]
    )


def test_enforce_checks_reports_all_failures(rows):
    with pytest.raises(ChecksFailedError, match="checks failed for pupils") as exc_info:
        enforce_checks(
            rows,
            [checks.not_null("key"), checks.has_rows(), checks.unique("key")],
            "pupils",
        )
    assert [row.check_name for row in exc_info.value.failures] == [
        "nulls(key)",
        "repeated_keys(key)",
    ]


@pytest.mark.parametrize(("operator", "expected"), [("=>", 0), ("in", 1), ("==", [1])])
def test_invalid_check_raises_on_construction(spark, operator, expected):
    with pytest.raises(ValueError, match="check 'size'"):
        Check("size", F.count("*"), operator, expected)


@pytest.mark.parametrize(
    ("ranges", "passed"),
    [
        ([(1, 3), (3, 5), (5, None)], True),
        ([(1, 2), (3, None)], False),
        ([(1, 4), (3, None)], False),
        ([(1, 5), (3, 5), (5, None)], False),
        ([(1, None), (3, None)], False),
        ([(1, 3), (3, 5)], False),
        ([(1, None), (3, 3)], False),
        ([(1, None), (3, 5), (5, 3)], False),
    ],
)
def test_contiguous_versions(spark, ranges, passed):
    history_df = create_df(
        spark, "key int, start_date int, end_date int", [(1, *pair) for pair in ranges]
    )
    assert run_check(history_df, checks.contiguous_versions("key"))[1] is passed
