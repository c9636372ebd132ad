"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from terrace.jobs.estimates import summaries
from tests.support import row_multiset, duckdb_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(exact: int):
    return pytest.approx(exact, rel=0.03, abs=min(exact, 1))


def test_students_per_school(spark, data_dir):
    exact = duckdb_rows(
        data_dir,
        "SELECT school_key, count(*), count(DISTINCT student_key) FROM source_enrollments"
        " WHERE school_key IS NOT NULL GROUP BY 1 ORDER BY 1",
    )
    estimates = sorted(row_multiset(summaries.approx_school_students(spark, data_dir)))
    assert estimates == [
        (school, rows, approx_count(students)) for school, rows, students in exact
    ]


def test_daily_and_rolling_28_day_student_counts(spark, lake, data_dir):
    exact = duckdb_rows(
        data_dir,
        """
        SELECT night, count(DISTINCT student_key) FILTER (load_date = night),
            count(DISTINCT student_key)
        FROM (SELECT DISTINCT load_date AS night FROM source_enrollments)
        JOIN source_enrollments ON load_date BETWEEN night - 27 AND night GROUP BY 1 ORDER BY 1
        """,
    )
    for _ in range(2):
        estimates = sorted(
            row_multiset(summaries.approx_rolling_students(spark, data_dir, lake.root))
        )
        assert estimates == [
            (load_date, approx_count(daily), approx_count(rolling))
            for load_date, daily, rolling in exact
        ]


def test_duration_percentiles(spark, data_dir):
    durations = dict(
        duckdb_rows(
            data_dir,
            """
            SELECT step_name, list(duration_sec ORDER BY duration_sec) FROM run_log
            WHERE event_name = 'STEP_END' AND step_name IS NOT NULL
                AND isfinite(duration_sec) AND duration_sec >= 0 GROUP BY 1
            """,
        )
    )
    estimates = summaries.approx_duration_percentiles(spark, data_dir).collect()
    assert {row.step_name for row in estimates} == durations.keys()
    for step, count, *values in estimates:
        assert count == len(durations[step])
        for quantile, value in zip(summaries.DURATION_PERCENTILES.values(), values):
            min_rank = bisect_left(durations[step], value) + 1
            max_rank = bisect_right(durations[step], value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_hot_keys(spark, data_dir):
    ((total,),) = duckdb_rows(data_dir, "SELECT count(*) FROM source_enrollments")
    exact = {
        (column, value): count
        for column in summaries.JOIN_KEYS
        for value, count in duckdb_rows(
            data_dir,
            f"SELECT {column}::VARCHAR, count(*) FROM source_enrollments GROUP BY 1",
        )
        if value is not None
    }
    estimates = {
        row[:2]: row[2]
        for row in row_multiset(summaries.approx_hot_keys(spark, data_dir))
    }
    assert estimates.keys() >= {
        key for key, count in exact.items() if count >= 0.01 * total
    }
    for key, estimate in estimates.items():
        assert exact[key] >= 0.005 * total >= abs(estimate - exact[key])
