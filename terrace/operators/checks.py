"""Data quality checks that compute a table metric and compare it with an expected value."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from terrace.functions.compare import (
    LIST_OPERATORS,
    OPERATORS,
    any_of,
    evaluate_comparison,
)


@dataclass(frozen=True)
class Check:
    """A data quality check that passes if `measure <operator> expected` is true.

    `measure` is an aggregate expression, or a function that takes the table and returns a query
    whose first column is the value. A null value or empty result fails the check; multiple rows
    raise an error.
    """

    name: str
    measure: Column | Callable[[DataFrame], DataFrame]
    operator: str = "=="
    expected: Any = 0

    def __post_init__(self) -> None:
        validate_expectation(self.name, self.operator, self.expected)


def validate_expectation(name: str, operator: str, expected: Any) -> None:
    """Raise `ValueError` for an unknown operator or a scalar/list mismatch with `expected`."""
    if operator not in OPERATORS:
        raise ValueError(f"check {name!r} has the unknown operator {operator!r}")
    is_list = isinstance(expected, Collection) and not isinstance(expected, str)
    if is_list != (operator in LIST_OPERATORS):
        raise ValueError(f"check {name!r} cannot test {operator} {expected!r}")


class ChecksFailedError(ValueError):
    """Raised when checks fail. `failures` holds the report rows of all failed checks."""

    def __init__(self, subject: str, failures: Sequence[Row]):
        self.failures = failures
        details = "; ".join(
            f"{row.check_name} is {row.observed}, expected {row.expectation}"
            for row in failures
        )
        super().__init__(f"checks failed for {subject}: {details}")


def build_check_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: `check_name`, `observed` (as a string), `expectation` and `passed`.

    All aggregates share a single table scan. Other measures become scalar subqueries in the same
    plan, which Spark runs concurrently. If there are no aggregates, only the subqueries read data.
    """
    aggregates = []
    metric_columns = []
    for index, check in enumerate(checks):
        name = f"_value_{index}"
        if isinstance(check.measure, Column):
            aggregates.append(check.measure.alias(name))
            metric_columns.append(F.col(name))
        else:
            query = check.measure(df)
            metric_columns.append(query.select(query[0]).scalar().alias(name))
    single_row_df = (
        df.agg(*aggregates) if aggregates else df.sparkSession.sql("SELECT 1")
    )
    metrics_df = single_row_df.select(*metric_columns)
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.col(name).cast("string").alias("observed"),
            F.lit(f"{check.operator} {check.expected!r}").alias("expectation"),
            evaluate_comparison(F.col(name), check.operator, check.expected).alias(
                "passed"
            ),
        )
        for check, name in zip(checks, metrics_df.columns)
    ]
    return metrics_df.select(F.inline(F.array(*results)))


def enforce_checks(df: DataFrame, checks: Sequence[Check], subject: str) -> None:
    """Run all checks and raise `ChecksFailedError` if any fail."""
    if checks:
        raise_on_failures(build_check_report(df, checks), subject)


def raise_on_failures(report: DataFrame, subject: str) -> None:
    """Raise `ChecksFailedError` if a report from `build_check_report` contains a failed check."""
    if failures := [row for row in report.collect() if not row.passed]:
        raise ChecksFailedError(subject, failures)


def row_count(operator: str, expected: int) -> Check:
    return Check("row_count", F.count("*"), operator, expected)


def has_rows() -> Check:
    """Check that the table has at least one row, to guard against an empty load."""
    return row_count(">", 0)


def no_rows_where(name: str, condition: Column) -> Check:
    """Check that no row matches the condition. Rows for which it is null pass."""
    return Check(name, F.count_if(condition))


def not_null(*columns: str) -> Check:
    return no_rows_where(f"nulls({', '.join(columns)})", any_of(map(F.isnull, columns)))


def dates_in_order(start: str, end: str, strict: bool = False) -> Check:
    """Check that `start` is not after `end`. Null dates pass, as do equal dates unless `strict`."""
    out_of_order = F.col(start) >= F.col(end) if strict else F.col(start) > F.col(end)
    return no_rows_where(f"dates_out_of_order({start}, {end})", out_of_order)


def no_groups_where(name: str, keys: Sequence[str], condition: Column) -> Check:
    """Check that no group matches the aggregate condition when grouping by `keys`."""
    return Check(name, lambda df: _count_violating_groups(df, keys, condition))


def unique(*keys: str) -> Check:
    return no_groups_where(f"repeated_keys({', '.join(keys)})", keys, F.count("*") > 1)


def foreign_key_exists(parent_df: DataFrame, *keys: str) -> Check:
    """Check referential integrity against same-named parent columns, skipping keys with any null."""

    def count_orphan_keys(df: DataFrame) -> DataFrame:
        foreign_keys = df.select(*keys).dropna().distinct()
        return (
            foreign_keys.join(
                parent_df.select(*keys).distinct(), list(keys), "left_anti"
            )
            .groupBy()
            .count()
        )

    return Check(f"orphan_keys({', '.join(keys)})", count_orphan_keys)


def one_current_version(*keys: str) -> Check:
    current_count = F.count_if(F.col("current_flag") == 1)
    return no_groups_where("keys_without_one_current_version", keys, current_count != 1)


def contiguous_versions(*keys: str) -> Check:
    """Check that each key's versions have no gaps or overlaps, and that the last is open-ended.

    This holds if and only if no range is empty, one is open-ended, and every boundary date has
    exactly one start and at most one end. Counting boundaries avoids a sort, and a key's rows do
    not have to fit in a single task.
    """

    def count_invalid_boundaries(df: DataFrame) -> DataFrame:
        boundaries = df.select(
            *keys,
            F.expr("end_date <= start_date AS is_empty"),
            F.expr("stack(2, start_date, 1, 0, end_date, 0, 1) AS (day, starts, ends)"),
        )
        condition = "bool_or(is_empty) OR sum(ends) > 1 OR (day IS NOT NULL AND sum(starts) != 1)"
        return _count_violating_groups(boundaries, [*keys, "day"], F.expr(condition))

    return Check("version_gaps_and_overlaps", count_invalid_boundaries)


def _count_violating_groups(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(condition.alias("_fault")).agg(F.count_if("_fault"))
