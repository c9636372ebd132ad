"""Approximate distinct counts, percentiles and hot keys. Jobs shuffle sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.parsing import finite
from terrace.jobs.inputs import InputTables
from terrace.operators.sketches import (
    distinct_sketch,
    find_frequent_values,
    estimate_rolling_distinct,
)
from terrace.plans.nightly import iter_pending_runs
from terrace.plans.runlog import STEP_END, is_event
from terrace.sources.lake import Lake

DURATION_PERCENTILES = {"p50_sec": 0.5, "p95_sec": 0.95, "p99_sec": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

JOIN_KEYS = ("school_key", "student_key", "enrollment_key")


def approx_school_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct students per school, to within about 1%."""
    return (
        InputTables(spark, data_dir)["source_enrollments"]
        .filter("school_key IS NOT NULL")
        .groupBy("school_key")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(distinct_sketch("student_key")).alias(
                "approx_students"
            ),
        )
    )


def approx_rolling_students(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate daily and rolling 28-day counts of distinct students with enrollment changes.

    Each load date is read once and stored as a sketch. Estimates use only the sketches, so later
    runs read only new load dates.
    """
    feed = InputTables(spark, data_dir)["source_enrollments"]
    sketch_table = Lake(spark, lake_dir).table("gold/nightly_student_sketches")
    student_sketch = distinct_sketch("student_key").alias("students")
    for load_marker, date_filter in iter_pending_runs(feed, sketch_table):
        sketch_table.append(
            feed.filter(date_filter).groupBy("load_date").agg(student_sketch),
            load=load_marker,
        )
    estimates = estimate_rolling_distinct(
        sketch_table.read(), "load_date", "students", days=28
    )
    return estimates.toDF("load_date", "students_1d", "students_28d")


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations of each step, as a basis for timeouts and SLAs."""
    percentiles = F.percentile_approx(
        "duration_sec", list(DURATION_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        InputTables(spark, data_dir)["run_log"]
        .filter(
            is_event(STEP_END)
            & F.isnotnull("step_name")
            & (finite("duration_sec") >= 0)
        )
        .groupBy("step_name")
        .agg(
            F.count("*").alias("executions"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(DURATION_PERCENTILES)
            ),
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys that make up at least `share` of the enrollment feed and could skew joins."""
    return find_frequent_values(
        InputTables(spark, data_dir)["source_enrollments"], JOIN_KEYS, share
    )
