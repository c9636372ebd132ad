"""Dashboard aggregates: totals, headcounts, school transfers and status transitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import ColumnOrName
from terrace.functions.dates import seconds_between
from terrace.functions.text import code_word
from terrace.jobs.inputs import CHANGE_ORDER, ENROLLMENT_KEY, InputTables
from terrace.operators.joins import balanced_join
from terrace.operators.periods import merge_periods
from terrace.operators.scd import join_snapshots
from terrace.operators.sequences import (
    collapse_consecutive_runs,
    with_bounded_window_columns,
)
from terrace.sources.lake import Lake
from terrace.sources.workspace import materialize


def district_enrollment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments and distinct students per school, per district and overall.

    Student counts are not additive: a student enrolled in two schools counts once at higher
    levels. `level` distinguishes subtotal rows from groups with a null school or district.
    """
    inputs = InputTables(spark, data_dir)
    enrollments = inputs.latest("source_enrollments", "school_key", "student_key")
    districts = inputs.latest("source_schools", "district_id").toDF(
        "school_key", "district_id"
    )
    level = (
        F.when(F.grouping("district_id") == 1, "total")
        .when(F.grouping("school_key") == 1, "district")
        .otherwise("school")
    )
    return (
        balanced_join(enrollments, districts, "school_key", "left")
        .rollup("district_id", "school_key")
        .agg(
            level.alias("level"),
            F.count("*").alias("enrollments"),
            F.count_distinct("student_key").alias("students"),
        )
        .select("level", "district_id", "school_key", "enrollments", "students")
    )


def school_monthly_headcount(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_census: date = date(2023, 9, 1),
    last_census: date = date(2025, 6, 1),
) -> DataFrame:
    """Write total and new student counts per school as of the first day of each month.

    Each student's enrollment periods are merged into ranges of consecutive census months. Identical
    ranges are aggregated before being exploded into months, which avoids generating a row per
    student per month.
    """
    keys = ["school_id", "student_usi"]
    first_month = _month_index(F.lit(first_census))
    last_month = _month_index(F.lit(last_census))
    periods = (
        InputTables(spark, data_dir)["school_associations"]
        .dropna(subset=[*keys, "entry_date"])
        .select(
            *keys,
            F.greatest(
                _month_index(F.date_sub("entry_date", 1)) + 1, first_month
            ).alias("since"),
            F.least(_month_index("exit_date"), last_month).alias("until"),
        )
        .filter("since <= until")
    )
    new_student_count = F.sum(F.expr("IF(month = period_start, count, 0)"))
    headcounts = (
        merge_periods(periods, keys, "since", "until", max_gap=1)
        .groupBy("school_id", "period_start", "period_end")
        .count()
        .withColumn("month", F.explode(F.sequence("period_start", "period_end")))
        .groupBy("school_id", "month")
        .agg(
            F.expr("make_date(month DIV 12, month % 12 + 1, 1) AS census_date"),
            F.sum("count").alias("students"),
            F.when(F.col("month") > first_month, new_student_count).alias(
                "new_students"
            ),
        )
        .drop("month")
    )
    return Lake(spark, lake_dir).store("gold/fact_school_headcount", headcounts)


def school_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers per school pair, with each pair's share of the origin school's transfers."""
    entries = InputTables(spark, data_dir)["school_associations"].select(
        "student_usi", "entry_date", F.col("school_id").alias("to_school_id")
    )
    with_previous_school = with_bounded_window_columns(
        entries.dropna(),
        keys=["student_usi"],
        order=["entry_date", "to_school_id"],
        columns=lambda window: {"from_school_id": F.lag("to_school_id").over(window)},
        before=1,
    )
    transfers = materialize(
        with_previous_school.filter("from_school_id != to_school_id")
        .groupBy("from_school_id", "to_school_id")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("student_usi").alias("students"),
        )
    )
    origin_totals = transfers.groupBy("from_school_id").agg(
        F.sum("moves").alias("departures")
    )
    return balanced_join(transfers, origin_totals, "from_school_id").selectExpr(
        *transfers.columns, "moves / departures AS share"
    )


def school_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year retention per school as `stayed`, `moved` and `gone` student counts.

    `gone` includes both graduates and withdrawals. In the last year of data, all students count as
    `gone`.
    """
    cohorts = materialize(
        InputTables(spark, data_dir)["school_associations"]
        .selectExpr("student_usi", "bigint(school_year) AS year", "school_id")
        .dropna()
        .distinct()
    )
    next_year = cohorts.withColumn("year", F.col("year") - 1)
    same_school = next_year.withColumn("stays", F.lit(True))
    any_school = (
        next_year.drop("school_id").distinct().withColumn("goes_on", F.lit(True))
    )
    with_retention_flag = cohorts.join(same_school, cohorts.columns, "left")
    return (
        balanced_join(with_retention_flag, any_school, ["student_usi", "year"], "left")
        .groupBy("school_id", F.col("year").cast("int").alias("school_year"))
        .agg(
            F.expr("count(*) AS students"),
            F.expr("count(stays) AS stayed"),
            F.expr("count(goes_on) - count(stays) AS moved"),
            F.expr("count(*) - count(goes_on) AS gone"),
        )
    )


def enrollment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollment status transitions and compute the mean hours spent in the prior status.

    Consecutive changes with the same status, ignoring case and padding, collapse into one period.
    """
    changes = (
        InputTables(spark, data_dir)
        .keyed("source_enrollments")
        .select(
            *ENROLLMENT_KEY,
            *CHANGE_ORDER,
            code_word("enrollment_status").alias("status"),
        )
        .dropna(subset="status")
    )
    duration_hours = (
        seconds_between("modified_at", "next_run.modified_at").cast("double") / 3600
    )
    return (
        collapse_consecutive_runs(changes, ENROLLMENT_KEY, CHANGE_ORDER, ["status"])
        .filter("next_run IS NOT NULL")
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next_run.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(*ENROLLMENT_KEY).alias("enrollments"),
            F.avg(duration_hours).alias("mean_hours"),
        )
    )


def gold_summary_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh enrollment counts per school and status, and report the deltas.

    The merged table is never built or re-aggregated: each changed enrollment decrements its old
    group and increments its new one. Existing enrollments keep their original school.
    """
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    keys = ["school_key", "enrollment_status"]
    table_name = "gold/enrollment_summary"
    target = inputs["target_enrollments"].select(*ENROLLMENT_KEY, *keys)
    before = lake.store(
        table_name, target.groupBy(*keys).agg(F.count("*").alias("enrollments"))
    )

    deltas = (
        join_snapshots(
            target, inputs.latest("source_enrollments", *keys), ENROLLMENT_KEY, "right"
        )
        .filter("old IS NULL OR NOT old.enrollment_status <=> new.enrollment_status")
        .selectExpr(
            "old IS NULL AS is_new",
            "coalesce(old, new).school_key AS school_key",
            "stack(2, new.enrollment_status, 1, 0, old.enrollment_status, 0, 1)"
            " AS (enrollment_status, moved_in, moved_out)",
        )
        .filter("moved_in = 1 OR NOT is_new")
    )
    refreshed = lake.store(
        "gold/enrollment_summary_moves",
        before.selectExpr(
            *keys, "enrollments AS count_before", "0 AS moved_in", "0 AS moved_out"
        )
        .union(deltas.selectExpr(*keys, "0", "moved_in", "moved_out"))
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("count_before", "moved_in", "moved_out")
            )
        )
        .withColumn("count_after", F.expr("count_before + moved_in - moved_out")),
    )
    after = refreshed.filter("count_after > 0").selectExpr(
        *keys, "count_after AS enrollments"
    )
    lake.store(table_name, after)
    return refreshed


def _month_index(date_column: ColumnOrName) -> Column:
    return F.year(date_column) * 12 + F.month(date_column) - 1
