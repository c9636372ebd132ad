"""Consistency audits for records that are individually valid but contradict each other."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.dates import to_calendar_date
from terrace.jobs.bronze.landing import filter_enrollment_load_events
from terrace.jobs.inputs import FEED_KEYS, InputTables
from terrace.operators.latest import get_latest_per_key
from terrace.operators.periods import merge_periods
from terrace.plans.runlog import STEP_END, is_event


def dq_logged_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each enrollment batch's latest logged row count with its stored row count.

    The status is 'matched' or 'mismatched', 'unlogged' if no count was logged, or 'lost' if a
    positive count was logged but no rows are stored.
    """
    inputs = InputTables(spark, data_dir)
    end_events = filter_enrollment_load_events(inputs["run_log"]).filter(
        is_event(STEP_END)
    )
    counts = end_events.selectExpr(
        "batch_id", "logged_at", "row_count AS logged_rows"
    ).dropna()
    logged = get_latest_per_key(counts, ["batch_id"], ["logged_at"], ["logged_rows"])
    stored = (
        inputs["source_enrollments"]
        .groupBy("batch_id")
        .agg(F.expr("count(*) AS stored_rows"))
    )
    status = (
        F.when(F.isnull("logged_rows"), "unlogged")
        .when(F.expr("logged_rows = stored_rows"), "matched")
        .when(F.expr("stored_rows = 0 AND logged_rows > 0"), "lost")
        .otherwise("mismatched")
    )
    joined = stored.join(logged, "batch_id", "full").fillna(0, "stored_rows")
    return joined.withColumn("status", status)


def dq_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's cumulative distribution of arrival delay, in days from change to load.

    Use this to decide when a day's figures are final and how far back to restate.
    """
    inputs = InputTables(spark, data_dir)
    delay = F.datediff("load_date", to_calendar_date("modified_at")).alias("delay_days")
    delays = (
        inputs[name].select(F.lit(name).alias("table_name"), delay)
        for name in FEED_KEYS
    )
    by_feed = Window.partitionBy("table_name")
    cumulative_share = F.sum("row_count").over(by_feed.orderBy("delay_days")) / F.sum(
        "row_count"
    ).over(by_feed)
    return (
        reduce(DataFrame.union, delays)
        .groupBy("table_name", "delay_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn("share_arrived", cumulative_share)
    )


def dq_concurrent_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a student is enrolled at multiple schools, causing duplicate funding.

    Uses a sweep line to avoid pairwise comparisons. Associations are merged into periods per student
    and school. Each period increments a running count when it starts and decrements it the day after
    it ends, and ranges with a count above one are returned.
    """
    associations = (
        InputTables(spark, data_dir)["school_associations"]
        .dropna(subset=["student_usi", "school_id", "entry_date"])
        .filter("exit_date IS NULL OR exit_date >= entry_date")
    )
    by_day = Window.partitionBy("student_usi").orderBy("first_day")
    return (
        merge_periods(
            associations,
            ["student_usi", "school_id"],
            "entry_date",
            "exit_date",
            max_gap=1,
        )
        .selectExpr("student_usi", "stack(2, period_start, 1, period_end + 1, -1)")
        .toDF("student_usi", "first_day", "change")
        .dropna()
        .groupBy("student_usi", "first_day")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .select(
            "student_usi",
            "first_day",
            F.date_sub(F.lead("first_day").over(by_day), 1).alias("last_day"),
            F.sum("change").over(by_day).alias("schools"),
        )
        .filter("schools > 1")
    )
