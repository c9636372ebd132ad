"""Tables maintained incrementally from the enrollment and school change streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.dates import to_calendar_date
from terrace.jobs.inputs import (
    CHANGE_ORDER,
    ENROLLMENT_KEY,
    ENROLLMENT_OWNER,
    ENROLLMENT_STATE,
    LOAD_ORDER,
    SCHOOL_STATE,
    InputTables,
    starts_after_graduation,
)
from terrace.operators.joins import salted_lookup_join
from terrace.operators.latest import get_latest_per_key
from terrace.operators.sequences import collapse_consecutive_runs
from terrace.sources.keyed import KeyedTable, UpsertTable
from terrace.sources.lake import Lake
from terrace.streaming.replay import replay
from terrace.streaming.sinks import (
    append_transformed,
    append_deduplicated,
    maintain_periods,
    maintain_totals,
    refresh_affected_keys,
    upsert_latest,
)

LATE_AFTER_DAYS = 2
# Alert when more than 1 / TOLERANCE_DENOMINATOR of a day's rows fail the same check.
TOLERANCE_DENOMINATOR = 10

BURST_GAP = timedelta(minutes=60)
MIN_BURST_CHANGES = 3


def land_unique_changes(changes: DataFrame, lake: Lake) -> DataFrame:
    """Append changes to bronze, deduplicated by `change_id`.

    A duplicate has the same `load_date` as its original, so only that week is scanned for it.
    """
    bronze = KeyedTable(lake, "bronze/enrollment_changes", ["change_id"], "load_date")
    return append_deduplicated(changes, bronze)


def stream_change_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered rows in the enrollment change stream before writing to bronze."""
    feed = InputTables(spark, data_dir)["source_enrollments"]
    return replay(feed, LOAD_ORDER, land_unique_changes, Lake(spark, lake_dir)).select(
        "change_id", "enrollment_key", "enrollment_status", "modified_at", "batch_id"
    )


def track_current_enrollments(changes: DataFrame, lake: Lake) -> DataFrame:
    """Upsert each enrollment's latest change. Changes with a null key are stored as rejects."""
    return upsert_latest(
        changes,
        UpsertTable(
            KeyedTable(lake, "current/live_enrollments", ENROLLMENT_KEY), CHANGE_ORDER
        ),
        columns=["change_id", *ENROLLMENT_OWNER, *ENROLLMENT_STATE, "modified_at"],
        rejects=lake.table("rejects/live_enrollments"),
    )


def stream_enrollment_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain the current enrollments from a stream whose changes may arrive out of order."""
    feed = InputTables(spark, data_dir)["source_enrollments"]
    return replay(feed, LOAD_ORDER, track_current_enrollments, Lake(spark, lake_dir))


def track_school_history(changes: DataFrame, lake: Lake) -> DataFrame:
    """Maintain SCD Type 2 history of each school's name and address, versioned by change time."""
    keys = ["school_id"]
    return refresh_affected_keys(
        changes.dropna(subset=keys).select(*keys, *CHANGE_ORDER, *SCHOOL_STATE),
        events=KeyedTable(lake, "state/school_changes", keys),
        results=UpsertTable(
            KeyedTable(lake, "history/live_schools", [*keys, "valid_from"])
        ),
        compute=_build_school_versions,
    )


def stream_school_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain school history from a stream, applying late-arriving changes in event-time order."""
    feed = InputTables(spark, data_dir)["source_schools"]
    return replay(feed, LOAD_ORDER, track_school_history, Lake(spark, lake_dir))


def track_change_bursts(changes: DataFrame, lake: Lake) -> DataFrame:
    """Track bursts of three or more changes to an enrollment, sessionized with a one-hour gap."""
    sessions = maintain_periods(
        changes.dropna(subset=ENROLLMENT_KEY).select(*ENROLLMENT_KEY, *CHANGE_ORDER),
        keys=list(ENROLLMENT_KEY),
        max_gap=BURST_GAP,
        seen=KeyedTable(
            lake, "state/enrollment_change_times", ["change_id"], "modified_at"
        ),
        name="quality/change_bursts",
    )
    bursts = sessions.toDF(
        *ENROLLMENT_KEY, "first_change_at", "last_change_at", "changes"
    )
    return bursts.filter(F.col("changes") >= MIN_BURST_CHANGES)


def stream_change_bursts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Detect enrollments updated in quick succession, e.g. by systems overwriting each other."""
    feed = InputTables(spark, data_dir)["source_enrollments"].select(
        *ENROLLMENT_KEY, *LOAD_ORDER
    )
    return replay(feed, LOAD_ORDER, track_change_bursts, Lake(spark, lake_dir))


def track_daily_quality(changes: DataFrame, lake: Lake) -> DataFrame:
    """Maintain counts of invalid and late-arriving changes per change date."""
    totals = (
        changes.withColumn("change_date", to_calendar_date("modified_at"))
        .groupBy("change_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("enrollment_key")).alias("null_keys"),
            F.count_if(F.isnull("enrollment_status")).alias("null_statuses"),
            F.count_if(starts_after_graduation()).alias("bad_dates"),
            F.count_if(F.datediff("load_date", "change_date") > LATE_AFTER_DAYS).alias(
                "late_rows"
            ),
        )
    )
    max_violations = F.greatest("null_keys", "null_statuses", "bad_dates")
    flagged = totals.withColumn(
        "alert", max_violations * TOLERANCE_DENOMINATOR > F.col("row_count")
    )
    return maintain_totals(flagged, lake.table("quality/daily_enrollment_counts"))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain daily quality metrics for the enrollment stream and flag days over the threshold."""
    feed = InputTables(spark, data_dir)["source_enrollments"].drop(
        *ENROLLMENT_OWNER, "remark"
    )
    return replay(feed, LOAD_ORDER, track_daily_quality, Lake(spark, lake_dir))


def land_resolved_changes(
    changes: DataFrame, lake: Lake, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Append each change with its student's surrogate key and its school's current version."""
    student_ids = students.select("student_key", "dim_student_id")
    school_versions = (
        schools.filter("current_flag = 1")
        .groupBy("school_key")
        .agg(F.max("version_id").alias("school_version_id"))
    )
    dimensions = {"student_key": student_ids, "school_key": school_versions}

    def resolve_keys(batch_df: DataFrame) -> DataFrame:
        return salted_lookup_join(batch_df, dimensions).selectExpr(
            "change_id",
            "enrollment_key",
            "dim_student_id",
            "school_version_id",
            "dim_student_id IS NOT NULL AND school_version_id IS NOT NULL AS resolved",
        )

    return append_transformed(
        changes, resolve_keys, lake.table("gold/resolved_enrollment_changes")
    )


def stream_fact_enrich(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich streaming enrollment changes with surrogate keys from the stored dimensions."""
    inputs = InputTables(spark, data_dir)
    students = inputs["target_students"]
    schools = inputs["target_schools"]

    def resolve_changes(changes: DataFrame, lake: Lake) -> DataFrame:
        return land_resolved_changes(changes, lake, students, schools)

    feed = inputs["source_enrollments"].select(
        *ENROLLMENT_KEY, *ENROLLMENT_OWNER, *LOAD_ORDER
    )
    return replay(feed, LOAD_ORDER, resolve_changes, Lake(spark, lake_dir))


def _build_school_versions(changes: DataFrame) -> DataFrame:
    states = get_latest_per_key(
        changes, ["school_id", "modified_at"], ["change_id"], SCHOOL_STATE
    )
    return collapse_consecutive_runs(
        states, ["school_id"], ["modified_at"], SCHOOL_STATE
    ).selectExpr(
        "school_id",
        "modified_at AS valid_from",
        "next_run.modified_at AS valid_to",
        *SCHOOL_STATE,
        "int(next_run IS NULL) AS current_flag",
    )
