"""Alerts from the stream of run events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.compare import null_as_false
from terrace.jobs.inputs import InputTables
from terrace.operators.joins import balanced_join
from terrace.plans.runlog import STEP_END, STEP_FAIL, STEP_KEY, STEP_START, is_event
from terrace.sources.keyed import KeyedTable, UpsertTable
from terrace.sources.lake import Lake
from terrace.streaming.replay import replay
from terrace.streaming.sinks import refresh_affected_keys

ALERT_WINDOW = "1 hour"
ALERT_WINDOW_SLIDE = "30 minutes"
MIN_ALERT_FAILURES = 3

STALL_MINUTES = 30

_ALERT_KEY = ("pipeline_name", "window_start")
_STALL_KEY = (*STEP_KEY, "slot")


def track_failure_alerts(events: DataFrame, lake: Lake) -> DataFrame:
    """Maintain an alert per pipeline and one-hour sliding window with three or more failures."""
    window_start = F.window("logged_at", ALERT_WINDOW, ALERT_WINDOW_SLIDE)["start"]
    failures = events.filter(is_event(STEP_FAIL) & F.isnotnull("pipeline_name"))
    alerts = KeyedTable(lake, "alerts/repeated_failures", _ALERT_KEY, "window_start")
    return refresh_affected_keys(
        failures.select(*STEP_KEY, "logged_at", window_start.alias("window_start")),
        events=KeyedTable(lake, "state/step_failures", _ALERT_KEY, "window_start"),
        results=UpsertTable(alerts),
        compute=_build_failure_alerts,
    )


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Alert when a pipeline fails repeatedly within an hour, a sign that retries will not help."""
    run_log = InputTables(spark, data_dir)["run_log"]
    return replay(run_log, ["logged_at"], track_failure_alerts, Lake(spark, lake_dir))


def track_stalled_steps(events: DataFrame, lake: Lake) -> DataFrame:
    """Track step attempts that so far have no end or failure event within 30 minutes of starting.

    An attempt is listed from its start until its end event arrives, so page only on those whose
    `started_at` is more than 30 minutes ago.

    Events are bucketed into 30-minute tumbling windows (slots). An end event can only close attempts
    in its own slot or the previous one, so it is assigned to both. Each slot of a step can then be
    evaluated independently.
    """
    slot = F.col("own_slot")
    previous_slot = slot - timedelta(minutes=STALL_MINUTES)
    slots = F.when(is_event(STEP_START), F.array(slot)).otherwise(
        F.array(slot, previous_slot)
    )
    step_events = (
        events.dropna(subset=STEP_KEY)
        .filter(is_event(STEP_START, STEP_END, STEP_FAIL))
        .withColumn(
            "own_slot", F.window("logged_at", f"{STALL_MINUTES} minutes")["start"]
        )
        .select(
            *STEP_KEY,
            F.explode(slots).alias("slot"),
            "logged_at",
            is_event(STEP_START).alias("is_start"),
        )
    )
    attempts = KeyedTable(
        lake, "alerts/stalled_steps", [*_STALL_KEY, "started_at"], "slot"
    )
    stalled = refresh_affected_keys(
        step_events,
        events=KeyedTable(lake, "state/step_marks", _STALL_KEY, "slot"),
        results=UpsertTable(attempts),
        compute=_find_stalled_attempts,
    )
    return stalled.drop("slot")


def stream_stalled_steps(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Detect attempts that neither end nor fail within 30 minutes, e.g. after a crash or hang."""
    run_log = InputTables(spark, data_dir)["run_log"]
    return replay(run_log, ["logged_at"], track_stalled_steps, Lake(spark, lake_dir))


def _build_failure_alerts(failures: DataFrame) -> DataFrame:
    return (
        failures.distinct()
        .groupBy(*_ALERT_KEY)
        .agg(
            F.count("*").alias("failures"),
            F.min("logged_at").alias("first_failure_at"),
            F.max("logged_at").alias("last_failure_at"),
        )
        .filter(F.col("failures") >= MIN_ALERT_FAILURES)
    )


def _find_stalled_attempts(marks: DataFrame) -> DataFrame:
    """Return the attempts with no end or failure event within the timeout.

    Only the last end event in an attempt's slot and the first in the next slot need checking.
    Most slots have no start after their last end, so they have no stalled attempts and are
    filtered out before the join.
    """
    timeout = F.lit(timedelta(minutes=STALL_MINUTES))
    event_time = F.col("logged_at")
    is_start = F.col("is_start")
    in_slot = event_time < F.col("slot") + timeout
    open_slots = (
        marks.groupBy(*_STALL_KEY)
        .agg(
            F.max(F.when(is_start, event_time)).alias("last_start"),
            F.max(F.when(~is_start & in_slot, event_time)).alias("last_end"),
            F.min(F.when(~is_start & ~in_slot, event_time)).alias("next_end"),
        )
        .filter(
            F.isnotnull("last_start")
            & ~null_as_false(F.col("last_end") >= F.col("last_start"))
        )
    )
    ended_in_time = (F.col("last_end") >= event_time) | (
        F.col("next_end") <= event_time + timeout
    )
    return (
        balanced_join(marks.filter(is_start), open_slots, _STALL_KEY)
        .filter(~null_as_false(ended_in_time))
        .select(*_STALL_KEY, event_time.alias("started_at"))
        .distinct()
    )
