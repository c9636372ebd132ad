"""Jobs that backfill, restate and repair SCD Type 2 histories."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.dates import to_calendar_date
from terrace.jobs.inputs import (
    CHANGE_ORDER,
    ENROLLMENT_KEY,
    ENROLLMENT_OWNER,
    ENROLLMENT_STATE,
    SCHOOL_STATE,
    InputTables,
)
from terrace.operators import checks
from terrace.operators.scd import (
    VERSION_COLUMNS,
    build_scd2_history,
    classify_change,
    join_snapshots,
)
from terrace.sources.lake import Lake
from terrace.sources.workspace import materialize


def enrollment_history_backfill(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the full enrollment history, dating each version by the event time of its change.

    A single pass is equivalent to replaying a merge for every past day. The history is published
    only if it has one current version per enrollment and no gaps or overlaps.
    """
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    lake.store("rejects/history/enrollments", inputs.keyless("source_enrollments"))
    return lake.store(
        "history/enrollments",
        _build_enrollment_history(
            inputs.keyed("source_enrollments"), ENROLLMENT_STATE, ENROLLMENT_OWNER
        ),
        [
            checks.one_current_version(*ENROLLMENT_KEY),
            checks.contiguous_versions(*ENROLLMENT_KEY),
        ],
    )


def history_late_restatement(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 8, 1),
) -> DataFrame:
    """Restate the status history as of `cutoff` with late-arriving changes, and return the diff.

    A change is late if it occurred before the cutoff and was loaded on or after it. Only
    enrollments with late changes are rebuilt. The diff shows downstream consumers which versions
    were added, removed or changed.
    """
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    name = "history/enrollment_statuses"
    key = "enrollment_key"
    tracked = ["enrollment_status"]
    changes = inputs.keyed("source_enrollments").filter(
        to_calendar_date("modified_at") < cutoff
    )
    is_late = F.col("load_date") >= cutoff
    prior = lake.store(
        name, _build_enrollment_history(changes.filter(~is_late), tracked)
    )

    late_keys = materialize(changes.filter(is_late).select(key).distinct())
    states = changes.select(key, *CHANGE_ORDER, *tracked).distinct()
    rebuilt = _build_enrollment_history(
        materialize(states.join(late_keys, key)), tracked
    )
    restated = lake.table(name).stage(
        prior.join(late_keys, key, "left_anti").unionByName(rebuilt)
    )

    before, after = (
        df.join(late_keys, key, "left_semi") for df in (prior, restated.read())
    )
    diff = lake.table("history/status_restatements").stage(
        join_snapshots(before, after, [key, "start_date"])
        .withColumn("action", classify_change([*tracked, "end_date"]))
        .filter("action != 'unchanged'")
        .selectExpr(
            key,
            "start_date",
            "action",
            "old.enrollment_status AS old_status",
            "new.enrollment_status AS new_status",
            "old.end_date AS old_end_date",
            "new.end_date AS new_end_date",
        )
    )
    lake.publish(restated, diff)
    return diff.table.read()


def school_history_repair(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Repair the school history using only its start dates and attribute values.

    Versions with the same start date are deduplicated to the latest, and no-op versions are dropped.
    End dates and current flags are recomputed. Dropped rows go to the rejects table for auditing.
    """
    history = InputTables(spark, data_dir)["target_schools"]
    lake = Lake(spark, lake_dir)
    states = history.drop("end_date", "current_flag")
    versions = build_scd2_history(states, ["school_key"], ["version_id"], SCHOOL_STATE)
    repaired = lake.store("history/schools_repaired", versions.select(*history.columns))
    lake.store(
        "rejects/schools_repaired", history.join(repaired, "version_id", "left_anti")
    )
    return repaired


def _build_enrollment_history(
    changes: DataFrame, tracked: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    columns = [*ENROLLMENT_KEY, *passthrough, *tracked]
    states = changes.select(
        *columns, *CHANGE_ORDER, to_calendar_date("modified_at").alias("start_date")
    )
    versions = build_scd2_history(states, ENROLLMENT_KEY, CHANGE_ORDER, tracked)
    return versions.select(*columns, *VERSION_COLUMNS)
