"""Jobs that merge source feeds into target tables.

In a new lake, each table is seeded from its `target_*` input. Subsequent merges build on the
table's last published state, which readers continue to see until the merge completes.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.compare import fields_differ
from terrace.functions.dates import timestamp_ntz_literal
from terrace.jobs.inputs import (
    ENROLLMENT_KEY,
    ENROLLMENT_OWNER,
    ENROLLMENT_STATE,
    LOAD_ORDER,
    SCHOOL_STATE,
    InputTables,
)
from terrace.operators import checks
from terrace.operators.scd import (
    classify_change,
    join_snapshots,
    scd1_merge,
    scd2_merge,
)
from terrace.plans.nightly import iter_pending_runs
from terrace.session import run_concurrently
from terrace.sources.keyed import KeyedTable, UpsertTable
from terrace.sources.lake import Lake
from terrace.sources.workspace import scratch_table

RUN_DATE = date(2025, 9, 1)


def student_scd1_merge(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = datetime(2025, 9, 1),
) -> DataFrame:
    """Upsert the latest change for each student without keeping history (SCD Type 1)."""
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    source = (
        inputs.latest("source_students", "first_name", "last_surname", "email")
        .toDF("student_key", "first_name", "last_name", "email")
        .withColumn("last_updated", timestamp_ntz_literal(run_time))
    )
    target = lake.table("current/students").read_or(inputs["target_students"])
    lake.store("rejects/current/students", inputs.keyless("source_students"))
    merged = scd1_merge(target.select(*source.columns), source, ["student_key"])
    return lake.store("current/students", merged)


def school_scd2_merge(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Expire a school's version and add a new one when its name or address changes (SCD Type 2)."""
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    source = inputs.latest("source_schools", *SCHOOL_STATE).toDF(
        "school_key", *SCHOOL_STATE
    )
    target = lake.table("history/schools").read_or(
        inputs["target_schools"].drop("version_id")
    )
    lake.store("rejects/history/schools", inputs.keyless("source_schools"))
    with scratch_table(source) as latest:
        merged = scd2_merge(target, latest, ["school_key"], SCHOOL_STATE, run_date)
        return lake.store("history/schools", merged)


def merge_enrollment_versions(
    history: DataFrame, inputs: InputTables, lake: Lake, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the feed into an SCD Type 2 enrollment history, tracking status and date changes.

    The result is published only if every enrollment has exactly one current version.
    """
    source = inputs.latest("source_enrollments", *ENROLLMENT_OWNER, *ENROLLMENT_STATE)
    lake.store(
        "rejects/history/merged_enrollments", inputs.keyless("source_enrollments")
    )
    with scratch_table(source) as latest:
        return lake.store(
            "history/merged_enrollments",
            scd2_merge(history, latest, ENROLLMENT_KEY, ENROLLMENT_STATE, run_date),
            [checks.one_current_version(*ENROLLMENT_KEY)],
        )


def enrollment_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 8, 31),
) -> DataFrame:
    """Upsert pending nightly loads into the enrollment table, writing only the affected keys.

    Later loads always take precedence. Loads before `cutoff` are applied in one run and the rest in
    another; the result does not depend on the split. The upsert never reads or rewrites existing
    data files.
    """
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    keyed_table = KeyedTable(lake, "current/enrollments", ENROLLMENT_KEY)
    target = UpsertTable(keyed_table, insert_only=ENROLLMENT_OWNER)
    if not target.table.exists():
        initial = inputs["target_enrollments"]
        target.stage_replace(initial, initial.count()).publish()
    rejects = lake.table("rejects/current/enrollments")
    valid = inputs.keyed("source_enrollments")
    invalid = inputs.keyless("source_enrollments")
    for load, date_filter in iter_pending_runs(
        inputs["source_enrollments"], target.table, [cutoff]
    ):
        staged_writes = run_concurrently(
            spark,
            partial(
                target.stage_upsert,
                compute_net_enrollment_changes(valid.filter(date_filter)),
                load,
            ),
            partial(rejects.stage, invalid.filter(date_filter), "append"),
        )
        lake.publish(*staged_writes)
    return target.read()


def enrollment_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge, returning the action for each enrollment and which fields differ."""
    inputs = InputTables(spark, data_dir)
    attributes = (*ENROLLMENT_OWNER, *ENROLLMENT_STATE)
    target = inputs["target_enrollments"].select(*ENROLLMENT_KEY, *attributes)
    is_matched = F.expr("old IS NOT NULL AND new IS NOT NULL")
    columns_by_flag = {
        "status_differs": ["enrollment_status"],
        "date_differs": ["enrollment_date"],
        "owner_differs": ENROLLMENT_OWNER,
    }
    return join_snapshots(
        target, inputs.latest("source_enrollments", *attributes), ENROLLMENT_KEY
    ).select(
        *ENROLLMENT_KEY,
        classify_change(ENROLLMENT_STATE, added="new", removed="target_only").alias(
            "action"
        ),
        *(
            F.when(is_matched, fields_differ("old", "new", columns)).alias(flag)
            for flag, columns in columns_by_flag.items()
        ),
    )


def compute_net_enrollment_changes(changes: DataFrame) -> DataFrame:
    """Collapse changes from multiple loads into one net change per enrollment.

    The student and school keys come from the first row in load order, and the state from the last.
    """
    return (
        changes.groupBy(*ENROLLMENT_KEY)
        .agg(
            F.min(F.struct(*LOAD_ORDER, *ENROLLMENT_OWNER)).alias("first"),
            F.max(F.struct(*LOAD_ORDER, *ENROLLMENT_STATE)).alias("last"),
        )
        .select(
            *ENROLLMENT_KEY,
            *(f"first.{name}" for name in ENROLLMENT_OWNER),
            *(f"last.{name}" for name in ENROLLMENT_STATE),
            F.col("last.load_date").cast("timestamp_ntz").alias("last_updated"),
        )
    )
