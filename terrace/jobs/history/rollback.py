"""Roll back corrupt nightly loads from the enrollment table while preserving later changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.compare import fields_differ
from terrace.jobs.history.merges import compute_net_enrollment_changes
from terrace.jobs.inputs import (
    ENROLLMENT_KEY,
    ENROLLMENT_OWNER,
    ENROLLMENT_STATE,
    LOAD_ORDER,
    InputTables,
)
from terrace.operators.joins import balanced_join
from terrace.operators.scd import join_snapshots, scd1_merge
from terrace.plans.flow import Flow, Step, run_flow
from terrace.session import run_concurrently
from terrace.sources.keyed import KeyedTable, UpsertTable
from terrace.sources.lake import Lake
from terrace.sources.workspace import materialize, scratch_table

CORRUPT_NIGHTS = (date(2025, 8, 18), date(2025, 8, 19), date(2025, 8, 20))

_VALUE_COLUMNS = (*ENROLLMENT_OWNER, *ENROLLMENT_STATE)


class RevertibleEnrollmentTable:
    """Current enrollments, stored with their baseline and change history to support rollback."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.baseline = lake.table("revocable/enrollment_baseline")
        self.changes = lake.table(
            "revocable/enrollment_changes", partition_by="load_date"
        )
        self.current = UpsertTable(
            KeyedTable(lake, "revocable/enrollments", ENROLLMENT_KEY)
        )

    def load(self, baseline: DataFrame, changes: DataFrame) -> None:
        """Overwrite all three tables: the baseline, the keyed changes, and their merged result."""
        baseline = baseline.select(*ENROLLMENT_KEY, *_VALUE_COLUMNS)
        changes = changes.select(*ENROLLMENT_KEY, *_VALUE_COLUMNS, *LOAD_ORDER)
        row_count = baseline.count() + changes.count()
        staged_writes = run_concurrently(
            self.lake.spark,
            lambda: self.baseline.stage(baseline),
            lambda: self.changes.stage(
                changes.distinct().hint("rebalance", "load_date")
            ),
            lambda: self.current.stage_replace(
                _apply_changes(baseline, changes), row_count
            ),
        )
        self.lake.publish(*staged_writes)

    def withdraw(self, load_dates: Sequence[date]) -> None:
        """Roll back the given load dates as if they were never loaded, and log the run.

        Only the affected keys are recomputed. The corrected rows and the deletion of the change
        partitions are published together, so loads can be rolled back in any order.
        """

        def reprocess() -> int:
            changes = self.changes.read()
            is_reverted = F.col("load_date").isin(list(load_dates))
            with scratch_table(
                changes.filter(is_reverted).select(*ENROLLMENT_KEY).distinct()
            ) as keys:
                sources = (
                    balanced_join(df, keys, ENROLLMENT_KEY, "left_semi")
                    for df in (self.baseline.read(), changes.filter(~is_reverted))
                )
                existing = self.current.read(among=keys)
                corrections = self.current.stage_difference(
                    existing, _apply_changes(*sources)
                )
            deletion = self.changes.stage(
                changes.limit(0), "replace_partitions", clear=load_dates
            )
            self.lake.publish(corrections, deletion)
            return corrections.row_count

        step = Step(f"withdraw {', '.join(map(str, sorted(load_dates)))}", reprocess)
        run_flow(Flow("enrollment_rollback", [[step]]), self.lake, resume=False)


def enrollment_batch_rollback(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    load_dates: Sequence[date] = CORRUPT_NIGHTS,
) -> DataFrame:
    """Load all enrollment changes, roll back `load_dates`, and report the action per enrollment.

    An enrollment that appears only in those loads is 'removed'. Any other is 'restored' if at least
    one of its values was reverted, and 'kept' otherwise.
    """
    inputs = InputTables(spark, data_dir)
    enrollments = RevertibleEnrollmentTable(Lake(spark, lake_dir))
    enrollments.load(inputs["target_enrollments"], inputs.keyed("source_enrollments"))
    before = materialize(enrollments.current.read())
    enrollments.withdraw(load_dates)
    action = (
        F.when(F.isnull("new"), "removed")
        .when(fields_differ("old", "new", _VALUE_COLUMNS), "restored")
        .otherwise("kept")
    )
    snapshots = join_snapshots(
        before, enrollments.current.read(), ENROLLMENT_KEY, "left"
    )
    return snapshots.select(*ENROLLMENT_KEY, action.alias("action"), "new.*")


def _apply_changes(baseline: DataFrame, changes: DataFrame) -> DataFrame:
    net_changes = compute_net_enrollment_changes(changes).select(*baseline.columns)
    return scd1_merge(
        baseline, net_changes, ENROLLMENT_KEY, insert_only=ENROLLMENT_OWNER
    )
