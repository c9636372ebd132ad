"""Audit queries: point-in-time snapshots and field-level change logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.jobs.inputs import CHANGE_ORDER, SCHOOL_STATE, InputTables
from terrace.operators.sequences import with_bounded_window_columns
from terrace.operators.temporal import history_as_of

AUDIT_DATES = tuple(date(year, 10, 1) for year in range(2019, 2025))

AUDITED_STUDENT_COLUMNS = ("first_name", "last_surname", "email")


def school_history_as_of(
    spark: SparkSession, data_dir: str, audit_dates: Sequence[date] = AUDIT_DATES
) -> DataFrame:
    """Return each school's state as of each audit date.

    `valid_versions` greater than 1 indicates that the history has overlapping versions on that date.
    """
    history = InputTables(spark, data_dir)["target_schools"]
    return history_as_of(
        history, ["school_key"], audit_dates, "version_id", SCHOOL_STATE
    )


def student_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field-level change to a student's name or email, with old and new values."""
    students = InputTables(spark, data_dir).keyed("source_students")
    changes = with_bounded_window_columns(
        students.select("student_usi", *CHANGE_ORDER, *AUDITED_STUDENT_COLUMNS),
        keys=["student_usi"],
        order=CHANGE_ORDER,
        columns=lambda window: {
            "previous": F.lag(F.struct(*AUDITED_STUDENT_COLUMNS)).over(window)
        },
        before=1,
    )
    fields = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"previous.{name}").alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in AUDITED_STUDENT_COLUMNS
    )
    return (
        changes.filter("previous IS NOT NULL")
        .select("change_id", "student_usi", "modified_at", F.inline(F.array(*fields)))
        .filter("NOT old_value <=> new_value")
        .select(
            "change_id",
            "column_name",
            "student_usi",
            "modified_at",
            "old_value",
            "new_value",
        )
    )
