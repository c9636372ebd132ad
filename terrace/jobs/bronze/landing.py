"""Bronze ingestion: batch metadata, standardization, reject handling and idempotent loads."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.compare import all_of, any_of, null_as_false
from terrace.functions.dates import timestamp_ntz_literal, utc_now
from terrace.functions.hashing import folder_name
from terrace.functions.parsing import strict_date
from terrace.functions.text import WHITESPACE_CHARS, blank_to_null, trimmed
from terrace.jobs.inputs import InputTables, starts_after_graduation
from terrace.operators.layout import cut_into_files
from terrace.plans.runlog import (
    STEP_END,
    STEP_FAIL,
    STEP_START,
    default_batch_id,
    is_event,
)
from terrace.session import run_concurrently
from terrace.sources.files import Sink
from terrace.sources.lake import Lake, LakeTable, LoadMarker
from terrace.sources.workspace import materialize_with_count

# Flow and step names that identify enrollment batch loads in the run log.
ENROLLMENT_LOAD = {"pipeline_name": "enrollment_daily", "step_name": "enrollments"}


def append_with_batch_metadata(
    table: LakeTable,
    df: DataFrame,
    loaded_at: datetime | None = None,
    batch_id: str | None = None,
) -> int:
    """Append rows with `batch_id` and `loaded_at` columns, unless the batch is already loaded."""
    loaded_at = loaded_at or utc_now()
    batch_id = batch_id or default_batch_id(loaded_at)
    batch_df = df.withColumns(
        {"batch_id": F.lit(batch_id), "loaded_at": timestamp_ntz_literal(loaded_at)}
    )
    return table.append(batch_df, load=LoadMarker(batch_id))


def split_valid_and_rejected(
    df: DataFrame, reject_rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected DataFrames, listing all violated rules in `reasons`."""
    is_rejected = null_as_false(any_of(reject_rules.values()))
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in reject_rules.items())
    )
    return df.filter(~is_rejected), df.filter(is_rejected).withColumn(
        "reasons", reasons
    )


def bronze_stamped_append(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    initial_until: date = date(2024, 8, 1),
    initial_clock: datetime = datetime(2025, 8, 31, 2, 0, 0),
    follow_up_clock: datetime = datetime(2025, 9, 1, 2, 30, 5),
) -> DataFrame:
    """Append school associations to bronze as an initial historical load and a follow-up load.

    Batch metadata makes each row traceable to its load. The second load is submitted twice to
    simulate a scheduler retry, but is written only once.
    """
    associations = InputTables(spark, data_dir)["school_associations"]
    table = Lake(spark, lake_dir).table("bronze/school_associations")
    is_initial = null_as_false(F.col("entry_date") < initial_until)
    append_with_batch_metadata(
        table, associations.filter(is_initial), initial_clock, "initial"
    )
    for _ in range(2):
        append_with_batch_metadata(
            table, associations.filter(~is_initial), follow_up_clock
        )
    return table.read().select(
        "association_id",
        "student_usi",
        "school_id",
        "entry_date",
        "batch_id",
        "loaded_at",
    )


def bronze_surname_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the student feed as plain Parquet and query it by path to count rows per surname."""
    path = Lake(spark, lake_dir).path("bronze/student_feed")
    Sink(path).write(InputTables(spark, data_dir)["source_students"])
    return spark.sql(
        "SELECT last_surname, count(*) AS student_count FROM IDENTIFIER(:files) GROUP BY ALL",
        {"files": f"parquet.`{path}`"},
    )


def student_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, trim and cast raw student columns to a consistent format for downstream models.

    No rows are dropped. Whitespace-only strings and invalid birth dates become null.
    """
    return InputTables(spark, data_dir)["source_students"].select(
        "change_id",
        F.col("student_usi").alias("student_id"),
        trimmed("student_unique_id", WHITESPACE_CHARS).alias("student_unique_id"),
        trimmed("first_name", WHITESPACE_CHARS).alias("first_name"),
        trimmed("last_surname", WHITESPACE_CHARS).alias("last_name"),
        strict_date(trimmed("birth_date", WHITESPACE_CHARS)).alias("birth_date"),
        F.lower(trimmed("email", WHITESPACE_CHARS)).alias("email"),
    )


def enrollment_reject_split(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Split raw enrollments into valid and rejected tables and report each row's destination.

    Each rejected row lists every rule it violates, so that all can be fixed upstream at once.
    """
    lake = Lake(spark, lake_dir)
    reject_rules = {
        "no_key": trimmed("enrollment_key").isNull(),
        "no_student": F.isnull("student_key"),
        "no_school": F.isnull("school_key"),
        "bad_dates": starts_after_graduation(),
    }
    valid_df, rejected_df = split_valid_and_rejected(
        InputTables(spark, data_dir)["source_enrollments"], reject_rules
    )
    stored_valid_df, stored_rejected_df = run_concurrently(
        spark,
        lambda: lake.store("bronze/valid_enrollments", valid_df),
        lambda: lake.store("rejects/valid_enrollments", rejected_df),
    )
    id_columns = ("change_id", "enrollment_key")
    return stored_valid_df.selectExpr(
        *id_columns, "'kept' AS destination", "NULL AS reasons"
    ).union(stored_rejected_df.selectExpr(*id_columns, "'rejected'", "reasons"))


def student_sighting_insert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append the distinct (student ID, load date) pairs from the student feed.

    Like SQL's `INSERT INTO ... SELECT DISTINCT`, this does not deduplicate against existing rows.
    """
    inputs = InputTables(spark, data_dir)
    existing_df = inputs["target_students"].selectExpr(
        "student_key AS student_id", "load_date"
    )
    incoming_df = inputs["source_students"].selectExpr(
        "student_usi AS student_id", "load_date"
    )
    table = Lake(spark, lake_dir).seeded("bronze/student_sightings", existing_df)
    table.append(incoming_df.distinct())
    return table.read()


def nullify_blank_emails(student_table: LakeTable) -> int:
    """Overwrite a student table in place, replacing blank emails with null."""
    return student_table.replace(
        student_table.read().withColumn("email", blank_to_null("email"))
    )


def filter_enrollment_load_events(run_log: DataFrame) -> DataFrame:
    return run_log.filter(
        all_of(F.col(name) == value for name, value in ENROLLMENT_LOAD.items())
    )


def pending_batch_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the enrollment batches that are not marked as completed in the run log.

    A rerun after a failure therefore reprocesses only incomplete batches. The job loops until none
    are pending, then returns each loaded batch's row count and prior state in the input log.
    """
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    prior_events = filter_enrollment_load_events(inputs["run_log"])
    log_table = lake.seeded("logs/enrollment_batches", prior_events)
    bronze_table = lake.table("bronze/enrollment_batches", partition_by="batch")
    while load_pending_batches(inputs["source_enrollments"], log_table, bronze_table):
        pass
    prior_states = prior_events.groupBy("batch_id").agg(
        F.when(F.bool_or(is_event(STEP_FAIL)), "failed")
        .when(F.bool_or(is_event(STEP_START)), "started")
        .alias("state")
    )
    return (
        bronze_table.read()
        .groupBy("batch_id")
        .count()
        .join(prior_states, "batch_id", "left")
        .selectExpr(
            "batch_id", "coalesce(state, 'unseen') AS prior_state", "count AS row_count"
        )
    )


def load_pending_batches(
    feed: DataFrame, log_table: LakeTable, bronze_table: LakeTable
) -> int:
    """Write each pending batch to its own partition, log completion and return the batch count.

    Completion is logged after the data is committed. A crash in between only causes an idempotent
    reload.
    """
    feed = feed.withColumn(bronze_table.partition_by, folder_name("batch_id"))
    bronze_table.create(feed.schema)
    events = log_table.read()
    completed_batches = events.filter(is_event(STEP_END)).select("batch_id").distinct()
    batches = feed.groupBy("batch_id").agg(F.count("*").alias("row_count"))
    pending_batches, batch_count = materialize_with_count(
        batches.join(completed_batches, "batch_id", "left_anti")
    )
    if batch_count:
        bronze_table.replace_partitions(
            cut_into_files(feed, "batch_id", pending_batches)
        )
        event_fields = {**ENROLLMENT_LOAD, "event_name": STEP_END}
        end_events = pending_batches.withColumns(
            {name: F.lit(value) for name, value in event_fields.items()}
        )
        log_table.append(
            end_events.withColumn("logged_at", timestamp_ntz_literal(utc_now())).to(
                events.schema
            )
        )
    return batch_count
