"""Compaction of the run log and upsert tables, which accumulate small writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.dates import to_calendar_date
from terrace.operators import checks
from terrace.operators.layout import ROWS_PER_FILE, cut_into_files
from terrace.plans.runlog import RUN_LOG_SCHEMA, STEP_FAIL, is_event
from terrace.sources.keyed import UpsertTable
from terrace.sources.lake import Lake


def compact_run_log(
    spark: SparkSession,
    log_dir: str,
    lake_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact a run log into a date-partitioned table and return statistics for each partition.

    The new table is published only if its row count matches the source log's. The source log is
    not modified.
    """
    log = spark.read.schema(RUN_LOG_SCHEMA).parquet(log_dir)
    events = log.withColumn("log_date", to_calendar_date("logged_at"))
    daily_counts = events.groupBy("log_date").agg(F.count("*").alias("row_count"))
    repartitioned = cut_into_files(events, "log_date", daily_counts, rows_per_file)
    table = Lake(spark, lake_dir).table("logs/run_log_by_day", partition_by="log_date")
    table.replace(repartitioned, [checks.row_count("==", log.count())])
    return (
        table.read()
        .withColumn("file", F.input_file_name())
        .groupBy("log_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_event(STEP_FAIL)).alias("failures"),
            F.min("logged_at").alias("first_event_at"),
            F.max("logged_at").alias("last_event_at"),
            F.count_distinct("file").alias("data_files"),
        )
    )


def fold_upserts(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    """Compact a table's accumulated upsert revisions and return its current rows.

    After compaction, reading the table requires no shuffle. Run this between the table's loads.
    """
    upsert_table = UpsertTable.stored(Lake(spark, lake_dir), table)
    if upsert_table is None:
        raise ValueError(f"{table} has never taken an upsert")
    upsert_table.fold()
    return upsert_table.read()
