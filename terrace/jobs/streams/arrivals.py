"""Incremental ingestion of export files from a watched directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.parsing import strict_date, strict_id
from terrace.jobs.bronze.exports import CsvOptions, get_column_names
from terrace.sources.csv_files import text_source
from terrace.sources.lake import Lake
from terrace.streaming.runner import append_to_folder


def ingest_arrived_associations(
    spark: SparkSession,
    watched_dir: str,
    lake_dir: str,
    csv_options: CsvOptions = None,
    export_name: Column | None = None,
) -> DataFrame:
    """Append each new association export in `watched_dir` to bronze exactly once.

    The job is idempotent: rerunning it with no new files appends nothing. Each row records its
    source file name. For exports delivered as a directory of part files, pass an `export_name`
    derived from `_metadata.file_path`.
    """
    raw_stream = text_source(
        watched_dir, get_column_names("association"), csv_options
    ).read_stream(spark)
    records = raw_stream.select(
        (F.col("_metadata.file_name") if export_name is None else export_name).alias(
            "file_name"
        ),
        strict_id("student_usi").alias("student_usi"),
        strict_id("school_id").alias("school_id"),
        strict_date("entry_date").alias("entry_date"),
        "grade_level",
    )
    return append_to_folder(
        records, Lake(spark, lake_dir).path("bronze/association_exports")
    )
