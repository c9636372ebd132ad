"""Read and write tables with configurable file formats, options and write modes."""

import logging
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.jobs.inputs import InputTables
from terrace.plans.sql import run_sql
from terrace.session import run_concurrently
from terrace.sources.files import WRITE_MODES, Sink, Source
from terrace.sources.lake import Lake

logger = logging.getLogger(__name__)

SINK_FORMATS = ("parquet", "json")

# An explicit null marker distinguishes null from the empty string. Values may span multiple lines.
SEMICOLON_CSV = {
    "header": True,
    "sep": ";",
    "escape": '"',
    "nullValue": r"\N",
    "multiLine": True,
    "lineSep": "\n",
}

# File format and reader/writer options for each table.
EXCHANGE_FORMATS = {
    "school_associations": ("parquet", {}),
    "source_schools": ("json", {}),
    "code_values": ("csv", SEMICOLON_CSV),
}

ATTENDANCE_BY_CATEGORY_QUERY = """
    WITH schools AS (
        SELECT school_id, max_by(category_id, (modified_at, change_id)) AS code_id
        FROM source_schools GROUP BY school_id
    ),
    categories AS (
        -- Rebalanced so that the join below is free to split a very large school.
        SELECT /*+ REBALANCE */ school_id, code_value AS category
        FROM schools JOIN code_values USING (code_id)
    )
    SELECT category, school_year, count(*) AS associations, count(DISTINCT student_usi) AS students
    FROM school_associations LEFT JOIN categories USING (school_id)
    GROUP BY category, school_year
"""


def mixed_format_views(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count attendance by school category and year from Parquet, JSON and CSV inputs.

    Each table is exported in its configured format, and a single query reads only those files.
    """
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)

    def round_trip_table(name: str) -> DataFrame:
        df = inputs[name]
        path = lake.path(f"exchange/{name}")
        file_format, options = EXCHANGE_FORMATS[name]
        Sink(path, file_format, options=options).write(df)
        return Source(path, file_format, options, df.schema).read(spark)

    views = run_concurrently(
        spark, *(partial(round_trip_table, name) for name in EXCHANGE_FORMATS)
    )
    return run_sql(
        spark, ATTENDANCE_BY_CATEGORY_QUERY, dict(zip(EXCHANGE_FORMATS, views))
    )


def configured_sink_modes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Write the school feed in two loads for each combination of sink format and write mode.

    Return the final contents of each sink, showing how each mode handles existing data and that
    every format is lossless. If a sink rejects the second load, the error is logged and the other
    sinks continue.
    """
    schools = InputTables(spark, data_dir)["source_schools"]
    lake = Lake(spark, lake_dir)
    is_before_cutoff = F.col("load_date") < cutoff
    first_load = schools.filter(is_before_cutoff)
    second_load = schools.filter(~is_before_cutoff)
    output_columns = (
        "change_id",
        "school_id",
        "school_name",
        "address",
        "modified_at",
        "load_date",
    )

    def write_and_read_back(file_format: str, mode: str) -> DataFrame:
        sink = Sink(lake.path(f"exchange/schools_{file_format}_{mode}"), file_format)
        sink.write(first_load)
        try:
            replace(sink, mode=mode).write(second_load)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            logger.error("%s already holds a delivery and refused another", sink.path)
        stored_df = Source(sink.path, file_format, schema=schools.schema).read(spark)
        sink_labels = F.lit(file_format).alias("sink_format"), F.lit(mode).alias(
            "write_mode"
        )
        return stored_df.select(*sink_labels, *output_columns)

    tasks = (
        partial(write_and_read_back, name, mode)
        for name in SINK_FORMATS
        for mode in WRITE_MODES
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))
