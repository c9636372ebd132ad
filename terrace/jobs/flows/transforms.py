"""Jobs that run analyst-written SQL transforms."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs.inputs import FEED_KEYS, InputTables
from terrace.plans.sql import run_sql
from terrace.sources.files import Sink, Source
from terrace.sources.lake import Lake

logger = logging.getLogger(__name__)

MARKED_REMARKS_SCRIPT = """
    -- Rows are delivered more than once; count each change a single time.
    CREATE OR REPLACE TEMPORARY VIEW changes AS
    SELECT DISTINCT * FROM enrollment_feed;

    /* These marks break tools that paste a remark into SQL text. */
    CREATE OR REPLACE TEMPORARY VIEW marked_changes AS
    SELECT * FROM changes WHERE contains(remark, ';') OR contains(remark, '--');

    CREATE OR REPLACE TEMPORARY VIEW marks_per_school AS
    SELECT school_key,
           count(*) AS changes,
           count_if(contains(remark, ';')) AS with_semicolon,
           count_if(contains(remark, '--')) AS with_dashes,
           'a;--b' AS tag  -- lets a consumer test that both marks reach it intact
    FROM marked_changes
    GROUP BY school_key;
"""

BATCH_COUNTS_TEMPLATE = """
    SELECT :table AS table_name,
           batch_id,
           count(*) AS row_count,
           count(DISTINCT IDENTIFIER(:key_column)) AS distinct_keys,
           :label AS label
    FROM IDENTIFIER(:table)
    WHERE load_date >= :since
    GROUP BY batch_id
"""

ROSTER_PREVIEW_QUERY = """
    SELECT student_feed.student_unique_id, associations.school_id
    FROM student_feed JOIN associations USING (student_usi)
    LIMIT :rows
"""


def sql_script_transform(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count remarks containing `;` or `--` per school via a SQL script and write its final view."""
    views = {"enrollment_feed": InputTables(spark, data_dir)["source_enrollments"]}
    output_df = run_sql(
        spark, MARKED_REMARKS_SCRIPT, views, output_view="marks_per_school"
    )
    sink = Sink(Lake(spark, lake_dir).path("quality/marked_remarks"))
    row_count = sink.write(output_df)
    logger.info("stored %d rows at %s", row_count, sink.path)
    return Source(sink.path, schema=output_df.schema).read(spark)


def sql_template_reuse(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2025, 6, 1),
    label: str = "it's; --daily",
) -> DataFrame:
    """Count rows and distinct keys in each feed's recent batches with one parameterized query.

    `label` is a bound parameter, so quotes and comment markers in it are treated as literal text.
    """
    inputs = InputTables(spark, data_dir)

    def get_batch_counts(table: str) -> DataFrame:
        params = {
            "table": table,
            "key_column": FEED_KEYS[table],
            "since": since,
            "label": label,
        }
        return run_sql(spark, BATCH_COUNTS_TEMPLATE, {table: inputs[table]}, params)

    return reduce(DataFrame.union, map(get_batch_counts, FEED_KEYS))


def roster_preview(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """Return up to `rows` arbitrary (public student ID, school ID) pairs to spot-check the join."""
    inputs = InputTables(spark, data_dir)
    students = inputs["source_students"]
    associations = inputs["school_associations"]
    views = {"student_feed": students, "associations": associations}
    return run_sql(spark, ROSTER_PREVIEW_QUERY, views, {"rows": rows})
