"""Data quality audits that trace issues to a specific key, school, file or load date."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.parsing import split_raw_csv_fields, strict_date, strict_integer
from terrace.jobs.bronze.exports import EXPORT_COLUMNS, get_expected_header
from terrace.jobs.bronze.lines import is_data_line
from terrace.jobs.inputs import FEED_KEYS, InputTables, starts_after_graduation
from terrace.operators import profiling
from terrace.operators.scd import count_history_violations

# Foreign keys as (child table, child column, parent feed).
FOREIGN_KEYS = (
    ("source_enrollments", "student_key", "source_students"),
    ("source_enrollments", "school_key", "source_schools"),
    ("school_associations", "student_usi", "source_students"),
    ("school_associations", "school_id", "source_schools"),
)

# Code columns as (table, column, code set of allowed values).
CODE_COLUMNS = (
    ("source_students", "language_id", "language"),
    ("source_schools", "category_id", "school_category"),
    ("school_associations", "entry_type_id", "entry_type"),
    ("school_associations", "exit_type_id", "exit_type"),
)

STUDENT_TEXT_COLUMNS = (
    "student_unique_id",
    "first_name",
    "middle_name",
    "last_surname",
    "birth_date",
    "email",
)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate school associations, distinguishing exact duplicates from conflicting ones."""
    return profiling.duplicate_keys(
        InputTables(spark, data_dir)["school_associations"],
        keys=["student_usi", "school_id", "entry_date"],
        row_id="association_id",
        attributes=[
            "school_year",
            "exit_date",
            "grade_level",
            "entry_type_id",
            "exit_type_id",
        ],
    )


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the student and school foreign keys that have no match in their parent feed."""
    inputs = InputTables(spark, data_dir)
    orphans = (
        profiling.orphan_keys(
            inputs[child], column, inputs[parent], FEED_KEYS[parent]
        ).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, orphans)


def dq_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes missing from their code set, which appear in reports as null or wrong values."""
    inputs = InputTables(spark, data_dir)

    def find_unknown_codes(table: str, column: str, code_set: str) -> DataFrame:
        codes = inputs["code_values"].filter(F.col("code_set") == code_set)
        orphans = profiling.orphan_keys(inputs[table], column, codes, "code_id")
        return orphans.select(F.lit(table), F.lit(column), "*")

    unknown_codes = reduce(
        DataFrame.union, (find_unknown_codes(*spec) for spec in CODE_COLUMNS)
    )
    return unknown_codes.toDF("table_name", "column_name", "code_id", "row_count")


def dq_valid_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw string values that cannot be parsed as their column's expected type."""
    inputs = InputTables(spark, data_dir)
    student_casts = {
        "birth_date": strict_date(F.trim("birth_date")),
        "student_unique_id": strict_integer(F.trim("student_unique_id"), "bigint"),
    }
    school_casts = {"capacity": strict_integer(F.trim("capacity"), "int")}
    return profiling.count_type_violations(
        inputs["source_students"], student_casts
    ).union(profiling.count_type_violations(inputs["source_schools"], school_casts))


def dq_valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrollments per school that start on or after their graduation date."""
    return (
        InputTables(spark, data_dir)
        .latest(
            "source_enrollments", "school_key", "enrollment_date", "graduation_date"
        )
        .withColumn("days", F.datediff("graduation_date", "enrollment_date"))
        .groupBy("school_key")
        .agg(
            F.expr("count(*) AS enrollments"),
            F.expr("count(days) AS compared"),
            F.expr("count_if(days < 0) AS start_after_end"),
            F.expr("count_if(days = 0) AS same_day"),
        )
        .withColumn("passed", F.expr("start_after_end = 0"))
        .withColumn("passed_strict", F.expr("passed AND same_day = 0"))
    )


def dq_scd_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each school's history for overlaps, gaps, invalid ranges and wrong current flags."""
    return count_history_violations(
        InputTables(spark, data_dir)["target_schools"], ["school_key"], "version_id"
    )


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of the student feed, as a basis for choosing check thresholds."""
    students = InputTables(spark, data_dir)["source_students"]
    return profiling.profile_columns(students, STUDENT_TEXT_COLUMNS)


def dq_batch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, undersized and oversized nightly loads relative to the preceding week."""
    inputs = InputTables(spark, data_dir)
    counts = profiling.count_nightly_rows({name: inputs[name] for name in FEED_KEYS})
    return profiling.detect_volume_anomalies(counts)


def dq_csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each CSV file has the expected header, some records and the right field counts."""
    header = _case_by_entity(
        {entity: get_expected_header(entity) for entity in EXPORT_COLUMNS}
    )
    n_fields = _case_by_entity(
        {entity: len(names) for entity, names in EXPORT_COLUMNS.items()}
    )
    is_first_line = F.col("line_no") == 1
    is_header = is_first_line & (F.col("line_text") == header)
    is_ragged = is_data_line() & (F.size(split_raw_csv_fields("line_text")) != n_fields)
    return (
        InputTables(spark, data_dir)["csv_lines"]
        .filter(F.col("entity").isin(*EXPORT_COLUMNS))
        .groupBy("entity", "file_name")
        .agg(
            ((F.count_if(is_first_line) == 1) & F.bool_or(is_header)).alias(
                "header_ok"
            ),
            F.count_if(is_data_line()).alias("data_lines"),
            F.count_if(is_ragged).alias("ragged_lines"),
        )
        .withColumn(
            "passed", F.expr("header_ok AND data_lines > 0 AND ragged_lines = 0")
        )
    )


def dq_layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile enrollment row counts from bronze to gold for each batch.

    Each row is a duplicate, has a null key, is superseded by a later change, violates the date rule
    or is published. The superseded count is derived by subtracting the other four from the batch
    total, which avoids joining the feed to its own latest rows.
    """
    inputs = InputTables(spark, data_dir)
    received_counts = (
        inputs["source_enrollments"]
        .groupBy(
            "batch_id", "change_id", F.isnull("enrollment_key").alias("is_keyless")
        )
        .count()
        .groupBy("batch_id")
        .agg(
            F.expr("sum(count) AS received"),
            F.expr("sum(count - 1) AS repeated"),
            F.expr("count_if(is_keyless) AS keyless"),
        )
    )
    latest_counts = (
        inputs.latest(
            "source_enrollments", "batch_id", "enrollment_date", "graduation_date"
        )
        .groupBy("batch_id")
        .agg(
            F.count_if(starts_after_graduation()).alias("bad_dates"),
            F.count_if(~starts_after_graduation()).alias("published"),
        )
    )
    return (
        received_counts.join(latest_counts, "batch_id", "left")
        .fillna(0)
        .selectExpr(
            *received_counts.columns,
            "received - repeated - keyless - bad_dates - published AS superseded",
            "bad_dates",
            "published",
        )
    )


def _case_by_entity(values: dict[str, str | int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("entity") == name, value) for name, value in values.items())
    )
