"""Ingest CSV exports from a landing directory with one subdirectory per entity."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import checks
from terrace.plans.flow import Flow, Step, run_flow
from terrace.plans.sql import run_sql
from terrace.session import run_concurrently
from terrace.sources.csv_files import (
    infer_column_types,
    read_as_text,
    with_inferred_types,
)
from terrace.sources.lake import Lake

# Expected CSV headers mapped to target column names for each entity, in file order.
EXPORT_COLUMNS = {
    "student": {
        "StudentUSI": "student_usi",
        "StudentUniqueId": "student_unique_id",
        "FirstName": "first_name",
        "LastSurname": "last_surname",
        "BirthDate": "birth_date",
        "Email": "email",
    },
    "school": {
        "SchoolId": "school_id",
        "SchoolName": "school_name",
        "Address": "address",
        "AttendanceRate": "attendance_rate",
        "OpenedOn": "opened_on",
    },
    "association": {
        "StudentUSI": "student_usi",
        "SchoolId": "school_id",
        "EntryDate": "entry_date",
        "GradeLevel": "grade_level",
    },
}

INGEST_RETRIES = 3

ROSTER_QUERY = """
    SELECT student.student_unique_id, association.school_id
    FROM student JOIN association USING (student_usi)
"""

CsvOptions = Mapping[str, Any] | None


def get_expected_header(entity: str) -> str:
    return ",".join(EXPORT_COLUMNS[entity])


def get_column_names(entity: str) -> list[str]:
    return list(EXPORT_COLUMNS[entity].values())


def ingest_student_exports(
    spark: SparkSession,
    export_dir: str,
    lake_dir: str | None = None,
    batch_id: str | None = None,
    csv_options: CsvOptions = None,
) -> DataFrame:
    """Overwrite the bronze student table with the student exports, inferring column types.

    The load runs as a logged step with retries. If the exports contain no records, it fails and
    leaves the existing table unchanged. Completed batches are skipped.
    """
    lake = Lake(spark, lake_dir)
    bronze_table = lake.table("bronze/student_exports")

    def load_students() -> int:
        raw_df = _read_export(spark, export_dir, csv_options, "student")
        return bronze_table.replace(with_inferred_types(raw_df), [checks.has_rows()])

    run_flow(
        Flow("student_ingest", [[Step("students", load_students, INGEST_RETRIES)]]),
        lake,
        batch_id,
    )
    return bronze_table.read()


def infer_export_schemas(
    spark: SparkSession, export_dir: str, csv_options: CsvOptions = None
) -> DataFrame:
    """Infer each entity's column types from all its files, as a basis for an explicit schema."""
    schema_reports = (
        infer_column_types(raw_df).select(F.lit(entity).alias("entity"), "*")
        for entity, raw_df in _read_all_exports(spark, export_dir, csv_options).items()
    )
    return reduce(DataFrame.union, schema_reports).filter(
        "filled_values + null_values > 0"
    )


def roster_from_exports(
    spark: SparkSession, export_dir: str, csv_options: CsvOptions = None
) -> DataFrame:
    """Join the raw exports to map each student's public ID to their schools.

    All columns are read as strings, so leading zeros are kept and join keys must match exactly.
    """
    return run_sql(
        spark, ROSTER_QUERY, _read_all_exports(spark, export_dir, csv_options)
    )


def _read_export(
    spark: SparkSession, export_dir: str, options: CsvOptions, entity: str
) -> DataFrame:
    return read_as_text(
        spark, f"{export_dir}/{entity}", get_column_names(entity), options
    )


def _read_all_exports(
    spark: SparkSession, export_dir: str, options: CsvOptions
) -> dict[str, DataFrame]:
    readers = (
        partial(_read_export, spark, export_dir, options, entity)
        for entity in EXPORT_COLUMNS
    )
    return dict(zip(EXPORT_COLUMNS, run_concurrently(spark, *readers)))
