"""Load CSV exports from archived raw lines, each stored with its file name and line number."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.parsing import (
    split_raw_csv_fields,
    csv_value,
    strict_date,
    strict_id,
)
from terrace.functions.text import is_blank
from terrace.jobs.bronze.exports import EXPORT_COLUMNS, get_column_names
from terrace.jobs.inputs import InputTables
from terrace.operators.joins import balanced_join
from terrace.session import cached
from terrace.sources.lake import Lake
from terrace.sources.workspace import materialize

# Headers that always have a column in the student table, regardless of schema drift.
KNOWN_STUDENT_HEADERS = (*EXPORT_COLUMNS["student"], "Homeroom")


def is_data_line() -> Column:
    """Check whether a line comes after the header and is not blank."""
    return (F.col("line_no") > 1) & ~is_blank("line_text")


def csv_typed_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse student CSV lines against the declared schema and quarantine invalid records.

    Valid records are written with typed columns. Invalid lines are written with their file name,
    line number, raw text and first reject reason, so that they can be reported upstream. The result
    has one row per data line.
    """
    lake = Lake(spark, lake_dir)
    column_names = get_column_names("student")
    lines = (
        InputTables(spark, data_dir)["csv_lines"]
        .filter("entity = 'student'")
        .filter(is_data_line())
    )
    typed_columns = {
        "student_usi": strict_id("student_usi"),
        "birth_date": strict_date("birth_date"),
    }
    reject_reason = (
        F.when(F.size("fields") != len(column_names), "field_count")
        .when(F.isnull("student_usi"), "missing_key")
        .when(typed_columns["student_usi"].isNull(), "bad_key")
        .when(
            F.isnotnull("birth_date") & typed_columns["birth_date"].isNull(), "bad_date"
        )
    )
    parsed_df = (
        lines.withColumn("fields", split_raw_csv_fields("line_text"))
        .withColumns(
            {
                name: csv_value(F.get("fields", index))
                for index, name in enumerate(column_names)
            }
        )
        .withColumns({"reject_reason": reject_reason, **typed_columns})
    )
    quarantine_columns = (
        "line_id",
        "file_name",
        "line_no",
        "line_text",
        "reject_reason",
    )
    with cached(parsed_df.select(*quarantine_columns, *column_names)) as cached_df:
        valid_df = cached_df.filter("reject_reason IS NULL").select(
            "line_id", *column_names
        )
        rejected_df = cached_df.filter("reject_reason IS NOT NULL").select(
            *quarantine_columns
        )
        stored_valid_df = lake.store("bronze/typed_students", valid_df)
        stored_rejected_df = lake.store("rejects/typed_students", rejected_df)
    combined_df = stored_valid_df.unionByName(
        stored_rejected_df, allowMissingColumns=True
    )
    return combined_df.select("line_id", "reject_reason", *column_names)


def bronze_schema_drift_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load student files with different headers into one table, matching columns by name.

    This handles schema drift: added, dropped or reordered source columns do not fail the load or
    shift values into the wrong column.
    """
    lines = InputTables(spark, data_dir)["csv_lines"].filter("entity = 'student'")
    records = parse_records_by_header(lines, KNOWN_STUDENT_HEADERS)
    bronze_df = Lake(spark, lake_dir).store("bronze/student_records", records)
    return bronze_df.selectExpr(
        "StudentUSI AS student_usi",
        "LastSurname AS last_surname",
        "Email AS email",
        "Homeroom AS homeroom",
    )


def parse_records_by_header(
    lines: DataFrame, known_headers: Sequence[str]
) -> DataFrame:
    """Parse CSV lines into records with a string column for each known or discovered header name.

    The first line of each file is its header. For duplicate names, the first occurrence is used.
    """
    headers = materialize(
        lines.groupBy("file_name")
        .agg(F.min(F.struct("line_no", "line_id", "line_text")).alias("first"))
        .select(
            "file_name",
            F.col("first.line_id").alias("header_id"),
            F.transform(split_raw_csv_fields("first.line_text"), csv_value).alias(
                "header"
            ),
        )
    )
    names = [*known_headers, *_find_unknown_headers(headers, known_headers)]

    def get_field(name: Column) -> Column:
        return csv_value(
            F.get("fields", F.array_position("header", name).cast("int") - 1)
        )

    columns = [
        get_field(F.lit(name)).alias(alias)
        for name, alias in zip(names, _disambiguate_column_names(names))
    ]
    return (
        balanced_join(lines.filter(~is_blank("line_text")), headers, "file_name")
        .filter("line_id != header_id")
        .withColumn("fields", split_raw_csv_fields("line_text"))
        .select(*columns)
    )


def _find_unknown_headers(
    headers: DataFrame, known_headers: Sequence[str]
) -> list[str]:
    names = headers.select(
        F.explode(F.array_compact("header")).alias("name")
    ).distinct()
    return sorted(
        row.name for row in names.filter(~F.col("name").isin(*known_headers)).collect()
    )


def _disambiguate_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to names that would collide, as Spark ignores case in column names."""
    seen, unique_names = set(), []
    for name in names:
        while name.casefold() in seen:
            name += "_"
        seen.add(name.casefold())
        unique_names.append(name)
    return unique_names
