"""Read CSV exports with a header as strings, and infer column types from a full scan."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.parsing import matches_fully, strict_date
from terrace.sources.files import Source

# RFC 4180: a quote inside a quoted field is doubled. Spark's default is a backslash.
EXPORT_OPTIONS = {"header": True, "escape": '"'}

_INTEGER_PATTERN = "-?[0-9]{1,18}"
_DECIMAL_PATTERN = r"-?[0-9]+\.[0-9]+"


def text_source(
    path: str, column_names: Sequence[str], options: Mapping[str, Any] | None = None
) -> Source:
    """Build a CSV source that maps fields to string columns by position, ignoring header names."""
    schema = ", ".join(f"{name} string" for name in column_names)
    return Source(path, "csv", {**EXPORT_OPTIONS, **(options or {})}, schema)


def read_as_text(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read the leading CSV columns as strings and rename them to `column_names`.

    Empty and missing fields become null, and extra fields are dropped. Spark infers the column
    count from one file's header; if that is missing or too short, `column_names` sets the schema.
    """
    positional_source = text_source(path, column_names, options)
    try:
        df = replace(positional_source, schema=None).read(spark)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return positional_source.read(spark)
    extra_count = len(df.columns) - len(column_names)
    if extra_count < 0:
        return positional_source.read(spark)
    return df.toDF(
        *column_names, *(f"_extra_{index}" for index in range(extra_count))
    ).select(*column_names)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Return `column_no`, `inferred_type`, `filled_values` and `null_values` for each column.

    Runs in one scan. A type is inferred only if every non-null value strictly matches its format.
    Spark's built-in inference also accepts padding, exponents and partial dates, and would
    silently rewrite those values.
    """
    column_stats = [
        F.struct(
            F.lit(position).alias("column_no"),
            _narrowest_type(name).alias("inferred_type"),
            F.count(name).alias("filled_values"),
            F.count_if(F.isnull(name)).alias("null_values"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns that contain only integers or only dates to a matching type.

    Fractional values remain strings, because casting to double can lose precision. So do integers
    that exceed Spark's maximum precision of 38 digits.
    """
    types = df.agg(*map(_storage_type, df.columns)).first()
    return df.withColumns(
        {
            name: F.col(name).cast(dtype)
            for name, dtype in zip(df.columns, types)
            if dtype
        }
    )


def _storage_type(name: str) -> Column:
    def all_castable(dtype: str) -> Column:
        casts_succeed = F.count(F.col(name).try_cast(dtype)) == F.count(name)
        return F.bool_and(matches_fully(name, "-?[0-9]+")) & casts_succeed

    numeric_types = [
        F.when(all_castable(dtype), dtype) for dtype in ("bigint", "decimal(38,0)")
    ]
    return F.coalesce(*numeric_types, F.when(_all_dates(name), "date"))


def _all_dates(name: str) -> Column:
    return F.bool_and(F.when(F.isnotnull(name), strict_date(name).isNotNull()))


def _narrowest_type(name: str) -> Column:
    return (
        F.when(F.bool_and(matches_fully(name, _INTEGER_PATTERN)), "integer")
        .when(
            F.bool_and(matches_fully(name, f"{_INTEGER_PATTERN}|{_DECIMAL_PATTERN}")),
            "float",
        )
        .when(_all_dates(name), "date")
        .otherwise("string")
    )
