"""Helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.sources.files import Sink


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset for order-insensitive comparison."""
    return Counter(_to_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else rows)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_duckdb(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, comparing floats with a tolerance."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    if pa.float64() not in actual.schema.types:
        assert Counter(_to_tuples(actual)) == Counter(_to_tuples(expected))
        return
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    expected_rows = [
        tuple(map(_approx_if_float, row))
        for row in _to_tuples(expected.sort_by(sort_keys))
    ]
    assert _to_tuples(actual.sort_by(sort_keys)) == expected_rows


def data_files(directory: str) -> dict[Path, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


class Write(NamedTuple):
    plan: str
    row_count: int


@contextmanager
def recorded_writes() -> Iterator[list[Write]]:
    """Record the physical plan and row count of every table, scratch table and sink write in the block."""
    writes, original_write = [], Sink.write

    def write_and_record(sink: Sink, df: DataFrame) -> int:
        write = Write(get_physical_plan(df), original_write(sink, df))
        writes.append(write)
        return write.row_count

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Sink, "write", write_and_record)
        yield writes


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_and_get_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
