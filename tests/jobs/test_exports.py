"""Tests for jobs that read CSV files. All student records are synthetic test data."""

import os
from datetime import date
from pathlib import Path

import pytest

from terrace.jobs.bronze import exports
from terrace.jobs.bronze.lines import parse_records_by_header
from terrace.jobs.streams.arrivals import ingest_arrived_associations
from tests.support import row_multiset, data_files, create_df


def drop(base_dir: Path, entity: str, file_name: str, *lines: str) -> None:
    (base_dir / entity).mkdir(exist_ok=True)
    (base_dir / entity / file_name).write_text(
        "\r\n".join([exports.get_expected_header(entity), *lines])
    )


@pytest.fixture
def export_dir(tmp_path) -> str:
    drop(
        tmp_path,
        "student",
        "a.csv",
        '007,0001, Ana ,"Lee, ""Jr""",2010-01-02,1.50,extra',
        "",
    )
    drop(tmp_path, "student", "b.csv", "7,T2", "   ")
    drop(tmp_path, "school", "c.csv", "1,Elm,,0.9,2001-02-03", "2,Oak,,1,2001-02-30")
    drop(tmp_path, "association", "d.csv", "7,01,2024-08-20,3", "7,01,soon,K", ",02")
    return str(tmp_path)


def test_ingest_applies_only_lossless_casts(spark, lake, export_dir):
    assert row_multiset(
        exports.ingest_student_exports(spark, export_dir, lake.root, "night")
    ) == row_multiset(
        [
            (7, "0001", " Ana ", 'Lee, "Jr"', date(2010, 1, 2), "1.50"),
            (7, "T2", *[None] * 4),
        ]
    )
    files = data_files(lake.path("bronze"))
    assert all(path.name.endswith(".snappy.parquet") for path in files)
    exports.ingest_student_exports(spark, export_dir, lake.root, "night")
    assert data_files(lake.path("bronze")) == files


def test_schema_inference_falls_back_to_string_on_one_invalid_value(spark, export_dir):
    schema_df = exports.infer_export_schemas(spark, export_dir).filter(
        "entity = 'school'"
    )
    types = [row.inferred_type for row in schema_df.orderBy("column_no").collect()]
    assert types == ["integer", "string", "string", "float", "string"]


def test_roster_compares_join_keys_as_strings(spark, export_dir):
    assert row_multiset(exports.roster_from_exports(spark, export_dir)) == row_multiset(
        [("T2", "01")] * 2
    )


def test_each_new_file_is_ingested_exactly_once(spark, lake, export_dir):
    def ingest():
        return row_multiset(
            ingest_arrived_associations(spark, f"{export_dir}/association", lake.root)
        )

    initial_rows = [
        ("d.csv", 7, 1, date(2024, 8, 20), "3"),
        ("d.csv", 7, 1, None, "K"),
        ("d.csv", None, 2, None, None),
    ]
    assert ingest() == ingest() == row_multiset(initial_rows)
    drop(Path(export_dir), "association", "e.csv", "7,01,soon,K")
    assert ingest() == row_multiset([*initial_rows, ("e.csv", 7, 1, None, "K")])


def test_new_file_with_old_modification_time_is_ingested(spark, lake, export_dir):
    source_dir = f"{export_dir}/association"
    ingest_arrived_associations(spark, source_dir, lake.root)
    drop(Path(export_dir), "association", "old.csv", "8,01,2020-08-20,1")
    os.utime(f"{source_dir}/old.csv", (1_600_000_000, 1_600_000_000))
    for _ in range(2):
        bronze_df = ingest_arrived_associations(spark, source_dir, lake.root)
        assert bronze_df.filter("file_name = 'old.csv'").count() == 1


def test_schema_drift_preserves_all_columns(spark):
    files = {"a": ["Id,id,Room", "1,2,3"], "b": ["id,Bus,Id,Id", "4,5,6,7"]}
    rows = [
        (name, n, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines)
    ]
    lines_df = create_df(
        spark, "file_name string, line_id int, line_no int, line_text string", rows
    )
    assert [
        row.asDict()
        for row in parse_records_by_header(lines_df, ["Id"]).orderBy("Id").collect()
    ] == [
        {"Id": "1", "id_": "2", "Room": "3", "Bus": None},
        {"Id": "6", "id_": "4", "Room": None, "Bus": "5"},
    ]


def test_wide_header_adds_all_new_columns(spark):
    column_names = [f"extra{index:03d}" for index in range(150)]
    rows = [("a", n, n, ",".join(column_names)) for n in (1, 2)]
    lines_df = create_df(
        spark, "file_name string, line_id int, line_no int, line_text string", rows
    )
    record = parse_records_by_header(lines_df, ["Id"]).first()
    assert record.asDict() == {"Id": None} | dict(zip(column_names, column_names))


@pytest.mark.parametrize("digits", [19, 38])
def test_large_integers_are_stored_as_numeric(spark, lake, tmp_path, digits):
    drop(tmp_path, "student", "a.csv", "007", "1" * digits)
    for batch_id in ("first", "second"):
        exports.ingest_student_exports(spark, str(tmp_path), lake.root, batch_id)
    stored_df = spark.read.parquet(lake.path("bronze/student_exports"))
    assert row_multiset(stored_df) == row_multiset(
        (key, *[None] * 5) for key in (7, int("1" * digits))
    )
