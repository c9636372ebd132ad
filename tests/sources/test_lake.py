from datetime import datetime
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from terrace.operators import checks
from terrace.sources import workspace
from terrace.sources.files import Sink
from terrace.sources.filesystem import Folder
from terrace.sources.lake import Lake, LoadMarker
from tests.support import row_multiset, data_files, run_and_get_plan, create_df


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_replace_supports_reading_from_target_table(spark, tmp_path, file_format):
    rows = [
        (1, " a\n", datetime(2025, 3, 9, 2, 30, 0, 1)),
        (2, "", None),
        (3, None, None),
    ]
    table = Lake(spark, str(tmp_path / "odd name=1"), file_format).table("t")
    table.replace(create_df(spark, "id int, text string, at timestamp_ntz", rows))
    assert table.replace(table.read().filter("id < 3")) == 2
    assert row_multiset(table.read()) == row_multiset(rows[:2])


def test_write_rolls_back_on_error_or_failed_check(spark, lake):
    table = lake.seeded("t", spark.range(100))
    original_files = data_files(table.path)
    # Use a single task so no other task is still being cancelled when the files are compared.
    failing_df = (
        table.read()
        .coalesce(1)
        .selectExpr("IF(id = 99, raise_error('broken'), 0L) AS id")
    )
    with pytest.raises(Exception, match="broken"):
        table.replace(failing_df)
    with pytest.raises(checks.ChecksFailedError):
        table.append(spark.range(1), [checks.unique("id")])
    assert row_multiset(table.read()) == row_multiset(spark.range(100))
    assert data_files(lake.root) == original_files


def test_staged_write_is_not_visible_until_published(spark, lake):
    table = lake.table("t")
    staged_write = table.stage(spark.range(1))
    with pytest.raises(FileNotFoundError):
        table.read()
    staged_write.publish()
    assert table.read().count() == 1


def test_table_directory_contains_only_current_rows(spark, lake):
    table = lake.seeded("t", spark.range(2))
    table.replace(spark.range(10, 12))
    table.append(spark.range(20, 21))
    assert row_multiset(spark.sql(f"FROM parquet.`{table.path}`")) == row_multiset(
        [(10,), (11,), (20,)]
    )
    assert row_multiset(spark.read.parquet(lake.path("_retired/*/t"))) == row_multiset(
        [(0,), (1,)]
    )


def test_store_rejects_directory_with_unmanaged_files(spark, lake):
    spark.range(1).write.parquet(lake.path("t"))
    with pytest.raises(FileExistsError):
        lake.store("t", spark.range(2))


@pytest.mark.parametrize("moves_made", range(6))
def test_multi_table_publish_is_atomic_on_crash(spark, lake, moves_made):
    replaced = lake.table("replaced")
    appended = lake.table("appended")
    for table in (replaced, appended):
        table.append(spark.range(1), load=LoadMarker("old"))
    df = spark.range(1, 3, numPartitions=2)
    original_move = Folder.move
    move_counter = count()
    staged_writes = replaced.stage(df), appended.stage(
        df, "append", [LoadMarker("new")]
    )

    def move_or_fail(folder, name, new_name):
        if next(move_counter) == moves_made:
            raise OSError("lost")
        original_move(folder, name, new_name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Folder, "move", move_or_fail)
        lake.publish(*staged_writes)
    state = (
        appended.read().count(),
        replaced.read().count(),
        appended.has_load(LoadMarker("new")),
    )
    assert state == ((3, 2, True) if moves_made else (1, 1, False))
    assert replaced.has_load(LoadMarker("old"))


def test_append_is_idempotent_per_load_and_enforces_schema(spark, lake):
    table = lake.seeded("t", spark.range(2))
    original_files = data_files(table.path)
    assert [
        table.append(spark.range(3), load=LoadMarker("night")) for _ in range(2)
    ] == [3, 0]
    assert table.read().count() == 5
    assert original_files.items() <= data_files(table.path).items()
    with pytest.raises(ValueError, match="cannot take"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_replace_partitions_only_affects_target_partitions(spark, lake):
    schema = "part string, value int"
    table = lake.table("t", partition_by="part")
    table.replace(create_df(spark, schema, [("007", 1), ("7", 2), ("x", 3)]))
    original_files = table.read(partitions=["007"]).inputFiles()
    table.replace_partitions(create_df(spark, schema, [("7", 9)]), clear=["x"])
    assert row_multiset(table.read()) == row_multiset([("007", 1), ("7", 9)])
    assert table.read(partitions=["007"]).inputFiles() == original_files
    assert "PartitionFilters: [isnotnull(part" in run_and_get_plan(
        table.read().filter("part = '7'")
    )


def test_streaming_load_markers_do_not_accumulate_files(spark, lake):
    table, file_counts = lake.table("t"), set()
    for position in "012":
        table.append(spark.range(0), load=LoadMarker("stream", position))
        file_counts.add(len(list(Path(lake.root).rglob("*"))))
    assert len(file_counts) == 1 and table.has_load(LoadMarker("stream", "2"))


def test_sink_returns_written_row_count(spark, tmp_path):
    path = str(tmp_path / "out")
    modes = ["ignore", "ignore", "append", "overwrite"]
    assert [Sink(path, mode=mode).write(spark.range(3)) for mode in modes] == [
        3,
        0,
        3,
        3,
    ]
    with pytest.raises(ValueError, match="unknown write mode"):
        Sink(path, mode="upsert")


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = spark.conf.get(workspace.SHARED_DIR_SETTING)
    assert all(
        shared_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_DIR_SETTING):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
