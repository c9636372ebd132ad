"""Test that streaming jobs produce the same results regardless of row order or restarts."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from terrace.jobs import get_equivalent_sql
from terrace.jobs.inputs import SCHEMAS, InputTables
from terrace.jobs.streams import alerts, changes
from terrace.sources.lake import Lake
from tests.support import assert_matches_sql, row_multiset, data_files

# Each entry is (job, stream processing function, source table).
STREAMS = [
    (changes.stream_change_dedup, changes.land_unique_changes, "source_enrollments"),
    (
        changes.stream_enrollment_upsert,
        changes.track_current_enrollments,
        "source_enrollments",
    ),
    (changes.stream_school_history, changes.track_school_history, "source_schools"),
    (changes.stream_change_bursts, changes.track_change_bursts, "source_enrollments"),
    (changes.stream_quality_monitor, changes.track_daily_quality, "source_enrollments"),
    (changes.stream_fact_enrich, changes.land_resolved_changes, "source_enrollments"),
    (alerts.stream_failure_alerts, alerts.track_failure_alerts, "run_log"),
    (alerts.stream_stalled_steps, alerts.track_stalled_steps, "run_log"),
]

# Static tables passed to a job's processing function in addition to the stream.
STATIC_TABLES = {changes.stream_fact_enrich: ("target_students", "target_schools")}

# Reference SQL for sink tables that have more columns than the job returns.
WIDER_TABLES = {
    changes.stream_change_dedup: "SELECT DISTINCT * FROM source_enrollments"
}


@pytest.mark.parametrize(("job", "track", "table"), STREAMS)
def test_handles_out_of_order_rows_and_recovers_from_crash(
    spark, lake, awkward_dir, tmp_path, job, track, table
):
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    original_publish = Lake.publish

    def write_batch(index):
        pq.write_table(
            rows.take(shuffled_indices[index::3]), source_dir / f"{index}.parquet"
        )

    def run_stream():
        static_dfs = (
            InputTables(spark, awkward_dir)[name] for name in STATIC_TABLES.get(job, ())
        )
        return track(
            spark.readStream.schema(SCHEMAS[table]).parquet(str(source_dir)),
            lake,
            *static_dfs,
        )

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("lost between the write and the stream's own commit")

    write_batch(0)
    run_stream()
    write_batch(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Lake, "publish", publish_and_crash)
        run_stream()
    write_batch(2)
    assert_matches_sql(
        run_stream(), awkward_dir, WIDER_TABLES.get(job) or get_equivalent_sql(job)
    )


@pytest.mark.parametrize(("job", "table"), [(job, table) for job, _, table in STREAMS])
def test_partial_then_full_replay_matches_single_replay(
    spark, lake, awkward_dir, tmp_path, job, table
):
    partial_dir = shutil.copytree(awkward_dir, tmp_path / "part")
    rows = pq.read_table(partial_dir / f"{table}.parquet")
    sampled_indices = random.Random(0).sample(range(len(rows)), len(rows) // 2)
    pq.write_table(rows.take(sampled_indices), partial_dir / f"{table}.parquet")
    job(spark, str(partial_dir), lake.root)
    assert_matches_sql(
        job(spark, awkward_dir, lake.root), awkward_dir, get_equivalent_sql(job)
    )


def test_replay_is_idempotent(spark, lake, tiny_dir):
    initial_rows = row_multiset(changes.stream_fact_enrich(spark, tiny_dir, lake.root))
    files = data_files(lake.root)
    assert (
        row_multiset(changes.stream_fact_enrich(spark, tiny_dir, lake.root))
        == initial_rows
    )
    assert data_files(lake.root) == files
