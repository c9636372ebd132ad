"""Test the tables that jobs persist to the lake and how reruns affect them."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from terrace.jobs import discover_jobs, get_equivalent_sql
from terrace.jobs.bronze.landing import nullify_blank_emails
from terrace.jobs.flows.drill import configured_flow_run
from terrace.jobs.flows.transforms import roster_preview
from terrace.jobs.history.merges import merge_enrollment_versions
from terrace.jobs.history.rollback import RevertibleEnrollmentTable
from terrace.jobs.inputs import InputTables
from terrace.jobs.monitoring.compaction import compact_run_log
from terrace.plans.nightly import FeedHistoryChangedError
from terrace.sources.workspace import materialize
from tests.awkward_tables import EdgeCaseTables, write_tables
from tests.support import (
    assert_matches_sql,
    row_multiset,
    data_files,
    duckdb_rows,
    create_df,
    recorded_writes,
)

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def growing_dirs(spark, tmp_path_factory):
    """Return two input directories: a snapshot as of the end of June, and the full dataset."""
    tables = EdgeCaseTables(seed=3).all()
    june_snapshot = {
        name: [
            row for row in rows if not name.startswith("source_") or row[-2].month <= 6
        ]
        for name, rows in tables.items()
    }
    return [
        write_tables(tmp_path_factory.mktemp("inputs"), dataset)
        for dataset in (june_snapshot, tables)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "hub_student_merge",
        "hub_school_load",
        "link_enrollment_load",
        "sat_student_demographics_load",
        "silver_vault_build",
        "student_scd1_merge",
        "enrollment_daily_upsert",
        "fact_late_dimension_load",
        "medallion_full_run",
    ],
)
def test_incremental_load_with_rerun_matches_full_load(spark, lake, growing_dirs, name):
    partial_dir, full_dir = growing_dirs
    for data_dir in (partial_dir, full_dir, full_dir):
        result_df = JOBS[name](spark, data_dir, lake.root)
    assert_matches_sql(result_df, full_dir, get_equivalent_sql(JOBS[name]))


@pytest.mark.parametrize("name", ["pending_batch_load", "bronze_stamped_append"])
def test_completed_batches_are_not_rewritten(spark, lake, tiny_dir, name):
    initial_rows = row_multiset(JOBS[name](spark, tiny_dir, lake.root))
    files = data_files(lake.root)
    assert row_multiset(JOBS[name](spark, tiny_dir, lake.root)) == initial_rows
    assert data_files(lake.root) == files


def test_repeated_merges_add_no_versions_or_keys(spark, lake, awkward_dir):
    schools = row_multiset(JOBS["school_scd2_merge"](spark, awkward_dir, lake.root))
    assert (
        row_multiset(JOBS["school_scd2_merge"](spark, awkward_dir, lake.root))
        == schools
    )
    keys = row_multiset(
        JOBS["dim_student_key_extend"](spark, awkward_dir, lake.root).drop("is_new")
    )
    assert (
        row_multiset(
            JOBS["dim_student_key_extend"](spark, awkward_dir, lake.root).drop("is_new")
        )
        == keys
    )


def test_merge_after_backfill_leaves_history_unchanged(spark, lake, awkward_dir):
    history_df = JOBS["enrollment_history_backfill"](spark, awkward_dir, lake.root)
    assert row_multiset(
        merge_enrollment_versions(history_df, InputTables(spark, awkward_dir), lake)
    ) == row_multiset(history_df)
    null_key_sql = "FROM source_enrollments WHERE enrollment_key IS NULL"
    assert_matches_sql(
        lake.read("rejects/history/merged_enrollments"), awkward_dir, null_key_sql
    )


def test_daily_upsert_writes_changed_keys_without_scanning_target(
    spark, lake, sample_dir, tmp_path
):
    feed_file = "source_enrollments.parquet"
    last_load_date = date(2025, 8, 31)
    earlier_rows = pq.read_table(
        f"{sample_dir}/{feed_file}", filters=[("load_date", "<", last_load_date)]
    )
    pq.write_table(earlier_rows, tmp_path / feed_file)
    (tmp_path / "target_enrollments.parquet").symlink_to(
        f"{sample_dir}/target_enrollments.parquet"
    )
    JOBS["enrollment_daily_upsert"](spark, str(tmp_path), lake.root)
    files = data_files(lake.root)

    with recorded_writes() as writes:
        JOBS["enrollment_daily_upsert"](spark, sample_dir, lake.root)
    (key_and_reject_counts,) = duckdb_rows(
        sample_dir,
        "SELECT count(DISTINCT enrollment_key), count(*) - count(enrollment_key)"
        f" FROM source_enrollments WHERE load_date = '{last_load_date}'",
    )
    assert sorted(write.row_count for write in writes) == sorted(key_and_reject_counts)
    assert all(write.plan.count("FileScan") == 1 for write in writes)
    assert files.items() < data_files(lake.root).items()


@pytest.mark.parametrize(
    ("name", "refusal"),
    [
        ("enrollment_daily_upsert", FeedHistoryChangedError),
        ("link_enrollment_load", FeedHistoryChangedError),
        ("sat_student_demographics_load", FeedHistoryChangedError),
        ("fact_late_dimension_load", FeedHistoryChangedError),
        ("approx_rolling_students", FeedHistoryChangedError),
        ("silver_vault_build", SparkRuntimeException),
    ],
)
def test_late_rows_for_processed_load_date_raise_error(
    spark, lake, tmp_path, name, refusal
):
    def write_feeds(row_count: int) -> str:
        row_metadata = [
            (n, (datetime(2025, 8, 30, n), date(2025, 8, 31), "b"))
            for n in range(row_count)
        ]
        feeds = {
            "source_students": [
                (n, 1, None, f"name {n}", *[None] * 5, *meta)
                for n, meta in row_metadata
            ],
            "source_enrollments": [
                (n, f"E{n}", n, 1, *[None] * 4, *meta) for n, meta in row_metadata
            ],
        }
        return write_tables(tmp_path / str(row_count), feeds)

    JOBS[name](spark, write_feeds(1), lake.root)
    with pytest.raises(refusal, match="2025-08-31"):
        JOBS[name](spark, write_feeds(2), lake.root)


def test_load_date_rollback_is_incremental_and_idempotent(spark, lake, awkward_dir):
    inputs = InputTables(spark, awkward_dir)
    load_dates = [date(2025, 9, 2), date(2025, 5, 1)]
    baseline_df = inputs["target_enrollments"]
    changes_df = inputs.keyed("source_enrollments")
    rolled_back, expected = (
        RevertibleEnrollmentTable(lake.area(name)) for name in "ab"
    )
    rolled_back.load(baseline_df, changes_df)
    for load_date in [*load_dates, load_dates[0]]:
        rolled_back.withdraw([load_date])
    expected.load(
        baseline_df, changes_df.filter(~changes_df.load_date.isin(load_dates))
    )
    assert row_multiset(rolled_back.current.read()) == row_multiset(
        expected.current.read()
    )


def test_late_arriving_student_keeps_placeholder_surrogate_key(
    spark, lake, sample_dir, tmp_path
):
    for feed_file in ("source_students.parquet", "source_enrollments.parquet"):
        before_july = [("load_date", "<", date(2025, 7, 1))]
        pq.write_table(
            pq.read_table(f"{sample_dir}/{feed_file}", filters=before_july),
            tmp_path / feed_file,
        )
    JOBS["fact_late_dimension_load"](spark, str(tmp_path), lake.root)
    dimension = lake.table("gold/dim_student_arrival")
    join_keys = ["student_key", "dim_student_id"]
    placeholders_df = materialize(dimension.read().filter("is_placeholder"))
    JOBS["fact_late_dimension_load"](spark, sample_dir, lake.root)
    assert not placeholders_df.join(
        dimension.read().filter("NOT is_placeholder"), join_keys
    ).isEmpty()
    assert placeholders_df.join(dimension.read(), join_keys, "left_anti").isEmpty()
    facts_df = lake.read("gold/fact_enrollment_change").dropna(subset="student_key")
    assert facts_df.join(dimension.read(), join_keys, "left_anti").isEmpty()


def test_quality_gate_publishes_or_quarantines_whole_batches(spark, lake, awkward_dir):
    JOBS["dq_batch_publish_gate"](spark, awkward_dir, lake.root)
    published_df = lake.read("bronze/checked_enrollments")
    quarantined_df = lake.read("quarantine/enrollments")
    assert_matches_sql(
        published_df.union(quarantined_df), awkward_dir, "FROM source_enrollments"
    )
    assert (
        published_df.join(quarantined_df, "batch_id").isEmpty()
        and not published_df.isEmpty()
    )


@pytest.mark.parametrize(
    ("operator", "passed"), [(">=", True), (">", False), ("=>", False)]
)
def test_rule_suite_passes_only_if_all_rules_pass(
    spark, lake, tmp_path, operator, passed
):
    metric = ("source_schools", None, "row_count")
    rules = [(1, *metric, "==", 0), (2, *metric, operator, 0)]
    JOBS["dq_rule_suite"](
        spark, write_tables(tmp_path / "in", {"dq_rules": rules}), lake.root
    )
    assert lake.read("quality/rule_verdict").first().passed is passed


def test_summary_refresh_drops_empty_groups(spark, lake, awkward_dir):
    counts_df = JOBS["gold_summary_refresh"](spark, awkward_dir, lake.root)
    assert not counts_df.filter("count_after = 0").isEmpty()
    expected_df = counts_df.filter("count_after > 0")[
        ["school_key", "enrollment_status", "count_after"]
    ]
    assert row_multiset(lake.read("gold/enrollment_summary")) == row_multiset(
        expected_df
    )


def test_repaired_history_passes_scd_checks_and_accounts_for_all_rows(
    spark, lake, awkward_dir, tmp_path
):
    repaired_df = JOBS["school_history_repair"](spark, awkward_dir, lake.root)
    all_ids_df = repaired_df.union(lake.read("rejects/schools_repaired")).select(
        "version_id"
    )
    assert_matches_sql(all_ids_df, awkward_dir, "SELECT version_id FROM target_schools")
    repaired_dir = write_tables(
        tmp_path / "in", {"target_schools": list(row_multiset(repaired_df))}
    )
    assert JOBS["dq_scd_integrity"](spark, repaired_dir).filter("NOT passed").isEmpty()
    assert row_multiset(
        JOBS["school_history_repair"](spark, repaired_dir)
    ) == row_multiset(repaired_df)


def test_failure_drill_logs_error_and_skips_downstream_writes(spark, lake, awkward_dir):
    ((student_count, surname_count),) = duckdb_rows(
        awkward_dir,
        "SELECT count(*), count(DISTINCT [last_surname]) FROM source_students"
        " WHERE student_usi IS NOT NULL",
    )
    events = configured_flow_run(spark, awkward_dir, lake.root).orderBy("seq").collect()
    assert [
        (event.event_name, event.step_name, event.row_count) for event in events
    ] == [
        ("PIPELINE_START", None, None),
        *[("STEP_START", "students", None), ("STEP_END", "students", student_count)],
        *[("STEP_START", "surnames", None), ("STEP_END", "surnames", surname_count)],
        *[("STEP_START", "audit", None), ("STEP_FAIL", "audit", None)] * 2,
        ("PIPELINE_END", None, None),
    ]
    for event in events:
        assert (event.duration_sec is not None) == (event.event_name == "STEP_END")
        assert (event.error_message is not None) == (event.event_name == "STEP_FAIL")
    assert not data_files(lake.path("drill/audit")) and not data_files(
        lake.path("drill/export")
    )


def test_preview_is_subset_of_full_roster(spark, awkward_dir):
    roster_sql = (
        "SELECT student_unique_id, school_id"
        " FROM source_students JOIN school_associations USING (student_usi)"
    )
    full_roster = row_multiset(duckdb_rows(awkward_dir, roster_sql))
    preview = row_multiset(roster_preview(spark, awkward_dir))
    assert preview.total() == 100 and preview <= full_roster
    assert row_multiset(roster_preview(spark, awkward_dir, rows=10**6)) == full_roster


def test_compaction_preserves_events_and_splits_only_large_partitions(
    spark, lake, awkward_dir
):
    log_path = f"{awkward_dir}/run_log.parquet"
    assert {
        partition.data_files
        for partition in compact_run_log(spark, log_path, lake.root).collect()
    } == {1}
    partitions = compact_run_log(spark, log_path, lake.root, rows_per_file=50).collect()
    assert all(
        (partition.data_files > 1) == (partition.row_count > 50)
        for partition in partitions
    )
    compacted_df = lake.read("logs/run_log_by_day").drop("log_date")
    original_df = spark.read.parquet(log_path)
    assert (
        compacted_df.exceptAll(original_df).isEmpty()
        and original_df.exceptAll(compacted_df).isEmpty()
    )


def test_blank_emails_are_nullified_in_place(spark, lake):
    table = lake.seeded(
        "students", create_df(spark, "email string", [("",), ("  ",), (" a ",)])
    )
    nullify_blank_emails(table)
    assert row_multiset(table.read()) == row_multiset([(None,), (None,), (" a ",)])
