"""Job tests on small synthetic inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from terrace.jobs import discover_jobs
from terrace.jobs.inputs import SCHEMAS
from tests.awkward_tables import write_tables
from tests.support import row_multiset

JOBS = discover_jobs()
EVENT_COLUMNS = "pipeline_name batch_id step_name event_name logged_at"


def july(day: int) -> date:
    return date(2025, 7, day)


def august(day: int) -> date:
    return date(2025, 8, day)


def at(day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2025, 7, day, hour, minute)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as a space-separated header plus rows. Omitted columns are null."""

    def pad_to_schema(table: str, header: str, *rows: tuple) -> list[tuple]:
        schema = SCHEMAS[table]
        columns = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).names
        return [
            tuple(map(dict(zip(header.split(), row, strict=True)).get, columns))
            for row in rows
        ]

    def run_job(job: str, **tables: list):
        padded_tables = {
            table: pad_to_schema(table, *spec) for table, spec in tables.items()
        }
        return row_multiset(
            JOBS[job](spark, write_tables(tmp_path / "in", padded_tables))
        )

    return run_job


def test_star_schema_resolves_keys_for_latest_enrollment_record(run):
    assert run(
        "gold_star_build",
        source_students=["student_usi", (30,), (None,), (10,), (30,)],
        source_schools=["school_id", (7,)],
        source_enrollments=[
            "enrollment_key modified_at change_id student_key school_key enrollment_status"
            " enrollment_date graduation_date",
            ("a", at(1), 9, 10, 7, "OLD", None, None),
            ("a", at(2), 1, 10, 7, "TIED", None, None),
            ("a", at(2), 2, 30, 7, " new", july(1), july(1)),
            ("b", at(1), 3, 99, None, None, july(1), None),
            ("c", at(1), 4, 10, 7, "FINE", july(1), july(2)),
            ("c", at(2), 5, 10, 7, "BACKWARDS", july(2), july(1)),
            (None, at(1), 6, 10, 7, "KEYLESS", None, None),
        ],
    ) == row_multiset(
        [("a", 2, 1, " new", july(1), july(1)), ("b", None, None, None, july(1), None)]
    )


def test_step_status_reflects_latest_events(run):
    assert run(
        "run_step_summary",
        run_log=[
            "step_name event_name logged_at duration_sec row_count error_message",
            *[("retried", "STEP_START", at(1), None, None, None)] * 2,
            ("retried", "STEP_FAIL", at(2), None, None, "busy"),
            ("retried", "STEP_START", at(3), None, None, None),
            ("retried", "STEP_END", at(4), 2.5, 7, None),
            ("retried", "STEP_END", at(5), float("nan"), 6, None),
            ("broken", "STEP_FAIL", at(1), None, None, "z first"),
            ("broken", "STEP_FAIL", at(2), None, None, "a tie"),
            ("broken", "STEP_FAIL", at(2), None, None, "b tie"),
            ("running", "STEP_FAIL", at(1), None, None, "busy"),
            ("running", "STEP_START", at(2), None, None, None),
            (None, "STEP_START", at(1), None, None, None),
        ],
    ) == row_multiset(
        [
            (None, None, "retried", "success", 2, 1, 2.5, 7, None),
            (None, None, "broken", "failed", 0, 3, None, None, "b tie"),
            (None, None, "running", "unfinished", 1, 1, None, None, None),
        ]
    )


def test_late_arriving_change_restates_adjacent_versions(run):
    assert run(
        "history_late_restatement",
        source_enrollments=[
            "change_id enrollment_key enrollment_status modified_at load_date",
            (1, "a", "ACTIVE", at(1), july(2)),
            (2, "a", "ON_LEAVE", at(20), july(21)),
            (3, "a", "ON_LEAVE", at(10), august(1)),
            (4, "b", "ACTIVE", at(1), july(2)),
            (5, "b", "ACTIVE", at(5), august(3)),
        ],
    ) == row_multiset(
        [
            ("a", july(1), "changed", "ACTIVE", "ACTIVE", july(20), july(10)),
            ("a", july(10), "added", None, "ON_LEAVE", None, None),
            ("a", july(20), "removed", "ON_LEAVE", None, None, None),
        ]
    )


def test_invalid_csv_line_is_quarantined_with_first_error(run):
    lines = [
        "header",
        '007,0042," Ana ","Lee, ""Jr""",2012-02-29,',
        "   ",
        ",too,few",
        ",1,a,b,never,e",
        " 7,1,a,b,never,e",
        f"{'1' * 19},1,a,b,,e",
        "7,1,a,b,2011-02-29,e",
    ]
    numbered_lines = [(n, "student", n, text) for n, text in enumerate(lines, start=1)]
    reasons = ["field_count", "missing_key", "bad_key", "bad_key", "bad_date"]
    actual = run(
        "csv_typed_quarantine",
        csv_lines=["line_id entity line_no line_text", *numbered_lines],
    )
    assert actual == row_multiset(
        [
            (2, None, 7, "0042", " Ana ", 'Lee, "Jr"', date(2012, 2, 29), None),
            *((n, reason, *[None] * 6) for n, reason in enumerate(reasons, start=4)),
        ]
    )


def test_failure_impacts_all_downstream_steps(run):
    assert run(
        "run_failure_impact",
        flow_steps=[
            "pipeline_name step_name depends_on",
            ("f", "a", ["c"]),
            ("f", "b", ["a", "mended"]),
            ("f", "c", ["b", None]),
            ("f", "d", ["mended"]),
            ("other", "x", ["a"]),
        ],
        run_log=[
            EVENT_COLUMNS,
            *(("f", "n", step, "STEP_FAIL", at(1)) for step in ("a", "b", "mended")),
            *(("f", "n", step, "STEP_END", at(2)) for step in ("c", "mended")),
        ],
    ) == row_multiset(
        [
            ("f", "n", "a", 1, 2, False),
            ("f", "n", "b", 1, 1, False),
            ("f", "n", "c", 2, 1, True),
        ]
    )


def test_lint_flags_only_cycle_members_as_cyclic(run):
    assert run(
        "flow_definition_lint",
        flow_steps=[
            "pipeline_name step_name stage_name depends_on",
            ("f", "a", "bronze", ["b"]),
            ("f", "b", "silver", ["a", "ghost"]),
            ("f", "between", "gold", ["b"]),
            ("f", "loop", "gold", ["between", "loop"]),
            *[("f", "twice", "gold", None)] * 2,
        ],
    ) == row_multiset(
        [
            ("f", "a", "later_stage", "b"),
            ("f", "b", "undefined", "ghost"),
            ("f", "twice", "defined_twice", None),
            *(("f", step, "on_cycle", None) for step in ("a", "b", "loop")),
        ]
    )


def test_code_from_wrong_code_set_is_unknown(run):
    assert run(
        "dq_unknown_codes",
        code_values=["code_id code_set", (1, "language"), (2, "exit_type")],
        source_students=["language_id", (1,), (2,), (2,), (None,)],
    ) == row_multiset([("source_students", "language_id", 2, 2)])


def test_reconciles_latest_logged_row_count_with_batch(run):
    load_event = ("enrollment_daily", "enrollments", "STEP_END")
    logged_counts = [
        ("right", at(1), 9),
        ("right", at(2), 2),
        ("wrong", at(1), 5),
        ("gone", at(1), 3),
    ]
    assert run(
        "dq_logged_row_counts",
        source_enrollments=[
            "batch_id",
            ("right",),
            ("right",),
            ("wrong",),
            ("silent",),
        ],
        run_log=[
            "pipeline_name step_name event_name batch_id logged_at row_count",
            *((*load_event, *entry) for entry in logged_counts),
        ],
    ) == row_multiset(
        [
            ("right", 2, 2, "matched"),
            ("wrong", 1, 5, "mismatched"),
            ("silent", 1, None, "unlogged"),
            ("gone", 0, 3, "lost"),
        ]
    )


def test_arrival_delay_shares_are_cumulative(run):
    feed = ["modified_at load_date", *[(at(1, 23), july(2))] * 3, (at(1), july(11))]
    assert run("dq_arrival_delays", source_schools=feed) == row_multiset(
        [("source_schools", 1, 3, 0.75), ("source_schools", 10, 1, 1.0)]
    )


def test_concurrent_attendance_requires_distinct_schools(run):
    assert run(
        "dq_concurrent_attendance",
        school_associations=[
            "student_usi school_id entry_date exit_date",
            *[
                (1, 7, july(1), july(10)),
                (1, 7, july(2), july(9)),
                (1, 8, july(10), None),
            ],
            *[(2, 7, july(1), july(9)), (2, 8, july(10), None)],
        ],
    ) == row_multiset([(1, july(10), july(10), 2)])


def test_lifecycle_keeps_earliest_date_per_milestone(run):
    statuses = [("a", "registered ", 1), ("a", "ACTIVE", 4), ("a", "ACTIVE", 9)]
    statuses += [("b", "ACTIVE", 1), ("b", "REGISTERED", 2), ("b", "WITHDRAWN", 3)]
    changes = [(key, status, at(day)) for key, status, day in statuses]
    assert run(
        "fact_enrollment_lifecycle",
        source_enrollments=["enrollment_key enrollment_status modified_at", *changes],
    ) == row_multiset(
        [
            ("a", july(1), july(4), None, None, 3),
            ("b", july(2), july(1), july(3), None, None),
        ]
    )


def test_cohort_retention_counts_retained_transferred_and_exited_students(run):
    first_year = [(student, 7, 2024) for student in (1, 1, 2, 3)]
    associations = [
        "student_usi school_id school_year",
        *first_year,
        (1, 7, 2025),
        (2, 8, 2025),
    ]
    assert run(
        "school_cohort_retention", school_associations=associations
    ) == row_multiset(
        [(7, 2024, 3, 1, 1, 1), (7, 2025, 1, 0, 0, 1), (8, 2025, 1, 0, 0, 1)]
    )


def test_retry_yield_counts_runs_with_at_least_n_failures(run):
    batches = {
        "a": "FAIL END",
        "b": "FAIL",
        "c": "FAIL FAIL END",
        "d": "FAIL END",
        "e": "END",
    }
    events = [
        ("f", batch, "s", f"STEP_{event}", at(day))
        for batch, history in batches.items()
        for day, event in enumerate(history.split(), start=1)
    ]
    assert run("run_retry_yield", run_log=[EVENT_COLUMNS, *events]) == row_multiset(
        [("s", 1, 2, 1, 4, 0.5), ("s", 2, 1, 0, 1, 1.0)]
    )


def test_rollback_reverts_bad_batches_and_preserves_later_batches(run):
    assert run(
        "enrollment_batch_rollback",
        target_enrollments=[
            "enrollment_key student_key enrollment_status",
            ("old", 1, "ACTIVE"),
        ],
        source_enrollments=[
            "enrollment_key student_key enrollment_status load_date",
            ("old", 2, "CORRUPT", august(18)),
            ("phantom", 2, "CORRUPT", august(19)),
            *[
                ("reborn", 2, "CORRUPT", august(20)),
                ("reborn", 3, "ACTIVE", august(21)),
            ],
            *[("healed", 4, "NEW", august(17)), ("healed", 4, "CORRUPT", august(18))],
            ("healed", 4, None, august(25)),
        ],
    ) == row_multiset(
        [
            ("old", "restored", 1, None, "ACTIVE", None),
            ("phantom", "removed", None, None, None, None),
            ("reborn", "restored", 3, None, "ACTIVE", None),
            ("healed", "kept", 4, None, None, None),
        ]
    )


def test_late_arriving_change_merges_bursts_across_week_boundary(run):
    timestamps = [at(6, 23), at(7, 1), at(7, 0)]
    assert run(
        "stream_change_bursts",
        source_enrollments=[
            "change_id enrollment_key modified_at load_date",
            *(
                (n, "a", timestamp, july(10 + n))
                for n, timestamp in enumerate(timestamps)
            ),
            (3, "a", at(7, 2, 1), july(9)),
        ],
    ) == row_multiset([("a", at(6, 23), at(7, 1), 3)])
