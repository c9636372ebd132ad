"""Test that stalled attempts are detected without joining every step in a micro-batch."""

from datetime import datetime, timedelta

import pytest

from terrace.jobs.streams import alerts
from terrace.operators.joins import balanced_join
from terrace.streaming import sinks
from tests.support import row_multiset, create_df

LOG_SCHEMA = """
    pipeline_name string, batch_id string, step_name string, event_name string,
    logged_at timestamp_ntz"""
MINUTES_PER_WEEK = 7 * 24 * 60


def at(minute):
    return None if minute is None else datetime(2025, 6, 3) + timedelta(minutes=minute)


def start(step, minute):
    return "flow", "batch", step, "STEP_START", at(minute)


def end(step, minute):
    return "flow", "batch", step, "STEP_END", at(minute)


@pytest.fixture
def deliver(spark, lake, tmp_path):
    def process_batch(*events):
        source_dir = str(tmp_path / "inbox")
        create_df(spark, LOG_SCHEMA, events).coalesce(1).write.parquet(
            source_dir, "append"
        )
        stalled_df = alerts.track_stalled_steps(
            spark.readStream.schema(LOG_SCHEMA).parquet(source_dir), lake
        )
        return row_multiset(stalled_df.select("step_name", "started_at"))

    return process_batch


def test_joins_only_open_time_buckets_and_possibly_stored_keys(deliver, monkeypatch):
    def capture_joined_steps(module):
        steps = set()

        def join_spy(left_df, right_df, *args):
            steps.update(row.step_name for row in right_df.collect())
            return balanced_join(left_df, right_df, *args)

        monkeypatch.setattr(module, "balanced_join", join_spy)
        return steps

    deliver(end("late", 10))
    alert_steps = capture_joined_steps(alerts)
    sink_steps = capture_joined_steps(sinks)
    stalled = deliver(
        start("late", 5), start("quick", 61), end("quick", 62), start("hung", 70)
    )
    assert stalled == row_multiset([("hung", at(70))])
    assert (alert_steps, sink_steps) == ({"hung"}, {"late"})


def test_handles_nulls_duplicates_retries_and_late_end_events(deliver):
    assert deliver() == row_multiset([])
    ignored = [
        start(None, 1),
        start("untimed", None),
        end("twice", None),
        end("unstarted", 1),
    ]
    retried = [
        start("retried", 1),
        end("retried", 2),
        start("retried", 3),
        start("retried", 4),
    ]
    others = [
        start("instant", 5),
        end("instant", 5),
        start("twice", 29),
        start("twice", 29),
    ]
    assert deliver(*ignored, *retried, *others) == row_multiset(
        [("retried", at(3)), ("retried", at(4)), ("twice", at(29))]
    )
    assert deliver(
        end("retried", 34), end("twice", 60), start("next", MINUTES_PER_WEEK)
    ) == row_multiset(
        [("retried", at(3)), ("twice", at(29)), ("next", at(MINUTES_PER_WEEK))]
    )
    assert deliver(end("twice", 59)) == row_multiset(
        [("retried", at(3)), ("next", at(MINUTES_PER_WEEK))]
    )
