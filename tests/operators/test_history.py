import random
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from terrace.operators import checks, scd
from terrace.operators.periods import merge_periods
from terrace.operators.temporal import as_of_join
from terrace.session import overridden
from terrace.sources.workspace import materialize
from tests.support import row_multiset, create_df, get_physical_plan

HISTORY_SCHEMA = (
    "key int, value string, start_date date, end_date date, current_flag int"
)


def day(offset: int | None) -> date | None:
    return None if offset is None else date(1970, 1, 1) + timedelta(days=offset)


def test_scd1_overwrites_with_null_and_preserves_insert_only_columns(spark):
    schema = "key int, owner string, email string"
    target_df = create_df(spark, schema, [(1, None, "x"), (2, "b", "y")])
    source_df = create_df(spark, schema, [(1, "new", None), (3, None, None)])
    merged_df = scd.scd1_merge(target_df, source_df, ["key"], insert_only=["owner"])
    assert row_multiset(merged_df) == row_multiset(
        [(1, None, None), (2, "b", "y"), (3, None, None)]
    )


def test_scd2_tracks_change_from_null_and_is_idempotent(spark):
    history_df = create_df(
        spark, HISTORY_SCHEMA, [(key, None, day(0), None, 1) for key in (1, 2, 3)]
    )
    source_df = create_df(
        spark, "key int, value string", [(1, "A"), (2, None), (4, "B")]
    )
    merged_df = scd.scd2_merge(history_df, source_df, ["key"], ["value"], day(5))
    assert row_multiset(merged_df) == row_multiset(
        [
            (1, None, day(0), day(5), 0),
            (1, "A", day(5), None, 1),
            (2, None, day(0), None, 1),
            (3, None, day(0), None, 1),
            (4, "B", day(5), None, 1),
        ]
    )
    assert row_multiset(
        scd.scd2_merge(merged_df, source_df, ["key"], ["value"], day(6))
    ) == row_multiset(merged_df)


def test_scd2_does_not_shuffle_closed_versions(spark):
    history_df = create_df(
        spark, HISTORY_SCHEMA, [(1, "A", day(0), day(1), 0), (1, "B", day(1), None, 1)]
    )
    source_df = create_df(spark, "key int, value string", [(1, "C")])
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf):
        plan = get_physical_plan(
            scd.scd2_merge(
                materialize(history_df), source_df, ["key"], ["value"], day(5)
            )
        )
    closed_branch = plan.split("FileScan")[0]
    assert "Union" in closed_branch and "Exchange" not in closed_branch


STATES = st.dictionaries(
    st.integers(0, 9), st.sampled_from([None, "A", "B"]), min_size=5
)


@given(st.lists(STATES, min_size=4, max_size=4))
def test_scd2_backfill_matches_daily_merges(spark, snapshots):
    merged_df = create_df(spark, HISTORY_SCHEMA, [])
    for offset, snapshot in enumerate(snapshots):
        source_df = create_df(spark, "key int, value string", snapshot.items())
        merged_df = scd.scd2_merge(
            merged_df, source_df, ["key"], ["value"], day(offset)
        )
        merged_df = create_df(spark, HISTORY_SCHEMA, row_multiset(merged_df).elements())
    dated_rows = [
        (*row, day(n))
        for n, snapshot in enumerate(snapshots)
        for row in snapshot.items()
    ]
    changes_df = create_df(spark, "key int, value string, start_date date", dated_rows)
    backfilled_df = scd.build_scd2_history(changes_df, ["key"], [], ["value"]).select(
        *merged_df.columns
    )
    assert row_multiset(backfilled_df) == row_multiset(merged_df)
    integrity_checks = [
        checks.one_current_version("key"),
        checks.contiguous_versions("key"),
    ]
    checks.enforce_checks(backfilled_df, integrity_checks, subject="history")


@pytest.mark.parametrize("short_history", [0, 20, 1000])
def test_as_of_join_matches_brute_force_lookup(spark, short_history):
    rng = random.Random(short_history)
    versions = []
    for version_id in range(150):
        start = rng.randint(-300, 300)
        end = (
            None
            if rng.random() < 0.03
            else start + rng.choice([-3, 0, 1, 2, 7, 16, 33, 200])
        )
        versions.append((rng.choice([1] * 12 + [2]), version_id, day(start), day(end)))
    probes = [
        (key, day(n))
        for key in (1, 2, 3, None)
        for n in [None, 900_000, *range(-310, 520)]
    ]

    def find_version_id(key, as_of_date):
        valid_versions = [
            (start, version_id)
            for version_key, version_id, start, end in versions
            if as_of_date
            and version_key == key
            and start <= as_of_date < (end or date.max)
        ]
        return max(valid_versions)[1] if valid_versions else None

    joined_df = as_of_join(
        create_df(spark, "key int, on_day date", probes),
        create_df(spark, "key int, id int, start_date date, end_date date", versions),
        keys=["key"],
        day="on_day",
        version_id="id",
        columns=[],
        short_history=short_history,
    )
    assert row_multiset(joined_df) == row_multiset(
        (*probe, find_version_id(*probe)) for probe in probes
    )


def test_merge_periods_handles_gaps_and_open_ended_intervals(spark):
    intervals = [
        (0, 20),
        (0, 1),
        (3, 4),
        (22, 23),
        (26, 27),
        (40, None),
        (40, 41),
        (90, 91),
    ]
    df = create_df(
        spark, "key int, a int, b int", [(1, *interval) for interval in intervals]
    )
    periods_df = merge_periods(df, ["key"], "a", "b", max_gap=2)
    assert row_multiset(periods_df) == row_multiset(
        [(1, 0, 23, 4), (1, 26, 27, 1), (1, 40, None, 3)]
    )
