"""Test that operators split hot keys and match naive implementations on skewed data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from terrace.operators.joins import balanced_join, lookup_join, salted_lookup_join
from terrace.operators.latest import get_latest_per_key
from terrace.operators.sequences import (
    MIN_SLICE_SETTING,
    collapse_consecutive_runs,
    with_bounded_window_columns,
)
from terrace.operators.surrogate import assign_new_surrogate_keys, assign_surrogate_keys
from terrace.session import overridden
from tests.support import row_multiset, run_and_get_plan, create_df

ROWS = 30_000
ORDER = ["at", "id"]

SPLIT_SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def full_key_window():
    return Window.partitionBy("key").orderBy(*ORDER)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with many tied timestamps where two hot keys (one null) each hold a third of the rows."""
    with overridden(spark, {MIN_SLICE_SETTING: "100"}):
        yield spark.range(ROWS, numPartitions=8).selectExpr(
            "CASE id % 3 WHEN 0 THEN 'hot \"é\"' WHEN 1 THEN string(id % 997) END AS key",
            "TIMESTAMP_NTZ '2025-03-09 02:30:00' + id % 7 * INTERVAL 1 MICROSECOND AS at",
            "id",
            "IF(id < 20000, 0, nullif(pmod(hash(id), 3), 2)) AS value",
        )


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (10, 2), (60, 0)])
def test_bounded_window_matches_full_key_window(skewed, before, after):
    def build_rolling_sum(window):
        return {"nearby": F.sum("id").over(window.rowsBetween(-before, after))}

    duplicated_df = skewed.union(skewed.filter("id % 5 = 0"))
    result_df = with_bounded_window_columns(
        duplicated_df, ["key"], ORDER, build_rolling_sum, before, after
    )
    assert row_multiset(result_df) == row_multiset(
        skewed.withColumns(build_rolling_sum(full_key_window()))
    )


def test_bounded_window_splits_hot_keys(skewed):
    def build_row_number(window):
        return {"position": F.row_number().over(window)}

    result_df = with_bounded_window_columns(
        skewed, ["key"], ORDER, build_row_number, before=1
    )
    assert result_df.agg(F.max("position")).first()[0] < ROWS / 15


def test_consecutive_runs_collapse_across_slice_boundaries(skewed):
    value_changed = ~F.equal_null(
        "value", F.lag("value", default=-1).over(full_key_window())
    )
    run_starts_df = (
        skewed.withColumn("changed", value_changed).filter("changed").drop("changed")
    )
    expected_df = run_starts_df.withColumn(
        "next_id", F.lead("id").over(full_key_window())
    )
    runs_df = collapse_consecutive_runs(skewed, ["key"], ORDER, ["value"])
    assert row_multiset(runs_df.select(*skewed.columns, "next_run.id")) == row_multiset(
        expected_df
    )


def test_latest_per_key_uses_partial_aggregation(skewed):
    latest_df = get_latest_per_key(skewed, ["key"], ORDER)
    is_last = F.lead("id").over(full_key_window()).isNull()
    assert row_multiset(latest_df) == row_multiset(
        skewed.withColumn("last", is_last).filter("last").drop("last")
    )
    assert "partial_max" in run_and_get_plan(latest_df)


def test_balanced_join_enables_aqe_skew_join_between_aggregations(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    with overridden(spark, SPLIT_SMALL_PARTITIONS):
        baseline_df = (
            skewed.join(counts_df, "key", "left").groupBy("key").sum("id", "count")
        )
        balanced_df = (
            balanced_join(skewed, counts_df, "key", "left")
            .groupBy("key")
            .sum("id", "count")
        )
        assert "skew=true" not in run_and_get_plan(baseline_df)
        assert "skew=true" in run_and_get_plan(balanced_df)
        assert row_multiset(balanced_df) == row_multiset(baseline_df)


def test_salted_join_distributes_identical_rows_across_partitions(spark, skewed):
    keys_df = skewed.select("key")
    lookup_df = skewed.groupBy("key").count().dropna()
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = salted_lookup_join(keys_df, {"key": lookup_df})
        assert row_multiset(joined_df) == row_multiset(
            keys_df.join(lookup_df, "key", "left")
        )
        partition_counts = row_multiset(
            joined_df.select(F.spark_partition_id(), F.isnull("count"))
        )
        assert max(partition_counts.values()) < ROWS / 6


def test_lookup_join_preserves_rows_and_does_not_match_null_keys(spark):
    df = create_df(spark, "code int", [(1,), (1,), (2,), (None,)])
    lookup_df = create_df(spark, "id int, label string", [(1, "one"), (None, "none")])
    joined_df = lookup_join(df, lookup_df, {"code": "id"}, {"name": "label"})
    assert row_multiset(joined_df) == row_multiset(
        [(1, "one"), (1, "one"), (2, None), (None, None)]
    )


@given(
    st.sets(
        st.tuples(st.text(max_size=2), st.integers(-(2**63), 2**63 - 1)), max_size=80
    )
)
def test_surrogate_keys_are_assigned_in_business_key_order(spark, keys):
    result_df = assign_surrogate_keys(
        create_df(spark, "a string, b bigint", keys), ["a", "b"], "id", after=2**40
    )
    assert row_multiset(result_df) == row_multiset(
        (2**40 + n, *key) for n, key in enumerate(sorted(keys), start=1)
    )


def test_surrogate_key_assignment_avoids_single_partition_shuffle(spark):
    keys_df = (
        spark.range(ROWS)
        .selectExpr("id * id * id AS key", "id + 1 AS expected")
        .repartition(5)
    )
    result_df = assign_surrogate_keys(keys_df, ["key"], "id")
    assert result_df.filter("id = expected").count() == ROWS
    assert "SinglePartition" not in run_and_get_plan(result_df)


def test_new_surrogate_keys_start_after_max_existing_id(spark):
    existing_df = create_df(spark, "key string, id bigint", [("b", 1), ("c", 7)])
    candidates_df = create_df(spark, "key string", [("z",), ("b",), ("a",)])
    assert row_multiset(
        assign_new_surrogate_keys(existing_df, candidates_df, ["key"], "id")
    ) == row_multiset([(8, "a"), (9, "z")])
