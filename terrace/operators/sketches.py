"""Approximate aggregations using sketches whose size is bounded regardless of row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# As a fraction of all rows, a frequent-items sketch miscounts a value by at most 3.5 / counters,
# and a value outside the top k accounts for at most 1 / k.
FREQUENT_ITEM_COUNTERS = 4096
MAX_FREQUENT_ITEMS = 1024
FREQUENT_ITEM_ERROR = 3.5 / FREQUENT_ITEM_COUNTERS + 1 / MAX_FREQUENT_ITEMS
SUMMARY_GROUPS = 512


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(column, HLL_LOG_REGISTERS)


def estimate_rolling_distinct(
    sketches_df: DataFrame, date_col: str, sketch_col: str, days: int
) -> DataFrame:
    """Estimate daily (`on_day`) and rolling (`in_window`) distinct counts from one sketch per day.

    The window covers the `days` calendar days ending on each date. Dates without a sketch are
    omitted.
    """
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate(sketch_col))
    return (
        sketches_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add(date_col, "age").alias(date_col))
        .agg(
            F.max(daily_estimate).alias("on_day"),
            F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias("in_window"),
        )
        .dropna(subset="on_day")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values in at least `min_share` of the rows: `column_name`, `key_value`, `approx_rows`.

    All columns are sketched in one scan, and only the sketches are shuffled. The threshold is
    lowered by their error bound, so there are no false negatives, but values just below
    `min_share` may be included.
    """
    if min_share < 2 * FREQUENT_ITEM_ERROR:
        raise ValueError(f"the share must be at least {2 * FREQUENT_ITEM_ERROR}")
    top_k_exprs = (
        F.expr(f"approx_top_k({name}, {MAX_FREQUENT_ITEMS}, {FREQUENT_ITEM_COUNTERS})")
        .cast("array<struct<key_value: string, approx_rows: bigint>>")
        .alias(name)
        for name in columns
    )
    # Each input partition yields a sketch. Merge them in groups to avoid a single-task bottleneck.
    top_k_df = df.groupBy(F.spark_partition_id() % SUMMARY_GROUPS).agg(*top_k_exprs)
    return (
        top_k_df.unpivot([], list(columns), "column_name", "_top")
        .select("column_name", F.inline("_top"))
        .filter("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(F.sum("approx_rows").alias("approx_rows"))
        .filter(F.col("approx_rows") >= (min_share - FREQUENT_ITEM_ERROR) * df.count())
    )
