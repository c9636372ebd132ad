"""Merge overlapping or nearby intervals into continuous periods (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_COLUMNS = ("period_start", "period_end", "period_rows")


def merge_periods(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int | timedelta,
    bucket: Column | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Merge intervals into one row per key and period, with the `PERIOD_COLUMNS`.

    A row extends a period if it starts at most `max_gap` after the running maximum end. A null
    end makes both the interval and its period open-ended. No row may end before it starts.
    If `weight_col` is given, `period_rows` is its sum instead of the row count.

    Rows with the same start are pre-aggregated, so the window processes at most one row per key
    and day. For timestamps, pass a coarser time `bucket` no longer than `max_gap`.
    """
    intervals_df = df.groupBy(
        *keys, (F.col(start_col) if bucket is None else bucket).alias("_slot")
    ).agg(
        F.min(start_col).alias("_start"),
        F.max(end_col).alias("_end"),
        F.bool_or(F.isnull(end_col)).alias("_open"),
        (F.sum(weight_col) if weight_col else F.count("*")).alias("_rows"),
    )
    window = Window.partitionBy(*keys).orderBy("_start")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within_max_gap = F.col("_start") <= F.max("_end").over(preceding_window) + max_gap
    extends_period = F.bool_or("_open").over(preceding_window) | within_max_gap
    return (
        intervals_df.withColumn("_opens", F.when(extends_period, 0).otherwise(1))
        .withColumn("_period", F.sum("_opens").over(running_window))
        .groupBy(*keys, "_period")
        .agg(
            F.min("_start").alias("period_start"),
            F.when(~F.bool_or("_open"), F.max("_end")).alias("period_end"),
            F.sum("_rows").alias("period_rows"),
        )
        .drop("_period")
    )
