"""Skew-tolerant lag and lead window operations.

A window partitioned by key sorts each key in a single task. This module first samples the input to
detect hot keys and uses a regular window if there are none. Otherwise, each hot key is split at
sampled boundaries into slices that overlap enough to cover the window frame: an overlap spanning
n sampled rows contains at least n input rows. Both plans produce the same result.

Counting and sampling rescan the key columns of the input, so pass a materialized table or a cheap,
deterministic view of one.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from terrace.operators.ranges import (
    SAMPLES_PER_RANGE,
    SamplePoint,
    get_range_count,
    range_index,
    collect_sorted_sample,
)
from terrace.sources.workspace import materialize

# Keys with fewer rows than this are not worth splitting.
MIN_SLICE_SETTING = "spark.terrace.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: WindowColumns,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that read at most `before` preceding and `after` following rows.

    Exact duplicates are dropped. After deduplication, `order` must be unique within a key.
    """
    hot_key_samples = _sample_hot_keys(df, keys, order)
    deduped_df = _deduplicate(df, keys, skewed=bool(hot_key_samples))
    return _apply_sliced_window(
        deduped_df, keys, order, hot_key_samples, columns, before, after
    )


def collapse_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the first row of each run of consecutive rows with equal `tracked_cols`.

    Adds a `next_run` struct with the order and tracked columns of the first row of the key's next
    run, or null for the last run. For example, A, A, B, A produces three rows.
    """
    hot_key_samples = _sample_hot_keys(df, keys, order)
    deduped_df = _deduplicate(df, keys, skewed=bool(hot_key_samples))

    def flag_run_start(window: WindowSpec) -> dict[str, Column]:
        return {"_opens": differs_from_previous(tracked_cols, window)}

    def get_next_run(window: WindowSpec) -> dict[str, Column]:
        return {"next_run": F.lead(F.struct(*order, *tracked_cols)).over(window)}

    starts_df = _apply_sliced_window(
        deduped_df, keys, order, hot_key_samples, flag_run_start, before=1, after=0
    )
    starts_df = starts_df.filter("_opens").drop("_opens")
    if hot_key_samples:
        # The filter may have emptied the slice overlaps, so resample from the remaining rows.
        starts_df = materialize(starts_df)
        hot_key_samples = _sample_hot_keys(starts_df, keys, order)
    return _apply_sliced_window(
        starts_df, keys, order, hot_key_samples, get_next_run, before=0, after=1
    )


def differs_from_previous(columns: Sequence[str], window: WindowSpec) -> Column:
    """Flag each partition's first row and rows where any of `columns` changes (null-safe)."""
    values = F.struct(*columns)
    return ~F.equal_null(values, F.lag(values).over(window))


def _sample_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[list[SamplePoint]]:
    """Return the sorted, distinct sample points of each key that is larger than one slice."""
    spark = df.sparkSession
    min_slice_rows = int(spark.conf.get(MIN_SLICE_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    row_count = df.count()
    num_slices = min(get_range_count(spark), row_count // min_slice_rows)
    if num_slices < 2:
        return []
    sample = collect_sorted_sample(df, row_count, num_slices, order, group=keys)
    key_samples = (
        list(points) for _, points in groupby(sample, lambda point: point.group)
    )
    return [
        list(dict.fromkeys(points))
        for points in key_samples
        if len(points) > SAMPLES_PER_RANGE
    ]


def _deduplicate(df: DataFrame, keys: Sequence[str], skewed: bool) -> DataFrame:
    """Drop exact duplicates. Without skew, partition by key so the window reuses the shuffle."""
    return df.distinct() if skewed else df.repartition(*keys).distinct()


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_key_samples: list[list[SamplePoint]],
    columns: WindowColumns,
    before: int,
    after: int,
) -> DataFrame:
    boundaries = [
        (points, i)
        for points in hot_key_samples
        for i in range(
            max(SAMPLES_PER_RANGE, before), len(points) - after, SAMPLES_PER_RANGE
        )
    ]
    if not boundaries:
        return df.withColumns(dict(columns(Window.partitionBy(*keys).orderBy(*order))))

    def get_slice_index(offset: int) -> Column:
        return range_index(
            df, [*keys, *order], [points[i + offset] for points, i in boundaries]
        )

    first_slice = get_slice_index(after) if after else F.col("_home")
    last_slice = get_slice_index(-before) if before else F.col("_home")
    return (
        df.withColumn("_home", get_slice_index(0))
        .withColumn("_slice", F.explode(F.sequence(first_slice, last_slice)))
        .withColumns(dict(columns(Window.partitionBy(*keys, "_slice").orderBy(*order))))
        .filter("_slice = _home")
        .drop("_slice", "_home")
    )
