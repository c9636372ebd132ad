"""Streaming sinks that incrementally update lake tables and accept arbitrarily late data.

A watermark would drop late rows, and without one, state in Spark's state store never expires. These
sinks keep their state in partitioned tables instead: it uses no executor memory, can be resumed on
a cluster of any size, and each micro-batch writes only its changes. All writes for a micro-batch
are committed together with its load marker, so a retried batch is skipped. Input streams must
therefore be stateless, except for the input to `maintain_totals`.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.dates import time_bucket
from terrace.operators.joins import balanced_join
from terrace.operators.latest import get_latest_per_key
from terrace.operators.periods import PERIOD_COLUMNS, merge_periods
from terrace.session import run_concurrently
from terrace.sources.keyed import KeyedTable, UpsertTable
from terrace.sources.lake import LakeTable, LoadMarker
from terrace.sources.workspace import scratch_table
from terrace.streaming.runner import for_each_batch, for_each_batch_once

# Kept low: each state partition writes a file per micro-batch, and totals are a few thousand rows.
TOTALS_PARTITIONS = 4

Transform = Callable[[DataFrame], DataFrame]


def append_transformed(
    stream_df: DataFrame, transform: Transform, target: LakeTable
) -> DataFrame:
    """Transform each micro-batch, append the result exactly once and return the target table."""
    target.create(transform(_empty_batch(stream_df)).schema)
    for_each_batch_once(
        stream_df, lambda df, load: target.append(transform(df), load=load), target
    )
    return target.read()


def append_deduplicated(stream_df: DataFrame, target: KeyedTable) -> DataFrame:
    """Append rows with new keys, dropping duplicates however late they arrive. Return the table."""

    def process_batch(batch_df: DataFrame, load: LoadMarker) -> None:
        new_df = _filter_new_rows(batch_df, target, target.partitions_of(batch_df))
        target.stage_append(new_df, load).publish()

    target.create(like=stream_df)
    for_each_batch_once(stream_df, process_batch, target.table)
    return target.read()


def upsert_latest(
    stream_df: DataFrame, target: UpsertTable, columns: list[str], rejects: LakeTable
) -> DataFrame:
    """Upsert `columns` from the latest row for each key and return the target table.

    `columns` must include the target's ordering columns, which determine the latest row. A late
    update never overwrites a newer one. Rows with a null key are appended to `rejects` unchanged.
    """
    keys = target.rows.keys
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)

    def process_batch(batch_df: DataFrame, load: LoadMarker) -> None:
        latest_df = get_latest_per_key(
            batch_df.filter(f"NOT ({has_null_key})"), keys, target.order, columns
        )
        writes = run_concurrently(
            batch_df.sparkSession,
            lambda: rejects.stage(batch_df.filter(has_null_key), "append"),
            lambda: target.stage_upsert(latest_df, load),
        )
        rejects.lake.publish(*writes)

    target.create(like=stream_df.select(*keys, *columns))
    for_each_batch_once(stream_df, process_batch, target.table)
    return target.read()


def refresh_affected_keys(
    stream_df: DataFrame, events: KeyedTable, results: UpsertTable, compute: Transform
) -> DataFrame:
    """Incrementally maintain `results` as `compute` applied to all events, and return the table.

    Results for the affected keys are computed with and without each micro-batch, and the diff is
    written. A late event can therefore split, merge or retract earlier results. Event keys must be
    non-null, and `compute` must process each key independently and ignore duplicate events.
    """

    def process_batch(batch_df: DataFrame, load: LoadMarker) -> None:
        existing_df = events.read(events.partitions_of(batch_df))
        affected_keys_df = (
            _filter_up_to_max_stored_time(batch_df, existing_df, events.time)
            .select(*events.keys)
            .distinct()
        )
        with scratch_table(
            balanced_join(existing_df, affected_keys_df, events.keys, "left_semi")
        ) as history_df:
            old_df = compute(history_df)
            new_df = compute(history_df.unionByName(batch_df))
            writes = run_concurrently(
                batch_df.sparkSession,
                lambda: results.stage_difference(old_df, new_df, load),
                lambda: events.stage_append(batch_df.distinct()),
            )
        events.lake.publish(*writes)

    events.create(like=stream_df)
    if not results.table.exists():
        results.create(like=compute(_empty_batch(stream_df)))
    for_each_batch_once(stream_df, process_batch, results.table)
    return results.read()


def maintain_periods(
    stream_df: DataFrame,
    keys: list[str],
    max_gap: timedelta,
    seen: KeyedTable,
    name: str,
) -> DataFrame:
    """Sessionize each key's events into contiguous periods in table `name`, and return the table.

    `seen` deduplicates events, and `seen.time` is the event time column. New events can only extend
    or merge existing periods, so each micro-batch is merged with the stored periods rather than
    their events. Periods are partitioned by the week they end in, so weeks too old to be extended
    by the batch's earliest event are pruned.
    """
    start_col, end_col, count_col = PERIOD_COLUMNS
    periods = UpsertTable(KeyedTable(seen.lake, name, [*keys, end_col], time=end_col))

    def to_periods(events: DataFrame) -> DataFrame:
        periods_df = events.select(*keys, seen.time, seen.time, F.lit(1).cast("long"))
        return periods_df.toDF(*keys, *PERIOD_COLUMNS)

    def process_batch(batch_df: DataFrame, load: LoadMarker) -> None:
        weeks = seen.partitions_of(batch_df)
        first_week = min(map(date.fromisoformat, weeks), default=date.max)
        cutoff_date = str(first_week - max_gap - timedelta(weeks=1))
        candidate_weeks = [
            week for week in periods.table.partitions() if week >= cutoff_date
        ]
        with scratch_table(_filter_new_rows(batch_df, seen, weeks)) as new_events_df:
            existing_df = periods.read(
                candidate_weeks, among=new_events_df.select(*keys).distinct()
            )
            combined_df = existing_df.unionByName(to_periods(new_events_df))
            merged_df = merge_periods(
                combined_df,
                keys,
                start_col,
                end_col,
                max_gap,
                time_bucket(start_col, max_gap),
                count_col,
            )
            writes = run_concurrently(
                batch_df.sparkSession,
                lambda: periods.stage_difference(existing_df, merged_df, load),
                lambda: seen.stage_append(new_events_df),
            )
        seen.lake.publish(*writes)

    seen.create(like=stream_df)
    periods.create(like=to_periods(stream_df))
    for_each_batch_once(stream_df, process_batch, periods.table)
    return periods.read()


def maintain_totals(totals_df: DataFrame, target: LakeTable) -> DataFrame:
    """Overwrite `target` with a streaming aggregate after each micro-batch, and return the table.

    This sink uses the state store, so it suits low-cardinality groups such as calendar days.
    Retried batches are rewritten, not skipped: Spark commits its state only if the rows are read.
    """
    target.create(totals_df.schema)
    for_each_batch(
        totals_df,
        lambda df, _: target.replace(df),
        target,
        output_mode="complete",
        settings={"spark.sql.shuffle.partitions": str(TOTALS_PARTITIONS)},
    )
    return target.read()


def _filter_up_to_max_stored_time(
    batch_df: DataFrame, existing_df: DataFrame, time: str | None
) -> DataFrame:
    """Drop rows newer than all stored rows. With a fixed `time` per key, their keys must be new."""
    if not time:
        return batch_df
    return batch_df.filter(F.col(time) <= existing_df.select(F.max(time)).scalar())


def _filter_new_rows(
    batch_df: DataFrame, table: KeyedTable, partitions: list[str]
) -> DataFrame:
    new_df = batch_df.distinct().join(
        table.read(partitions), list(table.keys), "left_anti"
    )
    return new_df.select(*batch_df.columns)


def _empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return stream_df.sparkSession.read.load([], "parquet", stream_df.schema)
