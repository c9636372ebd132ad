"""Incremental loads that resume from the watermark of a table's last successful run."""

import json
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame

from terrace.sources.lake import LakeTable, LoadMarker

NIGHTLY_WATERMARK_NAME = "nights"


class FeedHistoryChangedError(ValueError):
    """Raised when the feed has changed for already loaded dates, so continuing would lose rows."""


def iter_pending_runs(
    feed_df: DataFrame, table: LakeTable, cutoffs: Sequence[date] = ()
) -> Iterator[tuple[LoadMarker, str]]:
    """Yield a load marker and a SQL predicate on `load_date` for each pending run of the table.

    A run ends before each cutoff, and the last one on the feed's latest load date. Pass the marker
    with the run's final write to `table`. It commits the row count per date along with the data, so
    only failed runs are retried and completed runs never repeat. A table's first run may be empty.

    Raises `FeedHistoryChangedError` if the row count has changed for a date at or before the
    watermark, e.g. after loading a partial delivery. Dates no longer in the feed are ignored.
    """
    counts = {
        str(day): count for day, count in feed_df.groupBy("load_date").count().collect()
    }
    watermark = table.mark(NIGHTLY_WATERMARK_NAME)
    loaded_counts = json.loads(watermark or "{}")
    last_loaded = max(loaded_counts, default="")
    if changed_dates := sorted(
        d for d in counts if d <= last_loaded and counts[d] != loaded_counts.get(d)
    ):
        raise FeedHistoryChangedError(
            f"{table.path} is loaded up to {last_loaded}, but the rows of {', '.join(changed_dates)} have"
            " changed since; deliver the new ones under a later load_date, or rebuild the table"
        )
    if watermark is None and not counts:
        yield LoadMarker(NIGHTLY_WATERMARK_NAME, "{}"), "false"
    for cutoff in [*sorted(cutoffs), None]:
        dates = sorted(
            d
            for d in counts.keys() - loaded_counts
            if cutoff is None or d < str(cutoff)
        )
        if dates:
            loaded_counts |= {day: counts[day] for day in dates}
            predicate = f"load_date BETWEEN DATE '{dates[0]}' AND DATE '{dates[-1]}'"
            yield LoadMarker(
                NIGHTLY_WATERMARK_NAME, json.dumps(loaded_counts)
            ), predicate
