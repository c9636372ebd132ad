"""Date and `timestamp_ntz` arithmetic, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.functions import ColumnOrName, as_column

FIRST_MONTH_OF_SCHOOL_YEAR = 7


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(to_calendar_date(timestamp), "week")


def school_year(day: ColumnOrName) -> Column:
    """Return the school year of a date, identified by the calendar year in which it ends."""
    return F.year(day) + (F.month(day) >= FIRST_MONTH_OF_SCHOOL_YEAR).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration from `start` to `end` in seconds, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def time_bucket(timestamp: ColumnOrName, bucket_width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    epoch_seconds = seconds_between(
        timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp
    )
    return F.floor(F.floor(epoch_seconds).cast("bigint") / bucket_width.total_seconds())
