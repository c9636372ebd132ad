"""Point-in-time queries and as-of joins on versioned tables.

A version is valid from `start_date` (inclusive) to `end_date` (exclusive); a null end is
open-ended. Stored versions can overlap. When several are valid, the one with the latest start is
selected, with ties broken by the highest id.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.operators.joins import balanced_join, lookup_join

# For keys with at most this many versions, compare every version with each requested date.
SHORT_HISTORY_THRESHOLD = 64

# Days are numbered from 0 to 2^32 - 1, and a block at level n spans 2^n aligned days.
_TOP_LEVEL = 32
_EPOCH_DAY_OFFSET = 2**31


def valid_on(day: Column) -> Column:
    """Return whether a version is valid on `day`. Empty and inverted ranges are never valid."""
    return (F.col("start_date") <= day) & (
        F.isnull("end_date") | (F.col("end_date") > day)
    )


def history_as_of(
    history_df: DataFrame,
    keys: Sequence[str],
    dates: Sequence[date],
    version_id: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return each key's version and `valid_versions` count as of each of a small set of dates."""
    valid_dates = F.filter(_date_array(dates), valid_on)
    return (
        history_df.withColumn("as_of_date", F.explode(valid_dates))
        .groupBy("as_of_date", *keys)
        .agg(
            F.max(F.struct("start_date", version_id, *columns)).alias("_best"),
            F.count("*").alias("valid_versions"),
        )
        .select(
            "as_of_date",
            *keys,
            *(f"_best.{name}" for name in (version_id, *columns)),
            "valid_versions",
        )
    )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    day: str,
    version_id: str,
    columns: Sequence[str],
    short_history: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add the id and `columns` of the version valid on each row's `day`, or nulls if none matches.

    Each distinct key and day is resolved once. A range join would compare it with all versions
    of the key, which is quadratic for long histories. These are instead indexed into blocks of
    1, 2, 4, ... days, each keeping only its highest-precedence version. Each day then probes the
    one block per level that contains it.
    """
    versions_df = history_df.filter("end_date IS NULL OR end_date > start_date").select(
        *keys,
        "start_date",
        "end_date",
        F.struct("start_date", version_id, *columns).alias("_best"),
    )
    blocks_df = _assign_version_blocks(versions_df, keys, short_history)
    levels_df = blocks_df.groupBy(*keys).agg(F.collect_set("_level").alias("_levels"))
    probes_df = (
        balanced_join(
            df.select(*keys, F.col(day).alias("_day")).distinct(), levels_df, keys
        )
        .select(*keys, "_day", F.explode("_levels").alias("_level"))
        .withColumn("_block", _block_index(_day_number("_day")))
    )
    resolved_df = (
        balanced_join(probes_df, blocks_df, [*keys, "_level", "_block"])
        .filter(valid_on(F.col("_day")))
        .groupBy(*keys, "_day")
        .agg(F.max("_best").alias("_best"))
    )
    return lookup_join(
        df,
        resolved_df,
        on={**{key: key for key in keys}, day: "_day"},
        columns={name: f"_best.{name}" for name in (version_id, *columns)},
    )


def build_point_in_time_table(
    satellites: Mapping[str, DataFrame], keys: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Build a PIT table of each satellite's effective `<name>_load_date` per key and snapshot date.

    A key is included from its earliest load date in any satellite onward. Reports can then query
    the satellites with plain equi-joins.
    """
    loads_df = reduce(
        DataFrame.unionByName,
        (
            satellite_df.select(*keys, "load_date", F.lit(name).alias("_satellite"))
            for name, satellite_df in satellites.items()
        ),
    )
    snapshot_dates = F.filter(_date_array(dates), lambda day: day >= F.col("load_date"))
    latest_load_dates = (
        F.max(F.when(F.col("_satellite") == name, F.col("load_date"))).alias(
            f"{name}_load_date"
        )
        for name in satellites
    )
    return (
        loads_df.withColumn("snapshot_date", F.explode(snapshot_dates))
        .groupBy(*keys, "snapshot_date")
        .agg(*latest_load_dates)
    )


def _assign_version_blocks(
    df: DataFrame, keys: Sequence[str], short_history: int
) -> DataFrame:
    """Index versions by `_level` and `_block`. A short history uses one block spanning all days."""
    hot_keys_df = (
        df.groupBy(*keys).count().filter(F.col("count") > short_history).drop("count")
    )
    short_history_df = balanced_join(df, hot_keys_df, keys, "left_anti").withColumns(
        {"_level": F.lit(_TOP_LEVEL), "_block": F.lit(0).cast("bigint")}
    )
    # Together, the first and last fully contained blocks at each level cover a range exactly.
    first_block = _block_index(_day_number("start_date") - 1) + 1
    last_block = (
        _block_index(F.coalesce(_day_number("end_date"), F.lit(2**_TOP_LEVEL))) - 1
    )
    long_history_df = (
        balanced_join(df, hot_keys_df, keys, "left_semi")
        .groupBy(*keys, "start_date", "end_date")
        .agg(F.max("_best").alias("_best"))
        .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL - 1))))
        .filter(first_block <= last_block)
        .withColumn("_block", F.explode(F.array(first_block, last_block)))
        .groupBy(*keys, "_level", "_block")
        .agg(F.max(F.struct("_best", "start_date", "end_date")).alias("_winner"))
        .select(*keys, "_level", "_block", "_winner.*")
    )
    return short_history_df.unionByName(long_history_df)


def _day_number(day: str) -> Column:
    return F.unix_date(day) + F.lit(_EPOCH_DAY_OFFSET)


def _block_index(day_number: Column) -> Column:
    return F.call_function("shiftright", day_number, F.col("_level"))


def _date_array(dates: Sequence[date]) -> Column:
    return F.lit(sorted(set(dates))).cast("array<date>")
