"""Slowly changing dimensions: overwriting (type 1) and versioning (type 2) without `MERGE INTO`.

A version is valid from `start_date` (inclusive) to `end_date` (exclusive). The current version has
a null `end_date` and `current_flag` 1. Sources must have one row per non-null key; deduplicate a
change feed with `get_latest_per_key` first. All comparisons are null-safe, and nothing is deleted.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.compare import all_of, fields_differ, null_as_false
from terrace.operators.joins import balanced_join
from terrace.operators.latest import get_latest_per_key
from terrace.operators.sequences import (
    differs_from_previous,
    with_bounded_window_columns,
)

VERSION_COLUMNS = ("start_date", "end_date", "current_flag")


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two snapshots of a table on `keys`, packing other columns into `old` and `new` structs.

    A struct is null if and only if the key is missing on that side. A row whose values are all
    null still produces a non-null struct.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        value_cols = [column for column in df.columns if column not in keys]
        return df.select(*keys, F.struct(*value_cols).alias(name))

    return pack_values(old_df, "old").join(pack_values(new_df, "new"), list(keys), how)


def classify_change(
    tracked_cols: Sequence[str], added: str = "added", removed: str = "removed"
) -> Column:
    """Classify rows from `join_snapshots` as `added`, `removed`, 'changed' or 'unchanged'."""
    return (
        F.when(F.isnull("old"), added)
        .when(F.isnull("new"), removed)
        .when(fields_differ("old", "new", tracked_cols), "changed")
        .otherwise("unchanged")
    )


def scd1_merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Upsert source rows into the target (SCD type 1). Source nulls overwrite existing values.

    The source must have the target's columns. Those in `insert_only` are set on insert and
    never updated.
    """

    def merge_column(name: str) -> Column:
        if name in keys:
            return F.col(name)
        preferred, fallback = ("old", "new") if name in insert_only else ("new", "old")
        fallback_expr = F.when(F.isnull(preferred), F.col(f"{fallback}.{name}"))
        return fallback_expr.otherwise(F.col(f"{preferred}.{name}")).alias(name)

    return join_snapshots(target_df, source_df, keys).select(
        *map(merge_column, target_df.columns)
    )


def upsert_if_newer(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert like `scd1_merge`, but keep the target row if it is newer according to `order`."""
    value_cols = list(dict.fromkeys([*order, *target_df.drop(*keys).columns]))
    joined_df = join_snapshots(
        target_df.select(*keys, *value_cols), source_df.select(*keys, *value_cols), keys
    )
    latest_df = joined_df.withColumn("newest", F.greatest("old", "new")).select(
        *keys, "newest.*"
    )
    return latest_df.select(*target_df.columns)


def open_versions(df: DataFrame, start_date: date) -> DataFrame:
    """Mark each row as the current version of its key, effective from `start_date`."""
    return df.withColumns(
        {
            "start_date": F.lit(start_date),
            "end_date": F.lit(None).cast("date"),
            "current_flag": F.lit(1),
        }
    )


def scd2_merge(
    history_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    run_date: date,
) -> DataFrame:
    """Expire current versions whose `tracked_cols` changed and insert new ones (SCD type 2).

    The source must have the history's columns except `VERSION_COLUMNS`. It is read twice, so
    materialize it first. Expired versions are immutable and pass through without a join or shuffle.
    Every source key left without a current version gets a new one. Existing violations in the
    history, such as many current versions of one key, are preserved without causing join fan-out
    or task skew.
    """
    is_current = null_as_false(F.col("current_flag") == 1)
    current_df = history_df.filter(is_current)
    incoming_df = source_df.select(*keys, F.struct(*tracked_cols).alias("_incoming"))
    has_changed = F.struct(*tracked_cols) != F.col("_incoming")
    updated_df = balanced_join(current_df, incoming_df, keys, "left").withColumns(
        {
            "end_date": F.when(has_changed, run_date).otherwise(F.col("end_date")),
            "current_flag": F.when(has_changed, 0).otherwise(F.col("current_flag")),
        }
    )
    snapshot_df = current_df.select(*keys, *tracked_cols).distinct()
    is_unchanged = all_of(
        F.equal_null(f"s.{name}", f"c.{name}") for name in snapshot_df.columns
    )
    inserts_df = source_df.alias("s").join(
        snapshot_df.alias("c"), is_unchanged, "left_anti"
    )
    return (
        history_df.filter(~is_current)
        .unionByName(updated_df.drop("_incoming"))
        .unionByName(open_versions(inserts_df, run_date))
    )


def get_daily_changes(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    order: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the latest row per key and day, dropping those unchanged from the key's previous one.

    Deduplicating to daily grain first bounds each window partition by the number of days.
    """
    daily_df = get_latest_per_key(df, [*keys, date_col], order)
    has_changed = differs_from_previous(
        tracked_cols, Window.partitionBy(*keys).orderBy(date_col)
    )
    return (
        daily_df.withColumn("_changed", has_changed).filter("_changed").drop("_changed")
    )


def build_scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD2 history without gaps or overlaps from rows dated by `start_date`, in one pass."""
    next_start = F.lead("start_date").over(
        Window.partitionBy(*keys).orderBy("start_date")
    )
    return (
        get_daily_changes(df, keys, "start_date", order, tracked_cols)
        .withColumn("end_date", next_start)
        .withColumn("current_flag", F.isnull("end_date").cast("int"))
    )


def count_history_violations(
    history_df: DataFrame, keys: Sequence[str], version_id: str
) -> DataFrame:
    """Count versions and SCD2 integrity violations per key. A row can fail several checks."""
    versions_df = with_bounded_window_columns(
        history_df.select(*keys, version_id, *VERSION_COLUMNS),
        keys,
        ["start_date", version_id],
        lambda window: {"next_start": F.lead("start_date").over(window)},
        after=1,
    )
    violations = {
        "overlap_rows": "next_start IS NOT NULL AND (end_date IS NULL OR end_date > next_start)",
        "gap_rows": "end_date < next_start",
        "bad_ranges": "end_date <= start_date",
        "bad_flags": "NOT current_flag <=> IF(end_date IS NULL, 1, 0)",
    }
    counts_df = versions_df.groupBy(*keys).agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("current_flag") == 1).alias("current_rows"),
        *(
            F.count_if(F.expr(predicate)).alias(name)
            for name, predicate in violations.items()
        ),
    )
    return counts_df.withColumn(
        "passed", (F.col("current_rows") == 1) & (F.greatest(*violations) == 0)
    )
