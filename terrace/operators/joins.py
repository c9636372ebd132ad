"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.compare import all_of
from terrace.session import get_shuffle_partition_count

_PARTITION_COUNT_UPPER_BOUND = 2**24


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Column | str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames so that adaptive query execution can always split skewed partitions.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A `distinct` or `groupBy` on the join key, before
    or after the join, silently disables this and sends the hot key to a single task. Hiding the
    partitioning of both inputs and the output re-enables it. No join hints are used: Spark still
    broadcasts a side that it measures to be small, and shuffles it otherwise.

    Spark measures compressed bytes, so large numbers of duplicate rows look small. Deduplicate
    before the join if possible, or use `salted_lookup_join` if duplicates must be preserved.
    """
    condition = on if isinstance(on, (Column, str)) else list(on)
    joined = _hide_partitioning(left).join(_hide_partitioning(right), condition, how)
    return _hide_partitioning(joined)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Left-join columns from a lookup table with at most one row per key, preserving the row count.

    `on` maps columns of `df` to the lookup table's join keys, and `columns` maps each output column
    name to its source column in the lookup table. Null or unmatched keys produce nulls.
    """
    key_aliases = {left_key: f"_lookup_{left_key}" for left_key in on}
    projected_df = lookup_df.select(
        *(
            F.col(right_key).alias(key_aliases[left_key])
            for left_key, right_key in on.items()
        ),
        *(F.col(source_column).alias(name) for name, source_column in columns.items()),
    )
    condition = all_of(
        F.col(left_key) == F.col(alias) for left_key, alias in key_aliases.items()
    )
    return balanced_join(df, projected_df, condition, "left").drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join lookup tables with unique keys, salting hot keys to spread even duplicate rows.

    `df` must be read directly from files, and `lookup_tables` maps each join key to its table. A key
    with more than one task's share of the rows gets one salt per share, and its lookup row is
    replicated for each salt. Hot keys cannot outnumber tasks, which bounds the broadcast size. A
    row's salt is derived from its input split, so salting is deterministic across task retries.
    """
    rows_per_task = max(1, df.count() / get_shuffle_partition_count(df.sparkSession))
    joined = df.withColumn("_split", F.spark_partition_id())
    for key, lookup_df in lookup_tables.items():
        counts = (
            df.groupBy(F.col(key).alias("_hot"))
            .count()
            .filter(F.col("count") > rows_per_task)
        )
        hot_keys = F.broadcast(
            counts.select(
                "_hot", F.ceil(F.col("count") / rows_per_task).alias("_salts")
            )
        )
        salt_count = F.coalesce("_salts", F.lit(1))
        salted_sides = [
            side.join(hot_keys, F.equal_null(key, "_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
            for side, salt in (
                (joined, F.pmod("_split", salt_count)),
                (lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1))),
            )
        ]
        joined = balanced_join(*salted_sides, [key, "_salt"], "left").drop("_salt")
    return joined.drop("_split")


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning from the planner. Coalescing to a higher partition count moves no data."""
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
