"""Generate consecutive surrogate keys without a single-partition global sort."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.operators.ranges import balanced_range_index, get_range_count
from terrace.sources.workspace import materialize_with_count


def assign_surrogate_keys(
    df: DataFrame, keys: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Prepend `id_col` with consecutive ids starting at `after` + 1, ordered by the unique `keys`.

    Rows are ranked within key ranges, then offset by the total size of the preceding ranges. Range
    sizes are collected to the driver rather than the rows. The input is materialized so that sizes
    and ranks are consistent.
    """
    df, row_count = materialize_with_count(df)
    num_ranges = get_range_count(df.sparkSession)
    ranged_df = df.withColumn(
        "_range", balanced_range_index(df, row_count, num_ranges, keys)
    )
    range_sizes = dict(ranged_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate((range_sizes.get(i, 0) for i in range(num_ranges)), initial=after)
    )
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_range")
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*keys))
    return ranged_df.select((offset + rank).alias(id_col), *df.columns)


def assign_new_surrogate_keys(
    existing_df: DataFrame, candidates_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return candidates (one per key) missing from `existing_df`, with ids following its maximum.

    Gaps in the existing ids are not reused because fact rows may still reference them.
    """
    max_id = existing_df.agg(F.max(id_col)).first()[0] or 0
    new_df = candidates_df.join(existing_df, list(keys), "left_anti")
    return assign_surrogate_keys(new_df, keys, id_col, after=max_id)


def upsert_dimension(
    target_df: DataFrame | None, source_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Upsert source rows into a dimension, preserving existing surrogate keys.

    The source must have one row per key and is read twice. Unmatched target rows are unchanged.
    """
    if target_df is None:
        return assign_surrogate_keys(source_df, keys, id_col)
    updated_df = target_df.select(id_col, *keys).join(source_df, list(keys))
    return (
        assign_new_surrogate_keys(target_df, source_df, keys, id_col)
        .unionByName(updated_df)
        .unionByName(
            target_df.join(source_df, list(keys), "left_anti"), allowMissingColumns=True
        )
    )
