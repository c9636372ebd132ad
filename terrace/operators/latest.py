"""Deduplicate a change feed to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys and `columns` (default: all others) of each key's latest row by `order_by`.

    Uses an aggregate instead of a ranking window: with partial aggregation, a skewed key shuffles
    only one row per task. Ties in `order_by` are broken by column values, so the result is
    deterministic. Null is treated as a regular key value.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    row_struct = F.struct(*dict.fromkeys([*order_by, *columns]))
    latest_df = df.groupBy(*keys).agg(F.max(row_struct).alias("_latest"))
    return latest_df.select(*keys, *(f"_latest.{name}" for name in columns))
