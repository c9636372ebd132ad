"""An exclusive prefix scan over the rows of a DataFrame."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_POSITIONS = 4096

Aggregate = Callable[[str], Column]


def exclusive_prefix_scan(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregations: Mapping[str, tuple[Aggregate, str]],
) -> DataFrame:
    """Compute associative aggregates over all preceding rows in a partition; the first row gets 0.

    `aggregations` maps each output name to its aggregate function and input column. The result has
    `partition_cols`, `order_cols` and the output columns. Rows are split into tiles by the first
    order column, which must be a zero-based index. The tile totals are scanned first and prepended
    to each tile as a carry-in row, so no task processes more than one tile, or one row per tile.
    """
    tile = F.floor(F.col(order_cols[0]) / TILE_POSITIONS).alias("_tile")
    value_cols = [
        F.col(column).alias(name) for name, (_, column) in aggregations.items()
    ]
    tiled = df.select(*partition_cols, *order_cols, tile, *value_cols)
    agg_exprs = {name: aggregate(name) for name, (aggregate, _) in aggregations.items()}

    def scan_window(
        table: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return table.withColumns(
            {
                name: F.coalesce(expr.over(window), F.lit(0))
                for name, expr in agg_exprs.items()
            }
        )

    tile_totals = tiled.groupBy(*partition_cols, "_tile").agg(
        *(v.alias(n) for n, v in agg_exprs.items())
    )
    with_carry = tiled.unionByName(
        scan_window(tile_totals, partition_cols, ["_tile"]), allowMissingColumns=True
    )
    return (
        scan_window(with_carry, [*partition_cols, "_tile"], order_cols)
        .filter(F.isnotnull(order_cols[0]))
        .drop("_tile")
    )
