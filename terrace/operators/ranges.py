"""Deterministic range partitioning into ranges of roughly equal size.

`repartitionByRange` resamples its boundaries whenever its plan is evaluated. Here they are sampled
once and embedded in the plan as literals, so a row maps to the same range across passes and
retries. Sampling only affects how work is distributed, never which rows are processed.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from terrace.session import get_shuffle_partition_count
from terrace.sources.files import MICROSECOND_FORMATS

# Ranges are hash-partitioned across tasks, so using several per task reduces skew from collisions.
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 40
# Together with SAMPLES_PER_RANGE, caps the sample at about 800,000 keys regardless of table size.
MAX_RANGES = 20_000


class SamplePoint(NamedTuple):
    """The sort columns of one sampled row, and its leading group columns, both as JSON."""

    position: str
    group: str


def get_range_count(spark: SparkSession) -> int:
    """Return the number of ranges needed to balance load across the session's shuffle tasks."""
    return min(RANGES_PER_TASK * get_shuffle_partition_count(spark), MAX_RANGES)


def collect_sorted_sample(
    df: DataFrame,
    row_count: int,
    num_ranges: int,
    order: Sequence[str],
    group: Sequence[str] = (),
) -> list[SamplePoint]:
    """Collect a sample of about `SAMPLES_PER_RANGE` rows per range, sorted by group and order."""
    sample_size = num_ranges * SAMPLES_PER_RANGE
    sort_cols = [*group, *order]
    sample_df = df.select(*sort_cols).sample(
        min(1.0, sample_size / max(row_count, 1)), seed=0
    )
    points_df = (
        sample_df.orderBy(*sort_cols)
        .limit(2 * sample_size)
        .select(
            *(
                F.to_json(F.struct(*cols), MICROSECOND_FORMATS)
                for cols in (sort_cols, group)
            )
        )
    )
    return [SamplePoint(*row) for row in points_df.collect()]


def range_index(
    df: DataFrame, columns: Sequence[str], boundaries: Sequence[SamplePoint]
) -> Column:
    """Count the ascending `boundaries` that sort strictly before each row, using binary search."""
    boundary_schema = StructType([df.schema[name] for name in columns])
    boundary_array = F.from_json(
        F.lit("[" + ",".join(boundary.position for boundary in boundaries) + "]"),
        ArrayType(boundary_schema),
        MICROSECOND_FORMATS,
    )
    sort_key = F.struct(*columns)
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))] or [1]

    def advance_index(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.get(boundary_array, next_index - 1) < sort_key, next_index
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance_index)


def balanced_range_index(
    df: DataFrame, row_count: int, num_ranges: int, order: Sequence[str]
) -> Column:
    """Return an evenly distributed index in [0, `num_ranges`) that is non-decreasing in `order`."""
    points = collect_sorted_sample(df, row_count, num_ranges, order)
    boundaries = (
        [points[len(points) * i // num_ranges] for i in range(1, num_ranges)]
        if points
        else []
    )
    return range_index(df, order, boundaries)
