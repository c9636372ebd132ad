"""Bloom filter cascade: exact set membership over a known key universe, as a column expression.

The first filter contains the member keys. The second contains the first filter's false positives
among the non-members, the third contains the second's false positives among the members, and so on
until none remain (Larisch et al., "CRLite", 2017). No Python code runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.bloom_filter import BloomFilter, optimal_num_bits
from terrace.sources.workspace import materialize_with_count

# Target false positives per level, as a fraction of the smaller of its included and excluded sets.
SHRINKAGE = 1 / 4


class CascadeTooLarge(Exception):
    """Raised when the filters would exceed the size limit for sending them to every task."""


@dataclass(frozen=True)
class Cascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test membership: exact within the universe, unreliable outside it, and false for null."""
        is_member = F.when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.admits(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bits: int = 1 << 26
) -> Cascade:
    """Build a cascade that identifies which `key` values of `universe` are also in `members`.

    Both inputs may contain nulls and duplicates. Members outside the universe use no space. Keys
    stay on the executors; only the filter bits, at most `max_bits`, are collected to the driver.
    """
    tagged = members.selectExpr("key", "true AS listed", "false AS seen").unionByName(
        universe.selectExpr("key", "false AS listed", "true AS seen")
    )
    distinct = tagged.groupBy("key").agg(
        *(F.max(flag).alias(flag) for flag in ("listed", "seen"))
    )
    keys, n_keys = materialize_with_count(distinct.filter("seen AND key IS NOT NULL"))
    included = keys.filter("listed")
    excluded = keys.filter("NOT listed")
    n_included = included.count()
    n_excluded = n_keys - n_included
    levels, total_bits = [], 0
    while n_included:
        n_bits = optimal_num_bits(
            n_included, SHRINKAGE * n_included / max(n_included, n_excluded)
        )
        total_bits += n_bits
        if total_bits > max_bits:
            raise CascadeTooLarge(f"the cascade needs more than {max_bits} bits")
        levels.append(
            BloomFilter.of(included.select("key"), n_included, n_bits, seed=len(levels))
        )
        false_positives, n_false_positives = materialize_with_count(
            excluded.filter(levels[-1].admits(F.col("key")))
        )
        included, n_included, excluded, n_excluded = (
            false_positives,
            n_false_positives,
            included,
            n_included,
        )
    return Cascade(tuple(levels))
