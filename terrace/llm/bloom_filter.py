"""Bloom filters that are built by aggregation and evaluated as column expressions."""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.columns import let

WORD_BITS = 64
# Minimum filter size. It has negligible cost and makes small filters nearly exact.
MIN_BITS = 1 << 10

PREFILTER_ERROR_RATE = 1 / 32
MAX_PREFILTER_BITS = 1 << 25


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter. Filters with different `seed` values have independent false positives."""

    seed: int
    n_hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, n_bits: int, seed: int = 0
    ) -> "BloomFilter":
        """Build a filter from a single-column DataFrame. Only the bit array is collected."""
        n_hashes = min(32, max(1, round(math.log(2) * n_bits / max(n_keys, 1))))
        bloom = cls(seed, n_hashes, [0] * math.ceil(n_bits / WORD_BITS))
        pos = F.col("at")
        bits = keys.select(F.explode(bloom._positions(keys[0])).alias("at"))
        for index, word in (
            bits.groupBy(_word_index(pos)).agg(F.bit_or(_bit_mask(pos))).collect()
        ):
            bloom.words[index] = word
        return bloom

    def admits(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        return F.forall(
            self._positions(key),
            lambda pos: F.get(words, _word_index(pos)).bitwiseAND(_bit_mask(pos)) != 0,
        )

    def _positions(self, key: Column) -> Column:
        seeds = F.sequence(
            F.lit(self.seed << 8), F.lit((self.seed << 8) + self.n_hashes - 1)
        )
        n_bits = F.lit(WORD_BITS * len(self.words))
        return F.transform(seeds, lambda seed: F.pmod(F.xxhash64(seed, key), n_bits))


def optimal_num_bits(n_keys: int, error_rate: float) -> int:
    return max(MIN_BITS, math.ceil(-n_keys * math.log(error_rate) / math.log(2) ** 2))


def bloom_prefilter(join_keys: DataFrame, key: Column) -> Column:
    """Return a predicate that is true for every key in `join_keys` and false for most others.

    `join_keys` should be a materialized, single-column DataFrame. Use the predicate before a join to
    drop wide rows that cannot match. The filter size is capped, so above roughly ten million keys
    the false positive rate keeps rising and the join itself has to discard the extra rows.
    """
    n_keys = join_keys.count()
    n_bits = min(optimal_num_bits(n_keys, PREFILTER_ERROR_RATE), MAX_PREFILTER_BITS)
    return let(key, BloomFilter.of(join_keys, n_keys, n_bits).admits)


def _word_index(position: Column) -> Column:
    return (position / WORD_BITS).cast("int")


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), (position % WORD_BITS).cast("int")
    )
