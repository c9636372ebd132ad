"""Mix sources to target weights by upsampling and downsampling documents. Uses no Python UDFs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.columns import (
    text_or_empty,
    hash_uniform,
    unique_column_name,
    with_lookup_struct,
    word_count,
)
from terrace.operators.joins import balanced_join
from terrace.operators.surrogate import assign_surrogate_keys
from terrace.sources.workspace import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `budget_share` of the total word count to sources by `weights`.

    Each target is capped at `max_rate` times the source size, and the excess is redistributed by
    weight. Each source is sampled with the seed in `seeds` that comes closest to its target, which
    matters for sources made up of a few long documents. A single seed gives independent draws.
    """

    weights: WeightFunction
    budget_share: float = 1.0
    max_rate: int = 3
    seeds: Sequence[int] = range(16)


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name, using `default` for unlisted and null sources."""
    pairs = [
        F.lit(value)
        for name, weight in weights.items()
        for value in (name, float(weight))
    ]
    weight = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        ranked = assign_surrogate_keys(flagged, ["unnamed", "source"], "rank", after=-1)
        index = (F.col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[index]
        )

    return assign_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add `size` (in words), `source_size`, `target`, `rate` and the number of `copies` to emit.

    A source's sampling rate is its target divided by its size. Each document gets floor(rate)
    copies, plus one if a seeded hash of its id and text is below the fractional part of the rate.
    The result is therefore deterministic and independent of partitioning.

    Null sources form their own group, and a null text has size 0. A source with no words or zero
    weight has rate 0. Duplicate rows are each counted and get the same number of copies.
    """
    size = word_count(text_or_empty())
    doc_hash = F.xxhash64("doc_id", "text")
    key = F.struct(F.col("source").alias("source"))
    doc_sizes = materialize(
        docs.select(key.alias("key"), size.alias("size"), doc_hash.alias("id"))
    )
    source_sizes = doc_sizes.groupBy("key.source").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_targets(materialize(config.weights(source_sizes)), config)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = sources.select(
        key.alias("key"), "source_size", "target", rate.alias("rate")
    )
    source_plans = materialize(
        rates.join(_select_best_seeds(doc_sizes, rates, config.seeds), "key")
    )

    lookup_col = unique_column_name(docs, "_source")
    hash_col = unique_column_name(docs, "_id")
    source_plan = F.col(lookup_col)
    output_cols = {
        field: source_plan[field] for field in ("source_size", "target", "rate")
    }
    copies = _sample_copy_count(
        F.col(hash_col), source_plan["rate"], source_plan["seed"]
    )
    joined = with_lookup_struct(
        docs.withColumns({"size": size, hash_col: doc_hash}),
        key,
        source_plans,
        lookup_col,
    )
    return joined.withColumns({**output_cols, "copies": copies}).drop(
        lookup_col, hash_col
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row unchanged, repeated by the number of copies that `plan_mix` assigns it."""
    plan = plan_mix(
        docs.select("doc_id", "text", "source", F.struct("*").alias("row")), config
    )
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return plan.select("row", repeats).select("row.*")


def _sample_copy_count(doc_hash: Column, rate: Column, seed: Column) -> Column:
    return F.floor(rate) + (hash_uniform(seed, doc_hash) < rate - F.floor(rate)).cast(
        "long"
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no new source is capped."""
    weight = F.col("weight")
    cap = config.max_rate * F.col("source_size")
    budget = config.budget_share * F.sum("source_size")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = budget - F.sum(F.when(is_capped, cap).otherwise(0))
        next_level, min_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
            F.min(weight),
        ).first()
        if min_weight is not None and min_weight < 0:
            raise ValueError("a source's weight cannot be negative")
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            )
        level = next_level


def _select_best_seeds(
    doc_sizes: DataFrame, rates: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def evaluate_seed(seed: Column) -> Column:
        sampled_words = F.sum(
            F.col("size") * _sample_copy_count(F.col("id"), F.col("rate"), seed)
        )
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"), seed.alias("seed")
        )

    best = F.array_min(
        F.array(*(evaluate_seed(F.lit(seed).cast("long")) for seed in seeds))
    )
    with_rates = balanced_join(doc_sizes, rates, "key")
    return (
        with_rates.groupBy("key", "target")
        .agg(best["seed"].alias("seed"))
        .drop("target")
    )
