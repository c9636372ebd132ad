import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from terrace.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from terrace.llm.queries import source_mix
from tests.llm.corpus import read_rows, with_clashing_columns, split_words
from tests.support import row_multiset, create_df

SCHEMA = "doc_id long, source string, text string"


def reference_mixing_targets(sizes: Counter) -> dict:
    """Allocate by weight, cap each source at three times its size, and redistribute the excess."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sizes.total() - sum(capped.values())
        targets = {
            name: Fraction(remaining * weight, sum(uncapped.values()))
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_mix_meets_per_source_targets(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "source", "text")
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    targets = reference_mixing_targets(sizes)
    mixed_rows = source_mix(spark, corpus_dir).collect()
    assert row_multiset((row.doc_id, row.size) for row in mixed_rows) == row_multiset(
        (doc_id, len(split_words(text))) for doc_id, _, text in rows
    )
    for row in mixed_rows:
        rate = targets[row.source] / max(sizes[row.source], 1)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.copies in (math.floor(rate), math.ceil(rate))
        assert row.taken == row.copies * row.size <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        max_doc_size = max(row.size for row in mixed_rows if row.source == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size


def test_fractional_sampling_matches_rate_regardless_of_partitioning(spark):
    docs = create_df(spark, SCHEMA, [(n, "ab"[n % 2], "word") for n in range(4000)])
    config = MixConfig(named_weights({"a": 7, "b": 1}), seeds=[3])
    plans = [
        row_multiset(plan_mix(docs.repartition(n), config).drop("text")) for n in (1, 5)
    ]
    assert plans[0] == plans[1]
    copy_counts = Counter((source, copies) for _, source, *_, copies in plans[0])
    expected = {("a", 1): 500, ("a", 2): 1500, ("b", 0): 1500, ("b", 1): 500}
    assert copy_counts == pytest.approx(expected, abs=60)


def test_upsampling_repeats_rows_unchanged(spark):
    small_row = (1, "small", "one")
    large_row = (None, "large", "one two three")
    rows = [small_row, large_row, (3, None, "unweighted words"), (4, "wordless", None)]
    config = MixConfig(named_weights({"small": 100, "large": 1, "wordless": 5}))
    mixed_df = mix_sources(
        with_clashing_columns(create_df(spark, SCHEMA, rows)), config
    )
    assert row_multiset(mixed_df) == row_multiset(
        with_clashing_columns(create_df(spark, SCHEMA, [small_row] * 3 + [large_row]))
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError):
        plan_mix(
            create_df(spark, SCHEMA, [(1, "a", "x")]),
            MixConfig(named_weights({"a": -1})),
        )
