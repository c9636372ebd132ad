import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrace.llm.decontamination import (
    get_longest_matches,
    mark_contamination,
    remove_contaminated,
)
from terrace.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import row_multiset, create_df


def items(spark, rows):
    return create_df(spark, "item_id long, text string", list(rows))


def brute_force_matches(
    words: list[str], benchmark: list[list[str]], min_words: int
) -> tuple:
    """Return the matched word count and each item's longest match by checking all offset pairs."""
    matched_positions, longest_matches = set(), []
    for item_id, item in enumerate(benchmark):
        matches = []
        for start in range(len(words)):
            for item_start in range(len(item)):
                is_equal = [
                    *(a == b for a, b in zip(words[start:], item[item_start:])),
                    False,
                ]
                if (length := is_equal.index(False)) >= min(min_words, len(item)):
                    matched_positions.update(range(start, start + length))
                    matches.append((-length, start, item_start))
        if matches:
            longest_matches.append((str(item_id), -min(matches)[0], *min(matches)[1:]))
    return len(matched_positions), sorted(longest_matches)


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


@pytest.mark.parametrize("shard_bytes", [100, 1 << 20])
def test_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(shard_bytes)
    texts = [rng.choices("aab", k=rng.randrange(40)) for _ in range(60)]
    benchmark = [rng.choices("aaabbc", k=size) for size in range(14)]
    marked_df = mark_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        items(spark, enumerate(map(" ".join, benchmark))),
        min_words=6,
        shard_bytes=shard_bytes,
    )
    assert marked_df.orderBy("doc_id").select("n_hit", "matches").collect() == [
        brute_force_matches(words, benchmark, 6) for words in texts
    ]


def test_finds_longest_match_across_shards(spark):
    item = [f"q{n}" for n in range(30)]
    rows = [
        (1, " ".join(item[:12])),
        (2, f"{generate_prose(1, 50_000)} {'-'.join(item[5:25]).upper()}!"),
    ]
    marked_df = mark_contamination(
        documents(spark, rows), items(spark, [(7, " ".join(item))])
    )
    assert get_longest_matches(marked_df).collect() == [("7", 2, 20, 2, 50_000, 5)]


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    first, second = "a b c d e", "f g h i j"
    docs = create_df(
        spark, "doc_id long, text string", [(1, first), (2, second)]
    ).coalesce(1)
    assert (
        remove_contaminated(docs, items(spark, [(1, f"{first} {second}")])).count() == 2
    )
    split_items = [
        (1, f"{generate_prose(1, 9)} {first}"),
        (2, f"{second} {generate_prose(2, 9)}"),
    ]
    concatenated_df = documents(spark, [(1, f"{first} {second}")])
    assert remove_contaminated(concatenated_df, items(spark, split_items)).count() == 1


@pytest.mark.parametrize(
    "benchmark", [[], [(1, generate_prose(40, 10)), (None, None), (2, "?!")]]
)
def test_preserves_uncontaminated_rows(spark, benchmark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    expected_df = (
        docs.filter("doc_id IS NULL OR doc_id NOT IN (40, -5)") if benchmark else docs
    )
    assert row_multiset(
        remove_contaminated(docs, items(spark, benchmark))
    ) == row_multiset(expected_df)
