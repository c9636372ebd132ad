import random
from itertools import combinations

import numpy as np
import pytest

from terrace.llm import group_matrix
from terrace.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from terrace.llm.queries import near_duplicate_components
from terrace.llm.token_groups import build_token_group, find_links_between_groups
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_prose,
    read_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import row_multiset


def is_link(left: set, right: set, min_percent: int = 80) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= min_percent * (
        len(left) + len(right) - overlap
    )


def all_pairs_join(
    rows: list[tuple], shingle_words: int = 5, min_percent: int = 80
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) per row by comparing every pair."""
    texts = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            " ".join(words[i : i + shingle_words])
            for i in range(max(1, len(words) - shingle_words + 1))
        }
        - {""}
        for words in texts
    ]
    components, n_links = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if is_link(shingle_sets[a], shingle_sets[b], min_percent):
            n_links[a] += 1
            n_links[b] += 1
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    members = [
        (label, doc_id)
        for (doc_id, _), label in zip(rows, components)
        if doc_id is not None
    ]
    min_id_by_component = dict(sorted(members, reverse=True))
    return [
        (row[0], len(shingles), min_id_by_component.get(label), link_count)
        for row, shingles, label, link_count in zip(
            rows, shingle_sets, components, n_links
        )
    ]


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate edited copies, often with a shared header, so many pairs are near the threshold."""
    rng = random.Random(seed)
    header = generate_prose(999, 30).split()
    texts = [
        header * (n % 2) + generate_prose(n, rng.choice([1, 4, 8, 30, 70])).split()
        for n in range(25)
    ]
    for _ in range(275):
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randint(0, 2)] = rng.choices(
            ["x", "y", "z"], k=rng.randint(0, 3)
        )
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


def test_connected_components_match_brute_force(spark, corpus_dir):
    expected = all_pairs_join(read_rows(corpus_dir, "documents", "doc_id", "text"))
    assert row_multiset(near_duplicate_components(spark, corpus_dir)) == row_multiset(
        row[:3] for row in expected
    )


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(5, 80, 600), SimilarityConfig(2, 55, 2000)]
)
def test_finds_all_links_with_small_groups(spark, similarity, count_links):
    rows = generate_near_duplicates(similarity.min_percent) + edge_case_rows()
    expected = all_pairs_join(rows, similarity.shingle_words, similarity.min_percent)
    joined_df = jaccard_join(documents(spark, rows), similarity, count_links)
    assert row_multiset(joined_df) == row_multiset(
        row[: 3 + count_links] for row in expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:84]).upper()),
        (1, " ".join(words[21:])),
    ]
    assert row_multiset(jaccard_join(documents(spark, rows))) == row_multiset(
        [(3, 100, 2), (2, 80, 2), (1, 79, 1)]
    )


def test_large_duplicate_cluster_needs_few_group_comparisons(spark, monkeypatch):
    calls, original_open = [], group_matrix._open

    def spy_open(groups, pairs, min_percent):
        calls.append((groups.count(), pairs.count()))
        return original_open(groups, pairs, min_percent)

    monkeypatch.setattr(group_matrix, "_open", spy_open)
    words = generate_prose(1, 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 :]]))
        for n in range(2000)
    ]
    joined_df = jaccard_join(
        documents(spark, rows), SimilarityConfig(group_tokens=2560)
    )
    assert row_multiset(joined_df.select("component_id")) == {(0,): 2000}
    n_groups = calls[0][0]
    assert n_groups >= 150
    assert sum(n_pairs for _, n_pairs in calls) < 15 * n_groups


def test_large_group_link_counts_include_rare_and_common_tokens():
    rng = np.random.default_rng(0)
    base_sets = [np.r_[:20, rng.choice(10_000, 20) + 20] for _ in range(150)]
    token_arrays = [
        np.unique(rng.permutation(base_sets[n % 150])[rng.integers(8) :])
        for n in range(600)
    ]
    ids, copies = np.arange(600), np.ones(600, int)
    left, right = (
        build_token_group(ids[idx], copies[idx], token_arrays[idx], 80)
        for idx in np.s_[:300, 300:]
    )
    link_counts = np.concatenate([left.n_links, right.n_links])
    cross_group_links = find_links_between_groups(left, right, 80)
    link_counts[cross_group_links["set_id"]] += cross_group_links["n_links"]
    token_sets = [set(tokens.tolist()) for tokens in token_arrays]
    assert link_counts.tolist() == [
        sum(is_link(a, b) for b in token_sets) - 1 for a in token_sets
    ]


def test_deduplication_preserves_one_row_per_component(spark):
    long_text = generate_prose(1, 100)
    other_text = generate_prose(2, 100)
    expected = [
        (2, long_text + " end"),
        (7, other_text),
        (7, "short"),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicates = [(5, long_text), (None, long_text), (7, other_text), (10, "SHORT")]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, expected + duplicates))
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        with_clashing_columns(documents(spark, expected))
    )
