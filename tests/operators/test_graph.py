import random
from collections import defaultdict
from itertools import pairwise

import pytest

from terrace.operators import graph
from tests.support import row_multiset, create_df


def distances_from(start, edges) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, depth = {}, adjacency[start], 1
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            successor for node in frontier for successor in adjacency[node]
        } - distances.keys()
        depth += 1
    return distances


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(200, 400), 200)),
        *((699, leaf) for leaf in range(400, 699)),
        *((rng.randint(700, 999), rng.randint(700, 999)) for _ in range(200)),
        (1000, 1000),
    ]
    undirected_edges = edges + [(b, a) for a, b in edges]
    component_ids = {
        node: min(distances_from(node, undirected_edges))
        for node, _ in undirected_edges
    }
    components_df = graph.connected_components(
        create_df(spark, "a int, b int", edges), "a", "b"
    )
    assert row_multiset(components_df) == row_multiset(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "narrow_frontier", [0, 1, 1000], ids=["by edges", "mixed", "doubling"]
)
def test_shortest_paths_match_bfs(spark, monkeypatch, narrow_frontier):
    monkeypatch.setattr(graph, "NARROW_FRONTIER", narrow_frontier)
    rng = random.Random(2)
    graphs = {
        "ring": [*pairwise(range(11)), (10, 0)],
        "loop": [(0, 0), (0, 1), (0, 1)],
        "dense": [(rng.randrange(30), rng.randrange(30)) for _ in range(70)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = create_df(spark, "name string, a int, b int", rows)
    paths_df = graph.shortest_paths(edges_df, ["name"], "a", "b")
    assert row_multiset(paths_df) == row_multiset(
        (name, start, *node_distance)
        for name, edges in graphs.items()
        for start in range(30)
        for node_distance in distances_from(start, edges).items()
    )


def test_source_distances_and_cycle_nodes_match_bfs(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(45)] + [
        (50, 51),
        (51, 50),
    ]
    edges_df = create_df(spark, "a int, b int", edges)
    distances_df = graph.distances_from(
        edges_df.filter("a % 5 = 0"), edges_df, [], "a", "b"
    )
    assert row_multiset(distances_df) == row_multiset(
        (start, node, distance)
        for start in range(0, 51, 5)
        for node, distance in distances_from(start, edges).items()
        if node != start
    )
    cycle_nodes = [(node,) for node in range(52) if node in distances_from(node, edges)]
    assert row_multiset(graph.find_cycle_nodes(edges_df, [], "a", "b")) == row_multiset(
        cycle_nodes
    )
