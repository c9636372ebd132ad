"""Graph algorithms built on iterative joins. Each iteration is materialized to truncate lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.joins import balanced_join
from terrace.sources.workspace import materialize, materialize_with_count

# Use path doubling while the frontier has at most this many paths per edge.
NARROW_FRONTIER = 4


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each `node` to the smallest node in its `component`, omitting that smallest node's row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Neither step adds edges, and a chain of n nodes takes about
    log n iterations.
    """
    links = edges.select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    links = materialize(links.filter("high > low").distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return balanced_join(
        edges, min_neighbours, F.expr("low = node"), "left"
    ).selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        balanced_join(edges, min_neighbours, "high")
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def shortest_paths(
    edges: DataFrame, graph_keys: Sequence[str], source: str, target: str
) -> DataFrame:
    """Return all node pairs connected by one or more edges, with the minimum hop count as `distance`.

    The `graph_keys` columns identify separate graphs. A node on a cycle is reachable from itself.

    Each iteration extends only the frontier of longest known paths. A small frontier is extended by
    all known paths, which doubles the length and traverses a chain in log n iterations. In a wide
    graph that would produce many duplicate pairs, so a large frontier is extended by single edges.
    """
    pair_keys = [*graph_keys, source, target]
    one_hop_paths, edge_count = materialize_with_count(
        edges.select(*pair_keys).dropna().distinct().withColumn("distance", F.lit(1))
    )
    paths = one_hop_paths
    frontier = one_hop_paths
    frontier_count = edge_count
    length = 1
    while frontier_count:
        use_doubling = frontier_count <= NARROW_FRONTIER * edge_count
        suffixes = (paths if use_doubling else one_hop_paths).withColumnRenamed(
            source, "_via"
        )
        prefixes = frontier.select(*graph_keys, source, F.col(target).alias("_via"))
        new_paths = materialize(
            balanced_join(prefixes, suffixes, [*graph_keys, "_via"])
            .groupBy(*pair_keys)
            .agg((F.min("distance") + length).alias("distance"))
            .join(paths, pair_keys, "left_anti")
        )
        length += length if use_doubling else 1
        paths = paths.unionByName(new_paths)
        frontier = new_paths.filter(F.col("distance") == length)
        frontier_count = frontier.count()
    return paths


def distances_from(
    origins: DataFrame,
    edges: DataFrame,
    graph_keys: Sequence[str],
    source: str,
    target: str,
) -> DataFrame:
    """Like `shortest_paths`, but only from the `source` nodes in `origins` to other nodes.

    Runs a breadth-first search with one iteration per hop of the longest resulting path. Only nodes
    reachable from the origins are visited.
    """
    pair_keys = [*graph_keys, source, target]
    next_hops = materialize(
        edges.select(*pair_keys).dropna().distinct()
    ).withColumnRenamed(source, "_via")
    initial_paths = origins.select(
        *graph_keys, source, F.col(source).alias(target)
    ).distinct()
    paths, path_count = materialize_with_count(
        initial_paths.withColumn("distance", F.lit(0))
    )
    length, previous_count = 0, 0
    while path_count > previous_count:
        frontier = paths.filter(F.col("distance") == length).withColumnRenamed(
            target, "_via"
        )
        length, previous_count = length + 1, path_count
        new_paths = balanced_join(frontier, next_hops, [*graph_keys, "_via"]).select(
            *pair_keys, F.lit(length)
        )
        shortest = (
            paths.union(new_paths)
            .groupBy(*pair_keys)
            .agg(F.min("distance").alias("distance"))
        )
        paths, path_count = materialize_with_count(shortest)
    return paths.filter("distance > 0")


def find_cycle_nodes(
    edges: DataFrame, graph_keys: Sequence[str], source: str, target: str
) -> DataFrame:
    """Return the `graph_keys` and `source` columns of each node that lies on a cycle.

    Iteratively prunes edges with no predecessor or no successor, then searches for paths only in
    the remaining edges. An acyclic graph is pruned completely.
    """
    remaining_edges, edge_count = materialize_with_count(
        edges.select(*graph_keys, source, target).dropna().distinct()
    )
    previous_count = None
    while edge_count and edge_count != previous_count:
        inner_edges = remaining_edges
        previous_count = edge_count
        for join_column, opposite_column in ((source, target), (target, source)):
            endpoints = remaining_edges.select(
                *graph_keys, F.col(opposite_column).alias(join_column)
            ).distinct()
            inner_edges = balanced_join(
                inner_edges, endpoints, [*graph_keys, join_column], "left_semi"
            )
        remaining_edges, edge_count = materialize_with_count(inner_edges)
    paths = shortest_paths(remaining_edges, graph_keys, source, target)
    return paths.filter(F.col(source) == F.col(target)).select(*graph_keys, source)
