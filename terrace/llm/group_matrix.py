"""Set similarity self-join using a token-group matrix.

Two sets are linked if their similarity reaches the threshold. Based on Li, Yu and Koudas,
"LES3: Learning-based Exact Set Similarity Search" (2021):

1. Similar sets are partitioned into groups of bounded size, each stored with the union of its
   tokens. The (token, group) rows of these unions form the matrix.
2. Prefix filtering: two linked sets must share one of their rarest tokens, so only those matrix
   entries are joined to find candidate group pairs. Boilerplate tokens rank last and are not joined.
3. A set's overlap with a group's union gives an upper bound on its similarity to every member.
   Exact overlaps with the members are computed only for sets whose bound reaches the threshold.

Grouping affects performance only, never the result. Links are counted and merged into components
locally, so comparing a pair of groups emits at most one row per set.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.bloom_filter import bloom_prefilter
from terrace.llm.cluster import materialize_and_clean_shuffles
from terrace.llm.token_groups import (
    Arrays,
    TokenGroup,
    build_token_group,
    find_links_between_groups,
    get_prefix_tokens,
)
from terrace.operators.graph import connected_components
from terrace.operators.joins import balanced_join, lookup_join

# Minimum group capacity allocated to each set, which bounds the number of members per group.
MIN_SET_ALLOCATION = 256
PAIRS_PER_COPY = 32

GROUP_TYPE = ", ".join(
    f"{name} array<{'int' if name == 'columns' else 'long'}>"
    for name in TokenGroup._fields
)
ENTRY_SCHEMA = (
    "token long, anchor long, n_sets long, min_size long, max_size long, group_id long,"
    " probes boolean"
)
LINK_SCHEMA = "set_id long, anchor long, reached long, n_links long"


def assign_groups(sets: DataFrame, group_tokens: int) -> DataFrame:
    """Add a `group_id` to sets with `set_id`, `size` and `sketch` (their smallest token hashes).

    Near-duplicates usually have the same minimum token, so sets are bucketed by it and by size.
    Ignoring unshared tokens keeps a near-duplicate in the same bucket even if its edit has the
    lowest hash. Buckets larger than `group_tokens` are split evenly.
    """
    sketch_tokens = sets.select("set_id", F.explode("sketch").alias("token"))
    shared_tokens = sketch_tokens.groupBy("token").count().filter("count > 1")
    shared_sketch_tokens = balanced_join(
        sketch_tokens, shared_tokens, "token", "left_semi"
    )
    min_tokens = shared_sketch_tokens.groupBy("set_id").agg(
        F.min("token").alias("least")
    )
    bucket = F.expr("xxhash64(coalesce(least, sketch[0]), floor(log2(size)))")
    bucketed_sets = sets.join(min_tokens, "set_id", "left").withColumn("bucket", bucket)
    bucketed_sets = materialize_and_clean_shuffles(
        bucketed_sets.drop("least", "sketch")
    )
    bucket_size = F.sum(F.greatest("size", F.lit(MIN_SET_ALLOCATION)))
    split_counts = bucketed_sets.groupBy("bucket").agg(
        F.ceil(bucket_size / group_tokens).alias("parts")
    )
    return (
        balanced_join(bucketed_sets, split_counts.filter("parts > 1"), "bucket", "left")
        .withColumn(
            "group_id", F.expr("xxhash64(bucket, pmod(xxhash64(set_id), parts))")
        )
        .drop("bucket", "parts")
    )


def build_groups(members: DataFrame, min_percent: int) -> DataFrame:
    """Aggregate `set_id`, `copies` and packed `tokens` into one `group` struct per `group_id`."""

    @F.arrow_udf(GROUP_TYPE)
    def merge_members(batch: pa.Array) -> pa.Array:
        groups = [
            build_token_group(
                np.array([member["set_id"] for member in group_members]),
                np.array([member["copies"] for member in group_members]),
                [np.frombuffer(member["tokens"], np.int64) for member in group_members],
                min_percent,
            )
            for group_members in (row.as_py() for row in batch)
        ]
        return pa.StructArray.from_arrays(
            list(map(pa.array, zip(*groups))), TokenGroup._fields
        )

    group = merge_members(F.collect_set(F.struct("set_id", "copies", "tokens")))
    return members.groupBy("group_id").agg(group.alias("group"))


def link_sets(groups: DataFrame, min_percent: int, count_links: bool) -> DataFrame:
    """Return the connected component (`family`) and `n_links` for each linked `set_id`.

    With `count_links`, every candidate pair of groups is compared, so the cost grows with the
    number of links. Otherwise, `n_links` is only a lower bound.
    """
    entries = materialize_and_clean_shuffles(_build_prefix_entries(groups, min_percent))
    if count_links:
        pairs = materialize_and_clean_shuffles(
            _find_candidate_pairs(entries.filter("probes"), entries, min_percent)
        )
        links = _open(groups, pairs, min_percent)
        components = connected_components(links, "anchor", "reached")
    else:
        links, components = _connect_groups(groups, entries, min_percent)
    members = groups.selectExpr(
        "inline(arrays_zip(group.set_ids, group.anchors, group.n_links))"
    )
    partial_counts = links.drop("reached").union(members).filter("n_links > 0")
    link_counts = partial_counts.groupBy("set_id", "anchor").agg(
        F.sum("n_links").alias("n_links")
    )
    return _with_component_id(link_counts, components).drop("anchor")


def _connect_groups(
    groups: DataFrame, entries: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return enough cross-group links to preserve anchor connectivity, and their components.

    Each entry is first compared only with its token's hub, the entry with the most sets. Two
    entries connected to their hub need no direct comparison, which keeps the cost linear for a
    large cluster of near-duplicates. The remaining entries are compared with all their candidates.
    """
    hub = F.max_by(F.struct("*"), F.struct("n_sets", -F.col("anchor"))).alias("hub")
    hubs = entries.filter("NOT probes").groupBy("token").agg(hub).select("hub.*")
    hub_pairs = materialize_and_clean_shuffles(
        _find_candidate_pairs(entries, hubs, min_percent)
    )
    hub_links = _open(groups, hub_pairs, min_percent)
    components = connected_components(hub_links, "anchor", "reached")

    join_sides = (_with_component_id(df, components) for df in (entries, hubs))
    unconnected_entries = balanced_join(*join_sides, ["token", "family"], "left_anti")
    candidates = _find_candidate_pairs(unconnected_entries, entries, min_percent)
    remaining_pairs = materialize_and_clean_shuffles(
        candidates.join(hub_pairs, hub_pairs.columns, "left_anti")
    )
    if remaining_pairs.isEmpty():
        return hub_links, components
    remaining_links = _open(groups, remaining_pairs, min_percent)
    edges = components.union(remaining_links.select("anchor", "reached"))
    return hub_links.union(remaining_links), connected_components(
        edges, *components.columns
    )


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(rows, components, {"anchor": "node"}, {"family": "component"})
    return joined.withColumn("family", F.coalesce("family", "anchor"))


def _build_prefix_entries(groups: DataFrame, min_percent: int) -> DataFrame:
    """Return the prefix-filtered matrix entries that can link a set to another group.

    The rarest token shared by two linked sets lies in the larger set's probe prefix (`probes`) and
    the smaller set's shorter index prefix (Xiao et al., "Efficient Similarity Joins", 2008).
    """
    matrix = groups.select(
        "group_id", F.posexplode("group.union").alias("column", "token")
    )
    token_counts = matrix.groupBy("token").count().filter("count > 1")
    shared_tokens = (
        balanced_join(matrix, token_counts, "token")
        .groupBy("group_id")
        .agg(F.collect_list(F.struct("column", "count")).alias("rows"))
        .selectExpr(
            "group_id", "struct(rows.column AS columns, rows.count AS counts) AS shared"
        )
    )
    min_overlap_ratios = {
        True: (min_percent, 100),
        False: (2 * min_percent, 100 + min_percent),
    }

    def generate_entries(batch: pa.RecordBatch) -> Iterator[Arrays]:
        rows = zip(
            batch["group_id"].to_pylist(),
            _iter_token_groups(batch["group"]),
            _iter_struct_arrays(batch["shared"]),
        )
        for group_id, group, (columns, counts) in rows:
            frequencies = np.ones(len(group.union), np.int64)
            frequencies[columns] = counts
            for is_probe, (numerator, denominator) in min_overlap_ratios.items():
                entries = get_prefix_tokens(
                    group,
                    frequencies,
                    group.sizes * (denominator - numerator) // denominator + 1,
                )
                constants = {"group_id": group_id, "probes": is_probe}
                yield entries | {
                    name: np.full(len(entries["token"]), constants[name])
                    for name in constants
                }

    has_min_overlap = 100 * F.size("shared.columns") >= min_percent * F.array_min(
        "group.sizes"
    )
    return _map_batches(
        groups.join(shared_tokens, "group_id").filter(has_min_overlap),
        generate_entries,
        ENTRY_SCHEMA,
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, min_percent: int
) -> DataFrame:
    """Return group pairs whose probe and index entries share a token and pass the size filter."""

    def aggregate_by_group(entries: DataFrame) -> DataFrame:
        return entries.groupBy("token", "probes", "group_id").agg(
            F.min("min_size").alias("min_size"), F.max("max_size").alias("max_size")
        )

    def build_size_filter(larger: str, smaller: str) -> str:
        return (
            f"{smaller}.min_size <= {larger}.max_size"
            f" AND 100 * {smaller}.max_size >= {min_percent} * {larger}.min_size"
        )

    condition = F.expr(
        "a.token = b.token AND a.probes != b.probes AND a.group_id != b.group_id"
        f" AND IF(a.probes, {build_size_filter('a', 'b')}, {build_size_filter('b', 'a')})"
    )
    pairs = balanced_join(
        aggregate_by_group(left).alias("a"),
        aggregate_by_group(right).alias("b"),
        condition,
    )
    return pairs.selectExpr(
        "least(a.group_id, b.group_id) AS left_id",
        "greatest(a.group_id, b.group_id) AS right_id",
    ).distinct()


def _open(groups: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """Verify each candidate pair of groups and return the links between them.

    Each group is replicated once per `PAIRS_PER_COPY` of its pairs, and pairs are salted by hash.
    This spreads a hub's work across the cluster and avoids skew.
    """

    def find_links(batch: pa.RecordBatch) -> Iterator[Arrays | None]:
        for left, right in zip(
            _iter_token_groups(batch["left"]), _iter_token_groups(batch["right"])
        ):
            yield find_links_between_groups(left, right, min_percent)

    endpoints = pairs.selectExpr(
        "struct(*) AS pair", "explode(array(left_id, right_id)) AS group_id"
    )
    salt_counts = endpoints.groupBy("group_id").agg(
        F.ceil(F.count("*") / PAIRS_PER_COPY).alias("salts")
    )
    salted_endpoints = balanced_join(endpoints, salt_counts, "group_id").selectExpr(
        "pair", "group_id", "pmod(xxhash64(pair), salts) AS salt"
    )
    candidate_groups = groups.filter(
        bloom_prefilter(endpoints.select("group_id"), F.col("group_id"))
    )
    replicated_groups = candidate_groups.join(salt_counts, "group_id").selectExpr(
        "group_id", "group", "explode(sequence(0, salts - 1)) AS salt"
    )
    grouped_by_pair = salted_endpoints.join(
        replicated_groups, ["group_id", "salt"]
    ).groupBy("pair")
    collected_groups = grouped_by_pair.agg(F.collect_list("group").alias("both"))
    group_pairs = collected_groups.selectExpr("both[0] AS left", "both[1] AS right")
    return materialize_and_clean_shuffles(
        _map_batches(group_pairs, find_links, LINK_SCHEMA)
    )


def _map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Arrays | None]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, concatenating the dicts of arrays it yields for each batch."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chunks := [chunk for chunk in func(batch) if chunk]:
                yield pa.record_batch(
                    {
                        name: np.concatenate([chunk[name] for chunk in chunks])
                        for name in chunks[0]
                    }
                )

    return rows.mapInArrow(process_batches, schema)


def _iter_token_groups(records: pa.StructArray) -> Iterator[TokenGroup]:
    return map(TokenGroup._make, _iter_struct_arrays(records))


def _iter_struct_arrays(records: pa.StructArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the list fields of each struct as zero-copy views of the batch."""
    fields = [
        (field.values.to_numpy(), field.offsets.to_pylist())
        for field in records.flatten()
    ]
    for row in range(len(records)):
        yield tuple(
            values[offsets[row] : offsets[row + 1]] for values, offsets in fields
        )
