"""Exact Jaccard self-join and near-duplicate removal on word shingles.

Documents with identical shingles are deduplicated into one set. Sets with too many unshared
shingles for any group's union to reach the threshold are pruned. `group_matrix` links the rest.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.bloom_filter import bloom_prefilter
from terrace.llm.cluster import configure_executors, materialize_and_clean_shuffles
from terrace.llm.columns import document_key, unique_column_name
from terrace.llm.group_matrix import assign_groups, build_groups, link_sets
from terrace.llm.own_tokens import count_unshared_tokens
from terrace.llm.shingles import set_digest, iter_shingle_sets
from terrace.operators.joins import balanced_join

# Number of smallest token hashes in a set's sketch, which determines its group.
SKETCH_TOKENS = 8
# Multiplier on the minimum fraction of hashes that must be checked for unshared tokens to prune.
UNSHARED_TOKEN_MARGIN = 1.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, Jaccard threshold in percent, and group capacity in tokens."""

    shingle_words: int = 5
    min_percent: int = 80
    group_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.group_tokens) < 1
        ):
            raise ValueError(f"impossible settings: {self}")


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles` and `component_id` per document.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle, and shingles are compared by 64-bit hash. `component_id` is the smallest
    `doc_id` in the document's connected component, including its own.

    `count_links` adds `n_links`, the number of other documents that meet the similarity threshold.
    This requires comparing all distinct texts in a near-duplicate cluster, which is otherwise
    avoided.

    Texts that are null or have no words are never linked. Repeated rows count as duplicates. Sharing
    an id does not link documents, and `component_id` is null only if every id in the component is.
    """
    components = _assign_components(docs, config, count_links)
    count_columns = ["n_links"] if count_links else []
    return components.select("key.doc_id", "n_shingles", "component_id", *count_columns)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_join` component, unchanged.

    Rows with no words are always kept. Ties on `doc_id` are broken by hash.
    """
    components = _assign_components(docs, config).filter("n_links > 0")
    duplicate_keys = components.groupBy("key").agg(
        F.max("leads").alias("leads"), F.count("*").alias("rows")
    )
    duplicate_keys = materialize_and_clean_shuffles(
        duplicate_keys.filter("NOT leads OR rows > 1")
    )
    key_name = unique_column_name(docs, "_verdict")
    maybe_duplicate = bloom_prefilter(duplicate_keys[["key"]], document_key())

    def filter_candidates(keys: DataFrame, how: str) -> DataFrame:
        join_keys = keys.select(F.col("key").alias(key_name))
        return balanced_join(
            docs.filter(maybe_duplicate),
            join_keys,
            document_key() == F.col(key_name),
            how,
        )

    unique_docs = docs.filter(~maybe_duplicate).union(
        filter_candidates(duplicate_keys, "left_anti")
    )
    tied_keys = duplicate_keys.filter("leads")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = filter_candidates(tied_keys, "left_semi").select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    representatives = tied_rows.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(representatives.select("row.*"))


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, count_links: bool = False
) -> DataFrame:
    """Return `key`, `n_shingles`, `component_id`, `n_links` and `leads` for each row.

    `leads` marks the component's representative. Without `count_links`, `n_links` is a lower bound
    that is 0 only if the row has no links.
    """
    configure_executors(docs.sparkSession)
    shingle_words = config.shingle_words
    min_percent = config.min_percent
    texts = docs.select(document_key().alias("key"), F.col("text").alias("text"))
    summaries = materialize_and_clean_shuffles(
        texts.select("key", _summarize_shingles(shingle_words).alias("set")).select(
            "key", "set.*"
        )
    )
    sets = materialize_and_clean_shuffles(_deduplicate_sets(summaries))
    candidate_sets = materialize_and_clean_shuffles(
        _filter_candidate_sets(sets, texts, config)
    )
    group_assignments = assign_groups(candidate_sets, config.group_tokens)
    candidate_texts = texts.filter(
        bloom_prefilter(candidate_sets.select("key"), F.col("key"))
    )
    tokenized_sets = balanced_join(
        candidate_texts, group_assignments, "key"
    ).withColumn("tokens", _pack_tokens(shingle_words))
    groups = materialize_and_clean_shuffles(build_groups(tokenized_sets, min_percent))
    components = _resolve_representatives(
        sets, link_sets(groups, min_percent, count_links)
    )
    return balanced_join(summaries, components, ["digest", "check"], "left").selectExpr(
        "key",
        "size AS n_shingles",
        "coalesce(leader, key).doc_id AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, key) = key AS leads",
    )


def _summarize_shingles(shingle_words: int) -> Column:
    @F.arrow_udf("digest long, check long, size long, sketch array<long>")
    def summarize(texts: pa.Array) -> pa.Array:
        rows = [
            (*set_digest(tokens), len(tokens), tokens[:SKETCH_TOKENS].tolist())
            for tokens in iter_shingle_sets(texts, shingle_words)
        ]
        scalar_fields = dict.fromkeys(["digest", "check", "size"], pa.int64())
        return pa.array(
            rows, pa.struct({**scalar_fields, "sketch": pa.list_(pa.int64())})
        )

    return summarize("text")


def _pack_tokens(shingle_words: int) -> Column:
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array(
            [tokens.tobytes() for tokens in iter_shingle_sets(texts, shingle_words)],
            pa.binary(),
        )

    return pack("text")


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Deduplicate sets, keeping the count (`copies`) and smallest key (`first`, null ids last)."""
    sets = summaries.filter("size > 0").groupBy("digest", "check", "size", "sketch")
    return sets.agg(
        F.count("*").alias("copies"),
        F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias("first"),
    ).withColumn("set_id", F.monotonically_increasing_id())


def _filter_candidate_sets(
    sets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune sets that share too few tokens with the rest of the corpus to reach the threshold."""
    n_tokens = sets.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    sample_fraction = UNSHARED_TOKEN_MARGIN * max(100 - config.min_percent, 1) / 100
    unshared_counts = count_unshared_tokens(
        texts, config.shingle_words, min(sample_fraction, 1.0), n_tokens
    )
    max_overlap = F.col("size") - F.coalesce("n_own", F.lit(0))
    return (
        sets.join(unshared_counts, "digest", "left")
        .filter(100 * max_overlap >= config.min_percent * F.col("size"))
        .select("set_id", "first.key", "size", "copies", "sketch")
    )


def _resolve_representatives(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return per-document `n_links` and the representative key (`leader`) for each duplicated or linked set."""
    labelled_sets = sets.join(links, "set_id", "left").selectExpr(
        "digest",
        "check",
        "first",
        "coalesce(family, set_id) AS family",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    linked_sets = materialize_and_clean_shuffles(labelled_sets.filter("n_links > 0"))
    representatives = linked_sets.groupBy("family").agg(
        F.min("first")["key"].alias("leader")
    )
    return balanced_join(linked_sets, representatives, "family").drop("first", "family")
