"""Size-bounded stratified sampling of labelled texts for training classifiers."""

from collections import defaultdict
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.columns import hash_uniform

MAX_LABELS = 256
# The prefilter that runs before sorting keeps about this multiple of the byte budget.
OVERSAMPLING_FACTOR = 2


def sample_by_label(
    docs: DataFrame, label_col: str, max_bytes: int
) -> dict[Any, list[str]]:
    """Sample distinct whole texts per label, up to `max_bytes` plus the text crossing that limit.

    Texts are sampled by hash, so the result is independent of ids and partitioning. Rows with a
    null label, or a null or empty text, are skipped. Raises `ValueError` if there are more than
    `MAX_LABELS` labels.
    """
    candidates = docs.select(
        F.col(label_col).alias("label"),
        "text",
        F.octet_length("text").alias("size"),
        hash_uniform("text").alias("draw"),
    ).filter("label IS NOT NULL AND size > 0")
    cutoff = F.greatest(
        OVERSAMPLING_FACTOR * max_bytes / F.sum("size"), F.min("draw")
    ).alias("cutoff")
    per_label = candidates.drop("text").distinct().groupBy("label").agg(cutoff)
    cutoffs = per_label.limit(MAX_LABELS + 1).collect()
    if len(cutoffs) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    if not cutoffs:
        return {}
    cutoff_by_label = F.create_map(*(F.lit(value) for row in cutoffs for value in row))
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("draw")
    ) - F.col("size")
    sampled = (
        candidates.filter(F.col("draw") <= cutoff_by_label[F.col("label")])
        .distinct()
        .withColumn("taken_before", preceding_bytes)
        .filter(F.col("taken_before") < max_bytes)
        .select("label", "draw", F.make_valid_utf8("text"))
    )
    texts_by_label = defaultdict(list)
    for value, _, text in sorted(sampled.collect()):
        texts_by_label[value].append(text)
    return dict(texts_by_label)
