"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns input rows unmodified, preserving any extra columns. All stages
return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from terrace.llm.cluster import materialize_and_clean_shuffles
from terrace.llm.compression_classifier import remove_low_quality
from terrace.llm.decontamination import remove_contaminated
from terrace.llm.jaccard_join import drop_near_duplicates
from terrace.llm.mixing import mix_sources
from terrace.llm.queries import (
    MIX_CONFIG,
    read_table,
    store_tokens,
    train_quality_model,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier. Null text is scored as empty."""
    return remove_low_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight. Copies keep their ID."""
    return mix_sources(docs, MIX_CONFIG)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token planes and return each row's stored result."""
    return store_tokens(docs, output_dir)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, materializing to Parquet between stages.

    Token files are written to `output_dir`, which must not exist yet. It defaults to the shared
    scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return tokenize(spark, docs, sf_dir, output_dir)
