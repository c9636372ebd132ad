"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.operators.joins import balanced_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda in `body` reads it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def hash_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def document_key(*columns: str) -> Column:
    """Build a null-safe join key from `doc_id` and the hashes of `text` and `columns`."""
    digests = [
        F.xxhash64(name).alias(f"digest_{index}")
        for index, name in enumerate(["text", *columns])
    ]
    return F.struct(F.col("doc_id").alias("doc_id"), *digests)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_lookup_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join `lookup_df` on its unique `key` column as struct `name`, null if unmatched."""
    struct_df = lookup_df.select(F.struct("*").alias(name))
    key_name = unique_column_name(df, f"{name}_key")
    condition = F.col(key_name) == F.col(name)["key"]
    return balanced_join(
        df.withColumn(key_name, join_key), struct_df, condition, "left"
    ).drop(key_name)
