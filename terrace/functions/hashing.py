"""Hash functions for row keys, bucketing and partition directory names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.functions import ColumnOrName, as_column
from terrace.functions.parsing import matches_fully


def hash_key(*columns: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the given columns. The result is never null.

    Values are length-prefixed and nulls are encoded with a sentinel, so (1, 23) differs from
    (12, 3), ('a', null) from (null, 'a'), and null from the empty string.
    """
    encoded = []
    for column in columns:
        text = as_column(column).cast("string")
        length_prefixed = F.concat(
            F.octet_length(text).cast("string"), F.lit(":"), text
        )
        encoded.append(F.coalesce(length_prefixed, F.lit("~")))
    return F.sha2(F.concat(*encoded), 256)


def key_bucket(num_buckets: int, *keys: ColumnOrName) -> Column:
    """Hash the key columns to a deterministic bucket from 0 to `num_buckets` - 1."""
    return F.pmod(F.hash(*keys), F.lit(num_buckets))


def folder_name(text: ColumnOrName) -> Column:
    """Return a filesystem-safe directory name that is unique to the input string.

    Simple IDs stay readable. IDs that are empty, too long, or contain uppercase or special
    characters are hashed.
    """
    return F.when(matches_fully(text, "[a-z0-9_.-]{1,60}"), as_column(text)).otherwise(
        hash_key(text)
    )
