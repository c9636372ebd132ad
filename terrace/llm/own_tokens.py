"""Compute a lower bound on the number of shingles unique to each shingle set in the corpus.

Tokens are shuffled as packed arrays, one per text batch and hash bucket. They are deduplicated
within each batch, so a very common passage or text does not skew its bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.shingles import set_digest, iter_shingle_sets
from terrace.llm.words import run_start_mask, iter_text_slices

TOKENS_PER_BUCKET = 1 << 17
# Sentinel owner for a token that appears in more than one set.
MULTIPLE_OWNERS = 0
MIN_TOKEN_HASH = -(2**63)


def count_unshared_tokens(
    texts: DataFrame, width: int, fraction: float, n_tokens: int
) -> DataFrame:
    """Count unshared tokens (`n_own`) per set `digest` in the lowest `fraction` of the hash space.

    All texts are scanned, so every counted token is guaranteed to be unshared. `n_tokens` is the
    total size of all sets and determines the number of buckets.
    """
    hash_span = min(int(fraction * 2**64), 2**64 - 1)
    bucket_span = min(
        hash_span // (int(fraction * n_tokens) // TOKENS_PER_BUCKET + 1), 2**62
    )

    def bucket_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                sets = list(iter_shingle_sets(batch["text"][row_slice], width))
                sampled = [
                    tokens[: np.searchsorted(tokens, MIN_TOKEN_HASH + hash_span)]
                    for tokens in sets
                ]
                owners = np.repeat(
                    [set_digest(tokens)[0] for tokens in sets], list(map(len, sampled))
                )
                yield _pack(
                    *_resolve_token_owners(np.concatenate(sampled), owners), bucket_span
                )

    def find_sole_owners(bucket: pa.Table) -> pa.Table:
        _, owners = _resolve_token_owners(
            _unpack(bucket["tokens"]), _unpack(bucket["owners"])
        )
        return pa.table({"digest": owners[owners != MULTIPLE_OWNERS]})

    packed = texts.select("text").mapInArrow(
        bucket_tokens, "bucket long, tokens binary, owners binary"
    )
    sole_owners = packed.groupBy("bucket").applyInArrow(find_sole_owners, "digest long")
    return sole_owners.groupBy("digest").agg(F.count("*").alias("n_own"))


def _resolve_token_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens, each with its sole owner or `MULTIPLE_OWNERS`."""
    sort_order = np.argsort(tokens)
    tokens = tokens[sort_order]
    owners = owners[sort_order]
    starts = np.flatnonzero(run_start_mask(tokens))
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return tokens[starts], np.where(min_owner == max_owner, min_owner, MULTIPLE_OWNERS)


def _pack(tokens: np.ndarray, owners: np.ndarray, bucket_span: int) -> pa.RecordBatch:
    buckets = tokens // bucket_span
    starts = np.flatnonzero(run_start_mask(buckets))
    offsets = pa.py_buffer(
        (np.append(starts, len(tokens)) * tokens.itemsize).astype(np.int32)
    )
    packed = {
        name: pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
        )
        for name, values in {"tokens": tokens, "owners": owners}.items()
    }
    return pa.record_batch({"bucket": buckets[starts], **packed})


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)
