"""Count tokens in unindexed flat files of token ids, where a separator ends each document."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.cluster import locate, configure_executors
from terrace.llm.prefix_scan import exclusive_prefix_scan
from terrace.session import get_shuffle_partition_count
from terrace.sources.workspace import materialize

BLOCK_SCHEMA = "file string, block long, ends array<long>, n_ends long, last_end long, open boolean"


def count_tokens(
    spark: SparkSession,
    path: str,
    separator_id: int,
    dtype: str = "<u2",
    ids_per_block: int = 1 << 22,
    pattern: str = "*.bin",
) -> DataFrame:
    """Return one row per document in the files under `path` that match `pattern`.

    The columns are `file`, `ordinal` (zero-based within the file), `start` (offset in ids),
    `n_tokens` (excluding the separator) and `terminated`. `dtype` is the NumPy type of the ids.

    Each file is split into blocks of `ids_per_block` ids that are scanned in parallel, so one huge
    file is read as fast as many small ones. A prefix scan over one summary row per block then gives
    each block the number of preceding documents and the start offset of its first document.

    Consecutive separators delimit an empty document. Ids after a file's last separator form a
    document with `terminated` set to false. An empty file or directory yields no documents, and a
    file truncated in the middle of an id raises an error.
    """
    configure_executors(spark)
    id_dtype = np.dtype(dtype)
    block_bytes = ids_per_block * id_dtype.itemsize

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield _find_separators_in_block(
                row["file"], row["block"], ids_per_block, id_dtype, separator_id
            )

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    block_indices = F.sequence(F.lit(0), F.expr(f"(length - 1) DIV {block_bytes}"))
    blocks = files.filter("length > 0").select(
        F.col("path").alias("file"), F.explode(block_indices).alias("block")
    )
    repartitioned = blocks.repartition(
        get_shuffle_partition_count(spark), "file", "block"
    )
    return _build_document_spans(
        materialize(repartitioned.mapInArrow(scan_blocks, BLOCK_SCHEMA))
    )


def _find_separators_in_block(
    uri: str,
    block_index: int,
    ids_per_block: int,
    id_dtype: np.dtype,
    separator_id: int,
) -> pa.RecordBatch:
    """Return the offset after each separator, adding an implicit one for an unterminated file."""
    filesystem, path = locate(uri)
    block_start = block_index * ids_per_block
    with filesystem.open_input_file(path) as file:
        n_ids, trailing_bytes = divmod(file.size(), id_dtype.itemsize)
        if trailing_bytes:
            raise ValueError(f"{uri} ends within an id of type {id_dtype}")
        buffer = file.read_at(
            ids_per_block * id_dtype.itemsize, block_start * id_dtype.itemsize
        )
    ids = np.frombuffer(buffer, id_dtype)
    ends = block_start + 1 + np.flatnonzero(ids == separator_id)
    is_unterminated = bool(block_start + len(ids) == n_ids and ids[-1] != separator_id)
    if is_unterminated:
        ends = np.append(ends, n_ids + 1)
    return pa.record_batch(
        {
            "file": [uri],
            "block": [block_index],
            "ends": pa.array([ends], pa.list_(pa.int64())),
            "n_ends": [len(ends)],
            "last_end": [int(ends.max(initial=0))],
            "open": [is_unterminated],
        }
    )


def _build_document_spans(blocks: DataFrame) -> DataFrame:
    aggregations = {
        "documents_before": (F.sum, "n_ends"),
        "first_start": (F.max, "last_end"),
    }
    with_offsets = blocks.join(
        exclusive_prefix_scan(blocks, ["file"], ["block"], aggregations),
        ["file", "block"],
    )
    spans = F.transform(
        "ends",
        lambda end, index: F.struct(
            (F.col("documents_before") + index).alias("ordinal"),
            F.coalesce(F.get("ends", index - 1), "first_start").alias("start"),
            end.alias("end"),
        ),
    )
    return with_offsets.select("file", "open", "last_end", F.inline(spans)).selectExpr(
        "file",
        "ordinal",
        "start",
        "end - start - 1 AS n_tokens",
        "NOT (open AND end = last_end) AS terminated",
    )
