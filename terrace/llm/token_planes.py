"""Write and read a tokenized corpus stored as compressed bit or byte planes.

A dataset is a folder of files in `plane_format`, and a Parquet `manifest` that lists them in order.
Each task attempt writes to unique file names, and Spark commits the manifest rows of only one
attempt, so orphaned files from a lost executor are never read.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.cluster import locate, configure_executors
from terrace.llm.plane_format import Layout, PlaneReader, PlaneWriter
from terrace.llm.prefix_scan import exclusive_prefix_scan
from terrace.llm.tokenizing import shared_encoder
from terrace.llm.words import lengths_to_offsets, run_start_mask, iter_text_slices
from terrace.session import get_shuffle_partition_count
from terrace.sources.filesystem import Folder

MANIFEST_SCHEMA = "part int, file string, n_ids long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary, file string"
IDS_PER_BATCH = 1 << 21


def write_token_planes(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    plane_bits: int = 8,
    ids_per_block: int = 1 << 17,
    file_ids: int = 1 << 27,
    compression_level: int = 1,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in ascending `doc_id` order.

    Blocks of `ids_per_block` ids are transposed into planes of `plane_bits` (8 or 1), and each
    plane is compressed with zstandard at `compression_level`. Documents never span files, and a
    file is closed once it reaches `file_ids` ids. `path` must not exist yet and must be accessible
    from all executors.

    A null or empty text is stored as just `end_id`. Null document ids sort last. Rows with a
    duplicate `doc_id` are all written, ordered by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    configure_executors(spark)
    uri = folder.qualified_uri()
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bits = max(shared_encoder(definition).greatest_id, end_id).bit_length()
    layout = Layout(-(-id_bits // 8), plane_bits, ids_per_block)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder = shared_encoder(definition)
        filesystem, root = locate(uri)
        filesystem.create_dir(root)
        chunks = (
            (
                batch["doc_id"][row_slice],
                *encoder.encode(batch["text"][row_slice], end_id),
            )
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"ids-{task.partitionId():06d}-{file_index:05d}-{task.taskAttemptId()}.planes"
            with filesystem.open_output_stream(f"{root}/{file_name}") as stream:
                writer = PlaneWriter(stream, layout, compression_level)
                for chunk in chain([first_chunk], chunks):
                    writer.add(*chunk)
                    if writer.n_ids >= file_ids:
                        break
                writer.finish()
            partition_id = pa.array([task.partitionId()], pa.int32())
            yield pa.record_batch(
                {"part": partition_id, "file": [file_name], "n_ids": [writer.n_ids]}
            )

    _sort_by_doc_id(docs).mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{uri}/manifest"
    )


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document with `doc_id`, `start`, `n_tokens`, `ids` and `file`.

    `start` is the document's token offset in the corpus. `ids` holds its token ids, including the
    end id, as little-endian unsigned 32-bit integers. A corrupt file raises an error.
    """
    configure_executors(spark)
    uri = Folder(spark, path).qualified_uri()
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
    file_offsets = exclusive_prefix_scan(
        manifest, [], ["part", "file"], {"start": (F.sum, "n_ids")}
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = locate(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _documents(PlaneReader(file), entry["file"], entry["start"])

    return file_offsets.repartition(get_shuffle_partition_count(spark)).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Sort globally by `doc_id`. The tie-breakers let a skewed id span several partitions."""
    keyed_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.xxhash64("text").alias("digest"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "origin"]
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.select("doc_id", F.make_valid_utf8("text").alias("text"))


def _documents(
    reader: PlaneReader, file_name: str, file_start: int
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(reader.documents["n_ids"])
    batch_bounds = [
        *np.flatnonzero(run_start_mask(offsets[:-1] // IDS_PER_BATCH)),
        len(reader.documents),
    ]
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        documents = reader.documents[start:stop]
        token_offsets = offsets[start : stop + 1]
        ids = reader.read(int(token_offsets[0]), int(token_offsets[-1]))
        byte_offsets = ((token_offsets - token_offsets[0]) * ids.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
                ),
                "start": token_offsets[:-1] + file_start,
                "n_tokens": np.diff(token_offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(documents), buffers),
                "file": pa.repeat(file_name, len(documents)),
            }
        )
