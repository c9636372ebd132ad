"""Run streaming queries over all currently available data.

Each run stops automatically and the next resumes from the checkpoint, so the same job can run on a
nightly schedule, on file arrival or in a tight loop.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from terrace.session import overridden
from terrace.sources.lake import LakeTable, LoadMarker

CHECKPOINTS_DIR = "_checkpoints"

BatchHandler = Callable[[DataFrame, LoadMarker], object]


def append_to_folder(stream_df: DataFrame, path: str) -> DataFrame:
    """Append a stream to a Parquet folder exactly once and return the folder as a DataFrame."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    _await_termination(_start(writer, f"{path}/_checkpoint"))
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    table: LakeTable,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call `handler(batch_df, load)` for each micro-batch. `settings` apply only to this stream.

    The checkpoint is stored in the lake's `CHECKPOINTS_DIR` under the name of the target `table`.
    After a crash, Spark retries the last micro-batch, which gets the same load marker.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, LoadMarker(f"stream {query_id}", str(batch_id)))

    # A streaming query copies the session configuration when it starts.
    with overridden(stream_df.sparkSession, settings or {}):
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        query = _start(writer, table.lake.path(f"{CHECKPOINTS_DIR}/{table.name}"))
    _await_termination(query)


def for_each_batch_once(
    stream_df: DataFrame, handler: BatchHandler, table: LakeTable
) -> None:
    """Like `for_each_batch`, but skip batches whose load marker `handler` committed to `table`."""

    def process_if_uncommitted(batch_df: DataFrame, load: LoadMarker) -> None:
        if not table.has_load(load):
            handler(batch_df, load)

    for_each_batch(stream_df, process_if_uncommitted, table)


def _start(writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
