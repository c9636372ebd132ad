"""Replay a stored table through a streaming job to backfill or catch up its output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from terrace.operators.ranges import balanced_range_index
from terrace.sources.files import Source
from terrace.sources.filesystem import FreshFolder
from terrace.sources.lake import Lake
from terrace.sources.publishing import STAGING_DIR
from terrace.sources.workspace import materialize

DEFAULT_BATCH_COUNT = 3

StreamJob = Callable[[DataFrame, Lake], DataFrame]


def replay(
    df: DataFrame,
    arrival_order: Sequence[str],
    job: StreamJob,
    lake: Lake,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Write rows not yet in the job's input folder to it in batches of roughly equal size.

    Duplicates are preserved: a row that appears three times in `df` and once in the input folder
    is written twice more. Each row is therefore delivered exactly once, even if the table has
    grown or an earlier replay was interrupted.

    `job(stream, lake)` runs after each batch and stops once it has caught up, so every run after
    the first resumes from its checkpoint. Returns the result of the last run.
    """
    spark = lake.spark
    input_dir = f"inbox/{job.__name__}"
    source = Source(
        lake.path(input_dir), options={"recursiveFileLookup": True}, schema=df.schema
    )
    if not lake.folder.exists(input_dir):
        # A file stream requires its source folder to exist.
        lake.folder.write(f"{input_dir}/_created", b"")
    elif lake.folder.names(input_dir):
        df = materialize(df.exceptAll(source.read(spark)))
    staging_dir = FreshFolder(spark, lake.path(STAGING_DIR))
    try:
        batch_index = balanced_range_index(df, df.count(), batch_count, arrival_order)
        df.withColumn("delivery", batch_index).write.parquet(
            staging_dir.uri, partitionBy="delivery"
        )
        for partition in staging_dir.names() or [None]:
            if partition:
                lake.folder.move(
                    f"{STAGING_DIR}/{staging_dir.name}/{partition}",
                    f"{input_dir}/{staging_dir.name}/{partition}",
                )
            result_df = job(source.read_stream(spark), lake)
    finally:
        staging_dir.discard()
    return result_df
