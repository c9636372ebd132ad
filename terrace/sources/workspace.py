"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from terrace.sources.files import Sink
from terrace.sources.filesystem import FreshFolder

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in `spark.checkpoint.dir`.

    A local session without one gets a temporary folder. On a cluster that folder would exist on
    one machine only, so there the missing setting is an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="terrace-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> FreshFolder:
    """Return a uniquely named folder under the shared directory."""
    return FreshFolder(spark, get_shared_dir(spark), f"{prefix}-")


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` to a scratch table and return the table and its row count.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The table is deleted on application exit.
    """
    folder = create_scratch_folder(rows.sparkSession, "scratch")
    try:
        return _write_scratch_table(rows, folder)
    finally:
        folder.discard_at_exit()


def materialize(rows: DataFrame) -> DataFrame:
    """Like `materialize_with_count`, but return only the table."""
    return materialize_with_count(rows)[0]


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on context exit so that streams don't accumulate files."""
    folder = create_scratch_folder(rows.sparkSession, "scratch")
    try:
        yield _write_scratch_table(rows, folder)[0]
    finally:
        folder.discard()


def _write_scratch_table(rows: DataFrame, folder: FreshFolder) -> tuple[DataFrame, int]:
    row_count = Sink(folder.uri, mode="error").write(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri), row_count
