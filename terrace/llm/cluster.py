"""Cluster setup for Python tasks: package shipping, Arrow batch size and shared storage access."""

import zipfile
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import terrace
from terrace.llm.words import SLICE_BYTES
from terrace.session import overridden
from terrace.sources.workspace import create_scratch_folder, materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop URI (file, hdfs, s3a, gs, abfs) to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def configure_executors(spark: SparkSession) -> None:
    """Ship the package to the executors and limit Arrow batches to `SLICE_BYTES`.

    The executor and its Python worker hold several off-heap copies of each batch. Spark reads the
    batch size at execution time, so it must stay set for the whole session. A user-configured
    batch size is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in tasks, whether or not the executors have it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    folder = create_scratch_folder(spark, "code")
    fs, path = locate(folder.qualified_uri())
    fs.create_dir(path)
    root = Path(terrace.__file__).parent
    zip_name = f"terrace-{folder.name}.zip"
    with fs.open_output_stream(f"{path}/{zip_name}") as stream:
        with zipfile.ZipFile(stream, "w") as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
    folder.discard_at_exit()
    spark.sparkContext.addPyFile(f"{folder.qualified_uri()}/{zip_name}")
    _contexts_with_package.add(spark.sparkContext)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and immediately delete its shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
