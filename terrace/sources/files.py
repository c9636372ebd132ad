"""File sources and sinks configured by a path, a format and arbitrary options."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.sources.filesystem import Folder

# Without these patterns, Spark truncates timestamps to milliseconds in text formats.
MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Default options for lossless writes. Options set on a sink take precedence.
WRITE_DEFAULTS = {
    "parquet": {"compression": "snappy"},
    "json": MICROSECOND_FORMATS,
    "csv": {
        **MICROSECOND_FORMATS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Additional read options needed to round-trip data written with those defaults.
READ_BACK_DEFAULTS = {"csv": {"multiLine": True}}

# By default, Spark ignores incoming files that are over a week older than the newest file.
STREAM_DEFAULTS = {"maxFileAge": "36500d"}

WRITE_MODES = ("overwrite", "append", "ignore", "error")


@dataclass(frozen=True)
class Source:
    """A file source in any format Spark can read. An explicit schema skips schema inference."""

    path: str
    format: str = "parquet"
    options: Mapping[str, Any] = field(default_factory=dict)
    schema: StructType | str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.format, self.schema, **self.options)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream files as they arrive in the folder. Requires an explicit schema."""
        options = {**STREAM_DEFAULTS, **self.options}
        return spark.readStream.load(self.path, self.format, self.schema, **options)


@dataclass(frozen=True)
class Sink:
    """A file sink that writes to a plain folder using one of `WRITE_MODES`.

    An overwrite is not atomic and cannot read its input from the same folder. Use a `LakeTable`
    if you need either.
    """

    path: str
    format: str = "parquet"
    mode: str = "overwrite"
    options: Mapping[str, Any] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.mode not in WRITE_MODES:
            raise ValueError(
                f"unknown write mode {self.mode!r}; choose from {WRITE_MODES}"
            )

    def write(self, df: DataFrame) -> int:
        """Write the DataFrame and return the row count observed during the write."""
        if self.mode == "ignore" and Folder(df.sparkSession, self.path).exists():
            return 0
        observation = Observation()
        options = {**WRITE_DEFAULTS.get(self.format, {}), **self.options}
        observed_df = df.observe(observation, F.expr("count(1) AS row_count"))
        observed_df.write.save(
            self.path,
            self.format,
            self.mode,
            list(self.partition_by) or None,
            **options,
        )
        return observation.get["row_count"]

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the sink's output with `schema`, optionally limited to the partition `folders`."""
        defaults = (
            by_format.get(self.format, {})
            for by_format in (WRITE_DEFAULTS, READ_BACK_DEFAULTS)
        )
        options = {**ChainMap(self.options, *defaults), "basePath": self.path}
        paths = (
            [self.path]
            if folders is None
            else [f"{self.path}/{name}" for name in folders]
        )
        return spark.read.load(paths, self.format, schema, **options).to(
            schema.toNullable()
        )

    def preview(self, df: DataFrame) -> DataFrame:
        """Return the rows the sink would contain after writing `df`."""
        if (
            self.mode in ("overwrite", "error")
            or not Folder(df.sparkSession, self.path).exists()
        ):
            return df
        existing_df = self.read(df.sparkSession, df.schema)
        return existing_df if self.mode == "ignore" else existing_df.unionByName(df)
