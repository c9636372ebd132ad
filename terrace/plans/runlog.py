"""The run log: an append-only Parquet table of pipeline and step events."""

import logging
import threading
import uuid
from datetime import datetime, timedelta
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from terrace.functions.dates import utc_now
from terrace.sources.filesystem import Folder

logger = logging.getLogger(__name__)

PIPELINE_START = "PIPELINE_START"
PIPELINE_END = "PIPELINE_END"
STEP_START = "STEP_START"
STEP_END = "STEP_END"
STEP_FAIL = "STEP_FAIL"

# A restart reuses its batch id, and different pipelines can share the same id.
RUN_KEY = ("pipeline_name", "batch_id")
STEP_KEY = (*RUN_KEY, "step_name")

_EVENT_FIELDS = pa.schema(
    {
        "logged_at": pa.timestamp("us"),
        "batch_id": pa.string(),
        "pipeline_name": pa.string(),
        "step_name": pa.string(),
        "event_name": pa.string(),
        "duration_sec": pa.float64(),
        "error_message": pa.string(),
        "row_count": pa.int64(),
    }
)
RUN_LOG_SCHEMA = from_arrow_schema(_EVENT_FIELDS, prefer_timestamp_ntz=True)


def is_event(*names: str) -> Column:
    return F.col("event_name").isin(*names)


def default_batch_id(timestamp: datetime) -> str:
    """Return a timestamp-based batch id for use when none is provided."""
    return f"auto_{timestamp:%Y%m%d_%H%M%S}"


class RunLog:
    """Run log reader and writer scoped to one batch of one pipeline.

    Each event is written immediately to its own file. This needs no Spark job, so logging never
    waits for the cluster, and a completed step stays recorded even if the run later fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, pipeline_name: str, batch_id: str
    ):
        self.spark = spark
        self.path = path
        self.pipeline_name = pipeline_name
        self.batch_id = batch_id
        self._unwritten: list[dict[str, Any]] = []
        self._last_time = datetime.min
        self._recording = threading.Lock()

    def record(
        self, event_name: str, step_name: str | None = None, **details: Any
    ) -> None:
        """Append an event. Timestamps strictly increase, so `logged_at` gives the event order."""
        logger.info(
            "%s %s %s", event_name, step_name or self.pipeline_name, details or ""
        )
        with self._recording:
            self._last_time = max(
                utc_now(), self._last_time + timedelta(microseconds=1)
            )
            self._unwritten.append(
                {
                    "logged_at": self._last_time,
                    "batch_id": self.batch_id,
                    "pipeline_name": self.pipeline_name,
                    "step_name": step_name,
                    "event_name": event_name,
                    **details,
                }
            )
            self._write_unwritten()

    def events(self) -> DataFrame:
        """Return the stored events for this batch across all of its runs."""
        paths = [self.path] if Folder(self.spark, self.path).exists() else []
        return self.spark.read.load(paths, "parquet", RUN_LOG_SCHEMA).where(
            (F.col("pipeline_name") == self.pipeline_name)
            & (F.col("batch_id") == self.batch_id)
        )

    def finished_steps(self) -> set[str]:
        if not Folder(self.spark, self.path).exists():
            return set()
        finished_df = self.events().where(is_event(STEP_END)).select("step_name")
        return {row.step_name for row in finished_df.distinct().collect()}

    def _write_unwritten(self) -> None:
        """Flush buffered events. If the write fails, warn and keep them for the next flush."""
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist(self._unwritten, _EVENT_FIELDS), buffer)
        try:
            file_name = f"part-{uuid.uuid4()}.snappy.parquet"
            Folder(self.spark, self.path).add(file_name, buffer.getvalue().to_pybytes())
        except Exception:
            logger.warning(
                "could not write to the run log at %s", self.path, exc_info=True
            )
        else:
            self._unwritten.clear()
