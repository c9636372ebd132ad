"""Exercise failure handling in a config-driven flow."""

import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.plans.config import run_flow_file
from terrace.plans.flow import FlowFailed

logger = logging.getLogger(__name__)

FAILURE_DRILL_FILE = Path(__file__).with_name("failure_drill.yaml")


def configured_flow_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    flow_file: Path = FAILURE_DRILL_FILE,
) -> DataFrame:
    """Run a flow from its YAML definition and return its logged events, even if it fails.

    The default flow fails intentionally to exercise failure handling.
    """
    try:
        run = run_flow_file(
            spark, flow_file, lake_dir, variables={"data_dir": data_dir}
        )
    except FlowFailed as error:
        logger.error("%s", error)
        run = error.run
    seq = (
        F.row_number()
        .over(Window.partitionBy("batch_id").orderBy("logged_at"))
        .alias("seq")
    )
    return run.log.events().select(
        seq,
        "batch_id",
        "step_name",
        "event_name",
        "row_count",
        "duration_sec",
        "error_message",
    )
