"""Status, duration and error reports for runs and steps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from terrace.functions.compare import null_as_false
from terrace.functions.dates import week_start
from terrace.functions.parsing import finite
from terrace.functions.text import message_signature
from terrace.jobs.inputs import InputTables
from terrace.operators.profiling import lower_median
from terrace.operators.sequences import with_bounded_window_columns
from terrace.plans.runlog import (
    PIPELINE_END,
    PIPELINE_START,
    RUN_KEY,
    STEP_END,
    STEP_FAIL,
    STEP_KEY,
    STEP_START,
    is_event,
)
from terrace.sources.lake import Lake


def run_step_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a JSON summary per run and step: status, attempts, duration, row count and error.

    A step with an end event is a 'success' regardless of earlier failures. A step that restarted
    after its last failure but has not ended is 'unfinished'.
    """
    last_failure = _max_for_event(STEP_FAIL, F.struct("logged_at", "error_message"))
    is_restarted = null_as_false(
        _last_event_time(STEP_START) > last_failure["logged_at"]
    )
    status = (
        F.when(F.bool_or(is_event(STEP_END)), "success")
        .when(last_failure.isNotNull() & ~is_restarted, "failed")
        .otherwise("unfinished")
    )
    summary = (
        InputTables(spark, data_dir)["run_log"]
        .filter(F.isnotnull("step_name") & is_event(STEP_START, STEP_END, STEP_FAIL))
        .distinct()
        .groupBy(*STEP_KEY)
        .agg(
            status.alias("status"),
            F.count_if(is_event(STEP_START)).alias("attempts"),
            F.count_if(is_event(STEP_FAIL)).alias("failures"),
            _max_for_event(STEP_END, finite("duration_sec")).alias("duration_sec"),
            _max_for_event(STEP_END, F.col("row_count")).alias("row_count"),
            F.when(status == "failed", last_failure["error_message"]).alias(
                "error_message"
            ),
        )
    )
    return Lake(spark, lake_dir, file_format="json").store("logs/step_summary", summary)


def run_batch_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's effective status. A run can log a normal end despite unfinished steps."""
    events = InputTables(spark, data_dir)["run_log"].dropna(subset=RUN_KEY)
    # Duplicates affect only the launch count, so only pipeline start events are deduplicated.
    start_event = F.when(is_event(PIPELINE_START), F.struct(*events.columns))
    steps = events.groupBy(*STEP_KEY).agg(
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        F.count_distinct(start_event).alias("launches"),
        F.count_if(is_event(STEP_END)).alias("ends"),
        _last_event_time(PIPELINE_START).alias("launched_at"),
        _last_event_time(PIPELINE_END).alias("ended_at"),
    )
    runs = steps.groupBy(*RUN_KEY).agg(
        F.expr("min(first_at) AS first_event_at"),
        F.expr("max(last_at) AS last_event_at"),
        F.expr("sum(launches) AS launches"),
        F.expr("count_if(step_name IS NOT NULL AND ends > 0) AS steps_done"),
        F.expr("count_if(step_name IS NOT NULL AND ends = 0) AS steps_open"),
        F.expr(
            "max(ended_at) IS NULL OR max(launched_at) > max(ended_at) AS interrupted"
        ),
    )
    status = F.when(F.col("interrupted"), "interrupted").when(
        F.col("steps_open") > 0, "failed"
    )
    return runs.withColumn("status", status.otherwise("success")).drop("interrupted")


def run_step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each step's weekly failure rate, mean duration and throughput across all flows."""
    has_duration = is_event(STEP_END) & (finite("duration_sec") > 0)
    has_throughput = has_duration & (F.col("row_count") >= 0)
    total_rows = F.sum(F.when(has_throughput, F.col("row_count").cast("double")))
    return (
        InputTables(spark, data_dir)["run_log"]
        .filter(F.isnotnull("step_name") & is_event(STEP_END, STEP_FAIL))
        .distinct()
        .groupBy("step_name", week_start("logged_at").alias("week_start"))
        .agg(
            F.count_if(is_event(STEP_END)).alias("successes"),
            F.count_if(is_event(STEP_FAIL)).alias("failures"),
            F.avg(is_event(STEP_FAIL).cast("int")).alias("failure_rate"),
            F.avg(F.when(has_duration, F.col("duration_sec"))).alias(
                "mean_duration_sec"
            ),
            (total_rows / F.sum(F.when(has_throughput, F.col("duration_sec")))).alias(
                "rows_per_sec"
            ),
        )
    )


def run_retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each step's recovery rate by failure count, for tuning retry limits.

    Of the `executions` that failed at least `failures` times, `recovered` finished without another
    failure and `abandoned` neither finished nor failed again. The rest failed at least once more.
    """
    executions = (
        InputTables(spark, data_dir)["run_log"]
        .dropna(subset=STEP_KEY)
        .filter(is_event(STEP_END, STEP_FAIL))
        .groupBy(*STEP_KEY)
        .agg(
            F.count_distinct(F.when(is_event(STEP_FAIL), F.col("logged_at"))).alias(
                "failures"
            ),
            F.bool_or(is_event(STEP_END)).alias("finished"),
        )
    )
    # k distinct failure counts require about k * k / 2 events, so window partitions stay small.
    cumulative_window = Window.partitionBy("step_name").orderBy(F.desc("failures"))
    return (
        executions.filter("failures > 0")
        .groupBy("step_name", "failures")
        .agg(
            F.expr("count_if(finished) AS recovered"),
            F.expr("count_if(!finished) AS abandoned"),
        )
        .withColumn(
            "executions", F.sum(F.expr("recovered + abandoned")).over(cumulative_window)
        )
        .withColumn("recovery_rate", F.expr("recovered / executions"))
    )


def run_slow_steps(
    spark: SparkSession,
    data_dir: str,
    lookback: int = 10,
    min_history: int = 5,
    factor: float = 3.0,
) -> DataFrame:
    """Return executions that took over `factor` times the step's trailing median duration."""
    keys = ["pipeline_name", "step_name"]
    order_by = ["logged_at", "duration_sec"]
    executions = (
        InputTables(spark, data_dir)["run_log"]
        .filter(is_event(STEP_END) & (finite("duration_sec") > 0))
        .dropna(subset=keys)
        .select(*keys, *order_by)
    )

    def collect_durations(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent": F.collect_list("duration_sec").over(
                window.rowsBetween(-lookback, -1)
            )
        }

    return (
        with_bounded_window_columns(
            executions, keys, order_by, collect_durations, before=lookback
        )
        .filter(F.size("recent") >= min_history)
        .select(*keys, *order_by, lower_median("recent").alias("baseline_sec"))
        .filter(F.col("duration_sec") > factor * F.col("baseline_sec"))
    )


def run_error_ranking(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """List each step's most frequent errors, grouping messages that differ only in numbers."""
    rank_window = Window.partitionBy("step_name").orderBy(
        F.desc("failures"), "signature"
    )
    return (
        InputTables(spark, data_dir)["run_log"]
        .filter(F.isnotnull("step_name") & is_event(STEP_FAIL))
        .distinct()
        .groupBy("step_name", message_signature("error_message").alias("signature"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("pipeline_name").alias("flows"),
            F.max("logged_at").alias("last_seen"),
        )
        # Spark applies the rank limit in each task before the shuffle, which avoids partition skew.
        .withColumn("error_rank", F.row_number().over(rank_window))
        .filter(F.col("error_rank") <= top_n)
        .select(
            "step_name", "error_rank", "signature", "failures", "flows", "last_seen"
        )
    )


def _max_for_event(event_name: str, value: Column) -> Column:
    return F.max(F.when(is_event(event_name), value))


def _last_event_time(event_name: str) -> Column:
    return _max_for_event(event_name, F.col("logged_at"))
