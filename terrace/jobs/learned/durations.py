"""Predict step durations from past executions.

The model is: seconds = (step startup + step seconds per row * rows) * pipeline factor. It is fitted
to medians, so the slow outliers that it is meant to detect do not bias the fit.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.dates import to_calendar_date
from terrace.functions.parsing import finite
from terrace.jobs.inputs import InputTables
from terrace.operators.joins import balanced_join
from terrace.plans.runlog import STEP_END, STEP_KEY, is_event
from terrace.sources.workspace import materialize

# Training durations are clipped to these bounds so that weights and products cannot overflow.
MIN_DURATION_SEC = 1e-6
MAX_DURATION_SEC = 1e12

# With this many executions, a pipeline's factor is shrunk halfway towards 1 on a log scale.
PIPELINE_FACTOR_SHRINKAGE = 5


def learned_step_duration(
    spark: SparkSession, data_dir: str, learn_until: date = date(2025, 8, 1)
) -> DataFrame:
    """Predict each recent execution's duration from its step, pipeline and row count.

    Accounting for row count keeps large batches from looking like outliers. The model is trained
    only on executions before `learn_until`. Unseen steps fall back to a global model of all steps.
    """
    executions = (
        InputTables(spark, data_dir)["run_log"]
        .filter(is_event(STEP_END) & (finite("duration_sec") > 0))
        .filter("step_name IS NOT NULL AND row_count >= 0")
        .distinct()
    )
    is_training = to_calendar_date("logged_at") < learn_until
    seconds = F.least(
        F.greatest("duration_sec", F.lit(MIN_DURATION_SEC)), F.lit(MAX_DURATION_SEC)
    )
    training = materialize(
        executions.filter(is_training).select(
            "pipeline_name", "step_name", "row_count", seconds.alias("seconds")
        )
    )
    step_models = materialize(_fit_linear_models(training))
    pipeline_factors = _fit_pipeline_factors(
        _with_baseline_duration(training, step_models)
    )
    recent = _with_baseline_duration(executions.filter(~is_training), step_models)
    return balanced_join(recent, pipeline_factors, "pipeline_name", "left").selectExpr(
        *STEP_KEY,
        "logged_at",
        "row_count",
        "duration_sec",
        "usual_sec * coalesce(pace, 1) AS expected_sec",
    )


def _fit_linear_models(training: DataFrame) -> DataFrame:
    """Fit a linear model (`line`) per step, plus a global model with a null step name.

    Executions are binned by row count, and the fit minimizes the relative error at the bin medians.
    """
    row_count_bin = F.floor(F.log1p("row_count") * 2).alias("bin")
    bins = (
        training.select("*", row_count_bin)
        .groupingSets([["step_name", "bin"], ["bin"]], "step_name", "bin")
        .agg(
            _approx_median("row_count").cast("double").alias("x"),
            _approx_median("seconds").alias("y"),
            (F.count("*") / _approx_median("seconds") ** 2).alias("weight"),
        )
    )
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    weighted_means = bins.groupBy("step_name").agg(
        F.expr("min(y) / 2 AS least_sec"),
        *(
            F.expr(f"sum(weight * {term}) / sum(weight) AS {name}")
            for name, term in terms.items()
        ),
    )
    slope = "IF(xx - x * x > 1e-9 * xx, greatest((xy - x * y) / (xx - x * x), 0), 0)"
    return weighted_means.withColumn("sec_per_row", F.expr(slope)).selectExpr(
        "step_name",
        "struct(y - sec_per_row * x AS startup_sec, sec_per_row, least_sec) AS line",
    )


def _with_baseline_duration(executions: DataFrame, step_models: DataFrame) -> DataFrame:
    global_model = step_models.filter("step_name IS NULL").select("line").scalar()
    baseline_sql = (
        "greatest(line.startup_sec + line.sec_per_row * row_count, line.least_sec)"
    )
    return (
        balanced_join(executions, step_models, "step_name", "left")
        .withColumn("line", F.coalesce("line", global_model))
        .withColumn("usual_sec", F.expr(baseline_sql))
    )


def _fit_pipeline_factors(training: DataFrame) -> DataFrame:
    weight = F.count("*") / (F.count("*") + PIPELINE_FACTOR_SHRINKAGE)
    median_ratio = _approx_median(F.expr("seconds / usual_sec"))
    return training.groupBy("pipeline_name").agg((median_ratio**weight).alias("pace"))


def _approx_median(column: Column | str) -> Column:
    """Approximate the median in bounded memory. An exact median would buffer the whole group."""
    return F.percentile_approx(column, 0.5, 1000)
