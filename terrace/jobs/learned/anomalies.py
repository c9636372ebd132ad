"""Anomaly detection for each feed's nightly loads."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.parsing import matches_fully
from terrace.jobs.inputs import FEED_KEYS, LOAD_ORDER, InputTables
from terrace.operators.profiling import lower_median, count_nightly_rows

ENROLLMENT_STATUSES = (
    "REGISTERED",
    "ACTIVE",
    "ON_LEAVE",
    "TRANSFERRED",
    "WITHDRAWN",
    "GRADUATED",
)

# A metric's trend is a centered rolling median with this many nights on either side.
TREND_NIGHTS = 7
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
MAD_TO_SIGMA = 1.4826


def learned_batch_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Flag each feed's nightly loads with an anomalous row count, null rate or status distribution.

    Each metric's trend, weekly seasonality and dispersion are estimated from medians, which are
    robust to bad loads. A load's `anomaly_score` is its largest absolute z-score across metrics,
    and `metric`, `observed` and `expected` describe the metric with that score.
    """
    inputs = InputTables(spark, data_dir)
    feeds = {name: inputs[name] for name in FEED_KEYS}
    # After the log and arcsine transforms, sampling variance depends only on the row count.
    row_counts = count_nightly_rows(feeds).selectExpr(
        "*",
        "'row_count' AS metric",
        "double(row_count) AS observed",
        "log1p(row_count) AS scaled",
    )
    ratios = (
        _compute_nightly_ratios(name, feed).withColumn(
            "scaled", F.expr("2 * asin(sqrt(observed))")
        )
        for name, feed in feeds.items()
    )
    worst_metric = F.max(F.struct("anomaly_score", "metric", "observed", "expected"))
    return (
        _score_anomalies(reduce(DataFrame.unionByName, ratios, row_counts))
        .groupBy("table_name", "load_date", "row_count")
        .agg(worst_metric.alias("worst"))
        .select("table_name", "load_date", "row_count", "worst.*")
        .withColumn("is_anomaly", F.col("anomaly_score") > threshold)
    )


def _compute_nightly_ratios(table_name: str, feed: DataFrame) -> DataFrame:
    indicators: dict[str, Column] = {
        f"null_share({name})": F.isnull(name)
        for name in feed.drop(*LOAD_ORDER, "batch_id").columns
    }
    if "enrollment_status" in feed.columns:
        for status in ENROLLMENT_STATUSES:
            indicators[f"status_share({status})"] = matches_fully(
                "enrollment_status", f"(?i) *{status} *"
            )
    ratios = F.array(
        *(F.avg(indicator.cast("int")) for indicator in indicators.values())
    )
    ratios_by_metric = F.map_from_arrays(F.lit(list(indicators)), ratios)
    return (
        feed.groupBy(F.lit(table_name).alias("table_name"), "load_date")
        .agg(F.count("*").alias("row_count"), ratios_by_metric.alias("shares"))
        .selectExpr("* EXCEPT (shares)", "explode(shares) AS (metric, observed)")
        .dropna()
    )


def _score_anomalies(metrics: DataFrame) -> DataFrame:
    """Add expected values and robust z-scores. Windows stay small, at one row per night."""
    series_window = Window.partitionBy("table_name", "metric")
    trend_window = series_window.orderBy("load_date").rowsBetween(
        -TREND_NIGHTS, TREND_NIGHTS
    )
    weekday_window = Window.partitionBy("table_name", "metric", F.weekday("load_date"))
    is_row_count = F.col("metric") == "row_count"
    abs_residual = F.abs(F.col("scaled") - F.col("normal"))
    robust_stddev = MAD_TO_SIGMA * F.median(abs_residual).over(series_window)
    sample_size = F.when(is_row_count, F.col("expected")).otherwise(F.col("row_count"))
    standard_error = 1 / F.sqrt(F.greatest(sample_size, F.lit(1)))
    expected = F.when(is_row_count, F.expm1("normal")).otherwise(
        F.sin(F.col("normal") / 2) ** 2
    )
    return (
        metrics.withColumn("nearby", F.collect_list("scaled").over(trend_window))
        .withColumn("trend", lower_median("nearby"))
        .withColumn("rhythm", F.median(F.expr("scaled - trend")).over(weekday_window))
        .withColumn("normal", F.expr("greatest(trend + rhythm, 0)"))
        .withColumn("expected", expected)
        .withColumn(
            "anomaly_score", abs_residual / F.greatest(robust_stddev, standard_error)
        )
    )
