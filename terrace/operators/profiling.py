"""Data profiling and quality checks: column stats, rules, duplicates, orphans and load volumes."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.compare import SCALAR_OPERATORS
from terrace.functions.text import is_blank

RULE_KINDS = ("row_count", "null_count", "distinct_count", "duplicate_keys")

_METRIC_KEY = ["table_name", "column_name", "rule_kind"]
_WHOLE_TABLE = "*"


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (`copies`) of each `value` per `column_name` in one scan and shuffle."""
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    unpivoted_df = string_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("copies")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null, blank and distinct counts, maximum length and mode for each column."""
    is_not_null = F.isnotnull("value")
    sort_key = F.struct((-F.col("copies")).alias("negated_copies"), "value")
    grouped_counts = _pad_column_counts(value_counts(df, columns), columns).groupBy(
        "column_name"
    )
    return grouped_counts.agg(
        F.sum(F.when(is_not_null, 0).otherwise(F.col("copies"))).alias("null_rows"),
        F.sum(F.when(is_blank("value"), F.col("copies")).otherwise(0)).alias(
            "blank_rows"
        ),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(is_not_null, sort_key))["value"].alias("top_value"),
        F.coalesce(F.max(F.when(is_not_null, F.col("copies"))), F.lit(0)).alias(
            "top_rows"
        ),
    )


def evaluate_rules(rules_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `observed` value and `status` (passed, failed or invalid) for each `rule_id`.

    A rule has a `table_name`, `column_name`, `rule_kind`, `check_operator` and `expected` value.
    Rule text is only matched against known names, never executed. Each distinct metric is computed
    once and shared across rules, so the number of metrics is bounded by the tables' columns.
    """
    table_wildcard = F.when(F.col("rule_kind") == "row_count", _WHOLE_TABLE)
    rules_df = rules_df.withColumn(
        "column_name", table_wildcard.otherwise(F.col("column_name"))
    )
    is_known_column = F.lit(False)
    for name, df in tables.items():
        in_table = (F.col("rule_kind") == "row_count") | F.col("column_name").isin(
            df.columns
        )
        is_known_column |= (F.col("table_name") == name) & in_table
    metric_keys = (
        rules_df.filter(is_known_column & F.col("rule_kind").isin(*RULE_KINDS))
        .select(*_METRIC_KEY)
        .distinct()
        .collect()
    )
    metric_dfs = []
    for name, df in tables.items():
        specs = [
            (column, kind)
            for table_name, column, kind in metric_keys
            if table_name == name
        ]
        metric_dfs.append(
            _compute_table_metrics(df, specs).withColumn("table_name", F.lit(name))
        )
    metrics_df = reduce(DataFrame.unionByName, metric_dfs)
    check_result = F.coalesce(
        *(
            F.when(
                F.col("check_operator") == symbol,
                compare(F.col("metric"), F.col("expected")),
            )
            for symbol, compare in SCALAR_OPERATORS.items()
        )
    )
    return (
        rules_df.join(F.broadcast(metrics_df), _METRIC_KEY, "left")
        .withColumn("verdict", check_result)
        .selectExpr(
            "rule_id",
            "IF(verdict IS NULL, NULL, metric) AS observed",
            "CASE WHEN verdict THEN 'passed' WHEN NOT verdict THEN 'failed' ELSE 'invalid' END"
            " AS status",
        )
    )


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], row_id: str, attributes: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with their `row_count`, `first_<row_id>` and number of `variants`.

    A variant is a distinct combination of `attributes`: one means exact duplicates, more mean
    conflicting records. Comparisons are null-safe.
    """
    first_id_col = f"first_{row_id}"
    variants_df = df.groupBy(*keys, *attributes).agg(
        F.count("*").alias("copies"), F.min(row_id).alias(first_id_col)
    )
    return (
        variants_df.groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.min(first_id_col).alias(first_id_col),
            F.count("*").alias("variants"),
        )
        .filter("row_count > 1")
    )


def orphan_keys(
    child_df: DataFrame, child_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key with no parent (`missing_key`) and its `child_rows` count."""
    child_counts_df = (
        child_df.dropna(subset=child_key)
        .groupBy(F.col(child_key).alias("missing_key"))
        .agg(F.count("*").alias("child_rows"))
    )
    parent_keys_df = parent_df.select(F.col(parent_key).alias("missing_key")).distinct()
    return child_counts_df.join(parent_keys_df, "missing_key", "left_anti")


def count_type_violations(
    df: DataFrame, parse_exprs: Mapping[str, Column]
) -> DataFrame:
    """Count non-null values (`checked`) and those that parse to null (`invalid`) per text column."""
    count_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("checked"),
            (F.count(name) - F.count(parse_expr)).alias("invalid"),
        )
        for name, parse_expr in parse_exprs.items()
    ]
    counts_df = df.agg(F.array(*count_structs).alias("columns")).select(
        F.inline("columns")
    )
    return counts_df.withColumn("passed", F.col("invalid") == 0)


def count_nightly_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` per `table_name` and `load_date`, filling date gaps with 0."""
    loads_df = reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias("table_name"), "load_date")
            for name, df in feeds.items()
        ),
    )
    next_load = F.lead("load_date").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    return (
        loads_df.groupBy("table_name", "load_date")
        .count()
        .withColumn("until", F.coalesce(F.date_sub(next_load, 1), "load_date"))
        .withColumn("night", F.explode(F.sequence("load_date", "until")))
        .selectExpr(
            "table_name",
            "night AS load_date",
            "IF(night = load_date, count, 0) AS row_count",
        )
    )


def detect_volume_anomalies(
    counts_df: DataFrame, lookback_days: int = 7, tolerance: int = 2
) -> DataFrame:
    """Compare each count from `count_nightly_rows` with its trailing median (`baseline`).

    A load is flagged 'short' or 'surge' if it deviates by more than a factor of `tolerance`.
    """
    window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-lookback_days, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull() | (baseline == 0), "unknown")
        .when(row_count * tolerance < baseline, "short")
        .when(row_count > baseline * tolerance, "surge")
        .otherwise("ok")
    )
    return (
        counts_df.withColumn("recent", F.collect_list("row_count").over(window))
        .withColumn(
            "baseline",
            F.when(F.size("recent") == lookback_days, lower_median("recent")),
        )
        .select(*counts_df.columns, "baseline", status.alias("status"))
    )


def lower_median(array_col: str) -> Column:
    """Return the lower median of a small array, or null if the array is empty."""
    return F.get(
        F.sort_array(array_col), F.floor((F.size(array_col) - 1) / 2).cast("int")
    )


def _pad_column_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-count null row per column, so that an empty table still produces results."""
    padding_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))),
        F.lit(None).cast("string"),
        F.lit(0).cast("bigint"),
    )
    return counts_df.union(padding_df)


def _compute_table_metrics(
    df: DataFrame, specs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the row count and the given (column, kind) metrics. Only value counts shuffle."""
    agg_exprs = {(_WHOLE_TABLE, "row_count"): F.count("*")}
    for column, kind in specs:
        if kind == "null_count":
            agg_exprs[column, kind] = F.count_if(F.isnull(column))
    metric_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(kind).alias("rule_kind"),
            agg_expr.alias("metric"),
        )
        for (column, kind), agg_expr in agg_exprs.items()
    ]
    metrics_df = df.agg(F.array(*metric_structs).alias("metrics")).select(
        F.inline("metrics")
    )
    value_count_cols = sorted(
        {column for column, kind in specs if (column, kind) not in agg_exprs}
    )
    if not value_count_cols:
        return metrics_df
    value_metrics_df = (
        _pad_column_counts(value_counts(df, value_count_cols), value_count_cols)
        .groupBy("column_name")
        .agg(
            F.expr("count(value) AS distinct_count"),
            F.expr("count_if(value IS NOT NULL AND copies > 1) AS duplicate_keys"),
        )
        .unpivot("column_name", None, "rule_kind", "metric")
    )
    return metrics_df.unionByName(value_metrics_df)
