"""Data quality gates: checks with a pass/fail result."""

from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.compare import any_of
from terrace.jobs.inputs import (
    ENROLLMENT_KEY,
    ENROLLMENT_OWNER,
    FEED_KEYS,
    InputTables,
    starts_after_graduation,
)
from terrace.operators.checks import build_check_report
from terrace.operators.joins import salted_lookup_join
from terrace.operators.profiling import evaluate_rules
from terrace.plans.sql import sql_check
from terrace.session import run_concurrently
from terrace.sources.lake import Lake

VALIDATED_TABLES = (*FEED_KEYS, "target_students")

STUDENT_CHECKS_FILE = Path(__file__).with_name("student_checks.yaml")


def dq_rule_suite(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Evaluate all configured rules, and store each rule's status and the overall result.

    A rule that cannot be evaluated is marked 'invalid' and fails the suite, so a typo in a rule
    is never mistaken for clean data.
    """
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    statuses = evaluate_rules(
        inputs["dq_rules"], {name: inputs[name] for name in VALIDATED_TABLES}
    )
    report = lake.store("quality/rule_report", statuses)
    totals = report.selectExpr(
        "count(*) AS rules",
        "count_if(status = 'failed') AS failed",
        "count_if(status = 'invalid') AS invalid",
    )
    lake.store(
        "quality/rule_verdict",
        totals.withColumn("passed", F.expr("failed + invalid = 0")),
    )
    return report


def dq_sql_checks(
    spark: SparkSession, data_dir: str, checks_file: Path = STUDENT_CHECKS_FILE
) -> DataFrame:
    """Run SQL checks against the stored students and report each count and pass/fail result."""
    check_specs = yaml.safe_load(checks_file.read_text(encoding="utf-8"))
    students = InputTables(spark, data_dir)["target_students"]
    report = build_check_report(
        students, [sql_check("students", **spec) for spec in check_specs]
    )
    return report.select("check_name", F.col("observed").try_cast("bigint"), "passed")


def dq_batch_publish_gate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage the enrollment feed and publish only the batches without null keys or invalid dates.

    A failing batch is quarantined in full, since a partial load is more misleading to consumers
    than a missing one. It does not block other batches.
    """
    lake = Lake(spark, lake_dir)
    staged = lake.store(
        "staging/enrollments", InputTables(spark, data_dir)["source_enrollments"]
    )
    counts = staged.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(any_of(map(F.isnull, ENROLLMENT_KEY + ENROLLMENT_OWNER))).alias(
            "null_keys"
        ),
        F.count_if(starts_after_graduation()).alias("bad_dates"),
    )
    report = lake.store(
        "quality/batch_report",
        counts.withColumn("published", F.expr("null_keys + bad_dates = 0")),
    )
    flagged = salted_lookup_join(
        staged, {"batch_id": report.select("batch_id", "published")}
    )

    def store_batches(name: str, condition: str) -> DataFrame:
        return lake.store(name, flagged.filter(condition).select(*staged.columns))

    published, _ = run_concurrently(
        spark,
        lambda: store_batches("bronze/checked_enrollments", "published"),
        lambda: store_batches("quarantine/enrollments", "NOT published"),
    )
    published_counts = published.groupBy("batch_id").agg(
        F.count("*").alias("published_rows")
    )
    return report.join(published_counts, "batch_id", "left").fillna(0, "published_rows")
