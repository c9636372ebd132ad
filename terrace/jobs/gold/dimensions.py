"""Dimension tables. Surrogate keys follow business key order, so rebuilds are deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.dates import school_year
from terrace.functions.parsing import matches_fully
from terrace.functions.text import concat_non_blank
from terrace.jobs.inputs import LOAD_ORDER, InputTables
from terrace.jobs.silver.model import HUB_SCHOOL, HUB_STUDENT, with_vault_keys
from terrace.operators import checks
from terrace.operators.latest import get_latest_per_key
from terrace.operators.surrogate import (
    upsert_dimension,
    assign_new_surrogate_keys,
    assign_surrogate_keys,
)
from terrace.sources.lake import Lake, LakeTable, StagedWrite
from terrace.sources.workspace import materialize

STUDENT_ATTRIBUTES = ("first_name", "last_surname", "email")
SCHOOL_ATTRIBUTES = ("school_name", "address", "district_id")


def stage_dimension(
    table: LakeTable, df: DataFrame, key: str, keep_ids: bool = False
) -> StagedWrite:
    """Stage a dimension with surrogate keys in `dim_<key>`, and validate that they are not null.

    `df` must have one row per business key. Surrogate keys are regenerated unless `keep_ids` is
    set, in which case existing members retain theirs.
    """
    id_column = f"dim_{key}"
    existing = table.read_or(None) if keep_ids else None
    staged = table.stage(upsert_dimension(existing, df, [key], id_column))
    return staged.checked([checks.not_null(id_column)])


def dim_student_build(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Denormalize the student hub and the most recently loaded demographics into a dimension.

    Students missing from the feed are kept with `has_demographics` set to false. The star schema's
    `gold/dim_student` excludes those students, so its surrogate keys differ from these.
    """
    inputs = InputTables(spark, data_dir)
    target = with_vault_keys(inputs["target_students"])
    source = with_vault_keys(inputs.keyed("source_students"))
    hub = HUB_STUDENT.new_rows({"target_students": target, "source_students": source})
    demographics = get_latest_per_key(
        source, ["student_id"], LOAD_ORDER, STUDENT_ATTRIBUTES
    )
    students = (
        hub.select("student_id")
        .join(
            demographics.withColumn("has_demographics", F.lit(True)),
            "student_id",
            "left",
        )
        .fillna(False, "has_demographics")
    )
    table = Lake(spark, lake_dir).table("gold/dim_hub_student")
    stage_dimension(table, students, "student_id").publish()
    return table.read()


def dim_school_build(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the school dimension from the school hub alone."""
    hub = HUB_SCHOOL.new_rows(
        {"source_schools": InputTables(spark, data_dir)["source_schools"]}
    )
    table = Lake(spark, lake_dir).table("gold/dim_hub_school")
    stage_dimension(table, hub.select("school_id", "load_date"), "school_id").publish()
    return table.read()


def dim_student_profile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build one reporting row per student with full name, language, enrollment count and status.

    Status is derived from all of a student's enrollments; active takes precedence over graduated.
    """
    inputs = InputTables(spark, data_dir)
    name_columns = ("first_name", "middle_name", "last_surname")
    enrollments = (
        inputs.latest("source_enrollments", "student_key", "enrollment_status")
        .groupBy(F.col("student_key").alias("student_usi"))
        .agg(
            F.count("*").alias("enrollments"),
            F.when(
                F.bool_or(matches_fully("enrollment_status", "(?i) *ACTIVE *")),
                "active",
            )
            .when(
                F.bool_or(matches_fully("enrollment_status", "(?i) *GRADUATED *")),
                "graduated",
            )
            .otherwise("inactive")
            .alias("status"),
        )
    )
    students = inputs.latest("source_students", *name_columns, "language_id")
    profiles = (
        inputs.decode(
            students.join(enrollments, "student_usi", "left"), language="language_id"
        )
        .fillna({"enrollments": 0, "status": "never_enrolled"})
        .select(
            F.col("student_usi").alias("student_id"),
            concat_non_blank(*name_columns).alias("full_name"),
            "language",
            "enrollments",
            "status",
        )
    )
    dimension = assign_surrogate_keys(profiles, ["student_id"], "dim_student_id")
    return Lake(spark, lake_dir).store("gold/dim_student_profile", dimension)


def dim_student_key_extend(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to new students, preserving existing keys so facts stay valid."""
    inputs = InputTables(spark, data_dir)
    table = Lake(spark, lake_dir).table("gold/student_keys")
    target = table.read_or(inputs["target_students"])
    existing = target.selectExpr("student_key", "dim_student_id", "false AS is_new")
    incoming = (
        inputs.keyed("source_students")
        .selectExpr("student_usi AS student_key")
        .distinct()
    )
    new_ids = assign_new_surrogate_keys(
        existing, incoming, ["student_key"], "dim_student_id"
    )
    table.replace(existing.unionByName(new_ids.withColumn("is_new", F.lit(True))))
    return table.read()


def dim_date_build(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a contiguous date dimension over the enrollment date range, with zero-filled counts."""
    daily_counts = materialize(
        InputTables(spark, data_dir)["target_enrollments"]
        .groupBy(F.col("enrollment_date").alias("calendar_date"))
        .agg(F.count("*").alias("enrollments"))
    )
    first_day, num_days = daily_counts.selectExpr(
        "unix_date(min(calendar_date))",
        "datediff(max(calendar_date), min(calendar_date)) + 1",
    ).first()
    date_spine = spark.range(num_days or 0).select(
        F.col("id").alias("dim_date_id"),
        F.date_from_unix_date((F.col("id") + (first_day or 0)).cast("int")).alias(
            "calendar_date"
        ),
    )
    dimension = date_spine.join(daily_counts, "calendar_date", "left").select(
        "dim_date_id",
        "calendar_date",
        school_year("calendar_date").alias("school_year"),
        (F.weekday("calendar_date") + 1).alias("iso_weekday"),
        F.zeroifnull("enrollments").alias("enrollments"),
    )
    return Lake(spark, lake_dir).store("gold/dim_date", dimension)
