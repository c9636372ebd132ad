"""Fact tables. Dimension lookups resolve business keys without dropping or duplicating rows."""

from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.dates import to_calendar_date
from terrace.functions.text import code_word
from terrace.jobs.gold.dimensions import (
    SCHOOL_ATTRIBUTES,
    STUDENT_ATTRIBUTES,
    stage_dimension,
)
from terrace.jobs.inputs import ENROLLMENT_OWNER, InputTables, starts_after_graduation
from terrace.jobs.silver.model import with_vault_keys
from terrace.operators import checks
from terrace.operators.joins import balanced_join, lookup_join
from terrace.operators.surrogate import assign_new_surrogate_keys
from terrace.operators.temporal import as_of_join
from terrace.plans.nightly import iter_pending_runs
from terrace.session import run_concurrently
from terrace.sources.lake import Lake, LakeTable, StagedWrite
from terrace.sources.workspace import materialize, scratch_table

ENROLLMENT_MEASURES = ("enrollment_status", "enrollment_date", "graduation_date")

# Maps each enrollment milestone column to the statuses that mark it as reached.
MILESTONES = {
    "registered_on": ("REGISTERED",),
    "started_on": ("ACTIVE",),
    "left_on": ("TRANSFERRED", "WITHDRAWN"),
    "graduated_on": ("GRADUATED",),
}

_FACT_KEYS = ("enrollment_key", "dim_student_id", "dim_school_id")

_ARRIVAL_DIMENSION_SCHEMA = """
    student_key bigint, dim_student_id bigint, arrival_date date, first_used_date date,
    is_placeholder boolean
"""


def publish_star_schema(
    lake: Lake,
    students: DataFrame,
    schools: DataFrame,
    enrollments: DataFrame,
    keep_ids: bool,
) -> int:
    """Build and publish both dimensions and the fact table, and return the fact row count.

    Each input must have one row per key. The three tables are published together after all checks
    pass, so the fact table never references dimensions from another run. Enrollments that start
    after their graduation date go to the rejects table. Rows with an unknown student or school are
    kept with a null surrogate key.
    """

    def stage_entity(entity: str, members: DataFrame) -> StagedWrite:
        return stage_dimension(
            lake.table(f"gold/dim_{entity}"), members, f"{entity}_id", keep_ids
        )

    with ExitStack() as stack:
        *dimensions, materialized_enrollments = run_concurrently(
            lake.spark,
            partial(stage_entity, "student", students),
            partial(stage_entity, "school", schools),
            partial(stack.enter_context, scratch_table(enrollments)),
        )
        df = materialized_enrollments.filter(~starts_after_graduation())
        for dimension, key in zip(dimensions, ("student_id", "school_id")):
            df = lookup_join(
                df, dimension.read(), {key: key}, {f"dim_{key}": f"dim_{key}"}
            )
        df = df.select(*_FACT_KEYS, *ENROLLMENT_MEASURES)
        date_order_check = checks.dates_in_order("enrollment_date", "graduation_date")
        invalid_enrollments = materialized_enrollments.filter(starts_after_graduation())
        fact, rejects = run_concurrently(
            lake.spark,
            lambda: lake.table("gold/fact_enrollment")
            .stage(df)
            .checked([date_order_check]),
            lambda: lake.table("rejects/fact_enrollment").stage(invalid_enrollments),
        )
    lake.publish(*dimensions, fact, rejects)
    return fact.row_count


def gold_star_build(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the student and school dimensions and the enrollment fact; return the fact table."""
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    students = with_vault_keys(inputs.latest("source_students", *STUDENT_ATTRIBUTES))
    schools = inputs.latest("source_schools", *SCHOOL_ATTRIBUTES)
    enrollments = inputs.latest(
        "source_enrollments", *ENROLLMENT_OWNER, *ENROLLMENT_MEASURES
    )
    publish_star_schema(
        lake, students, schools, with_vault_keys(enrollments), keep_ids=False
    )
    return lake.read("gold/fact_enrollment")


def fact_school_version_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each enrollment change to the school version valid on its enrollment date.

    The point-in-time join lets historical reports show the name the school had at the time.
    """
    inputs = InputTables(spark, data_dir)
    changes = inputs["source_enrollments"].select(
        "change_id", "school_key", "enrollment_date"
    )
    return as_of_join(
        changes.distinct(),
        inputs["target_schools"],
        keys=["school_key"],
        day="enrollment_date",
        version_id="version_id",
        columns=["school_name"],
    )


def fact_enrollment_lifecycle(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write an accumulating snapshot of the date each enrollment first reached each milestone.

    Metrics such as registration lead time can then be queried without scanning the history.
    `days_to_start` is null unless the enrollment was recorded as registered and then active.
    """
    changes = InputTables(spark, data_dir).keyed("source_enrollments")
    milestone_dates = (
        F.min(
            F.when(F.col("status").isin(*statuses), to_calendar_date("modified_at"))
        ).alias(name)
        for name, statuses in MILESTONES.items()
    )
    days_to_start = F.datediff("started_on", "registered_on")
    lifecycles = (
        changes.withColumn("status", code_word("enrollment_status"))
        .groupBy("enrollment_key")
        .agg(*milestone_dates)
        .withColumn("days_to_start", F.when(days_to_start >= 0, days_to_start))
    )
    return Lake(spark, lake_dir).store("gold/fact_enrollment_lifecycle", lifecycles)


def association_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the keys and codes of each school association with readable names."""
    inputs = InputTables(spark, data_dir)
    schools = inputs.latest("source_schools", "school_name", "category_id")
    enriched = lookup_join(
        inputs["school_associations"],
        inputs["target_students"],
        on={"student_usi": "student_key"},
        columns={"student_name": "last_name"},
    )
    enriched = lookup_join(
        enriched,
        inputs.decode(schools, category="category_id"),
        on={"school_id": "school_id"},
        columns={"school_name": "school_name", "category": "category"},
    )
    return inputs.decode(
        enriched, entry_type="entry_type_id", exit_type="exit_type_id"
    ).select(
        "association_id",
        "student_name",
        "school_name",
        "category",
        "entry_type",
        "exit_type",
    )


def fact_late_dimension_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Load enrollment changes against a late-arriving dimension, and report the late students.

    A student whose record has not arrived gets a placeholder dimension row. Its surrogate key is
    preserved when the record arrives, so existing facts are never rewritten. Pending loads are
    split into runs at `cutoff`.
    """
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    students = inputs.keyed("source_students").selectExpr(
        "student_usi AS student_key", "load_date"
    )
    changes = inputs["source_enrollments"].select(
        "change_id",
        "enrollment_key",
        *ENROLLMENT_OWNER,
        "enrollment_status",
        "load_date",
    )
    dimension = lake.table("gold/dim_student_arrival")
    facts = lake.table("gold/fact_enrollment_change")
    dimension.create(_ARRIVAL_DIMENSION_SCHEMA)
    load_dates = students.select("load_date").union(changes.select("load_date"))
    for load, date_filter in iter_pending_runs(load_dates, facts, [cutoff]):
        _update_student_arrivals(
            dimension, students.filter(date_filter), changes.filter(date_filter)
        )
        resolved = lookup_join(
            changes.filter(date_filter).distinct(),
            dimension.read(),
            on={"student_key": "student_key"},
            columns={"dim_student_id": "dim_student_id"},
        )
        facts.append(resolved, load=load)
    return _summarize_late_arriving_students(facts.read(), dimension.read())


def _update_student_arrivals(
    dimension: LakeTable, students: DataFrame, changes: DataFrame
) -> None:
    """Upsert students from both feeds, keeping each student's earliest load date per feed."""
    key, existing = "student_key", dimension.read()
    min_dates = [
        F.min(name).alias(name) for name in ("arrival_date", "first_used_date")
    ]
    arrivals = students.selectExpr(key, "load_date AS arrival_date")
    references = changes.selectExpr(key, "load_date AS first_used_date").dropna()
    incoming = materialize(
        arrivals.unionByName(references, allowMissingColumns=True)
        .groupBy(key)
        .agg(*min_dates)
    )
    new_ids = assign_new_surrogate_keys(
        existing, incoming.select(key), [key], "dim_student_id"
    )
    dimension.replace(
        existing.unionByName(incoming, allowMissingColumns=True)
        .unionByName(new_ids, allowMissingColumns=True)
        .groupBy(key)
        .agg(F.max("dim_student_id").alias("dim_student_id"), *min_dates)
        .withColumn("is_placeholder", F.isnull("arrival_date"))
    )


def _summarize_late_arriving_students(
    facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    late_students = dimension.filter("is_placeholder OR first_used_date < arrival_date")
    return (
        balanced_join(
            facts.select("dim_student_id", "load_date"), late_students, "dim_student_id"
        )
        .filter("is_placeholder OR load_date < arrival_date")
        .groupBy("student_key", "first_used_date", "arrival_date")
        .count()
        .selectExpr(
            "student_key",
            "first_used_date AS placeholder_date",
            "count AS early_changes",
            "arrival_date AS resolved_date",
            "datediff(arrival_date, first_used_date) AS wait_days",
        )
    )
