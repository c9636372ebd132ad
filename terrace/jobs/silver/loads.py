"""Raw vault loads. Every load is insert-only and idempotent.

Jobs with different key acceptance rules write to different tables, so they can share a lake.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.jobs.inputs import CHANGE_ORDER, InputTables
from terrace.jobs.silver.model import (
    HUB_SCHOOL,
    HUB_STUDENT,
    LINK_ENROLLMENT,
    SAT_STUDENT_DEMOGRAPHICS,
    with_vault_keys,
)
from terrace.operators import checks
from terrace.operators.joins import lookup_join
from terrace.operators.vault import Hub, Satellite
from terrace.plans.nightly import iter_pending_runs
from terrace.session import run_concurrently
from terrace.sources.lake import Lake, LakeTable, LoadMarker, StagedWrite
from terrace.sources.workspace import scratch_table


def stage_hub(table: LakeTable, hub: Hub, **sources: DataFrame) -> StagedWrite:
    """Stage new hub keys and check their uniqueness. `sources` is keyed by record source."""
    renamed = {name: with_vault_keys(df) for name, df in sources.items()}
    new_rows = hub.new_rows(renamed, table.read_or(None))
    return table.stage(new_rows, "append").checked([checks.unique(hub.key)])


def stage_satellite(
    table: LakeTable, satellite: Satellite, changes: DataFrame, *loads: LoadMarker
) -> StagedWrite:
    """Stage new satellite rows for the changes that modify its attributes."""
    new_rows = satellite.new_rows(
        with_vault_keys(changes), CHANGE_ORDER, table.read_or(None)
    )
    return table.stage(new_rows, "append", loads)


def stage_enrollment_link(
    lake: Lake, enrollments: DataFrame, students: DataFrame, schools: DataFrame
) -> list[StagedWrite]:
    """Return two staged writes: new pairs whose keys exist in both hubs, and the rest as rejects.

    Rejected pairs are retried on every load and inserted into the link once their hub keys arrive.
    """
    table = lake.table("silver/link_enrollment")
    pairs = LINK_ENROLLMENT.new_combinations(
        with_vault_keys(enrollments), table.read_or(None)
    )
    pairs = lookup_join(
        pairs, students, {"student_id": "student_id"}, {"known_student": "student_id"}
    )
    pairs = lookup_join(
        pairs, schools, {"school_id": "school_id"}, {"known_school": "school_id"}
    )
    flags = {name: F.isnotnull(name) for name in ("known_student", "known_school")}
    in_hubs = F.expr("known_student AND known_school")
    with scratch_table(pairs.withColumns(flags)) as flagged:
        return run_concurrently(
            lake.spark,
            lambda: table.stage(
                LINK_ENROLLMENT.with_hash_keys(flagged.filter(in_hubs)), "append"
            ),
            lambda: lake.table("rejects/link_enrollment").stage(
                flagged.filter(~in_hubs)
            ),
        )


def hub_student_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new students into the hub of known students. Existing rows never change."""
    inputs = InputTables(spark, data_dir)
    table = Lake(spark, lake_dir).table("silver/hub_known_student")
    for source in ("target_students", "source_students"):
        stage_hub(table, HUB_STUDENT, **{source: inputs[source]}).publish()
    return table.read()


def hub_school_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the school hub from every feed that references a school, recording the first source.

    This ensures that a school that appears only in enrollments still has a hub row to reference.
    """
    inputs = InputTables(spark, data_dir)
    table = Lake(spark, lake_dir).table("silver/hub_named_school")
    feeds = {name: inputs[name] for name in ("source_schools", "source_enrollments")}
    stage_hub(table, HUB_SCHOOL, **feeds).publish()
    return table.read()


def link_enrollment_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 8, 1),
) -> DataFrame:
    """Load each distinct student-school pair into the link, in runs split at `cutoff`.

    Hub keys are hashes of the business keys, so this load does not depend on the hub loads. Rows
    missing either key are stored as rejects.
    """
    feed = InputTables(spark, data_dir)["source_enrollments"]
    lake = Lake(spark, lake_dir)
    link = lake.table("silver/link_named_enrollment")
    rejects = lake.table("rejects/keyless_links")
    for load, date_filter in iter_pending_runs(feed, link, [cutoff]):
        changes = feed.filter(date_filter)
        rejects.append(
            changes.filter("student_key IS NULL OR school_key IS NULL"), load=load
        )
        new_pairs = LINK_ENROLLMENT.new_rows(
            with_vault_keys(changes), link.read_or(None)
        )
        link.append(new_pairs, load=load)
    return link.read()


def sat_student_demographics_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 8, 1),
) -> DataFrame:
    """Load nightly student demographics changes into the satellite, in runs split at `cutoff`."""
    feed = InputTables(spark, data_dir)["source_students"]
    table = Lake(spark, lake_dir).table("silver/sat_nightly_demographics")
    for load, date_filter in iter_pending_runs(feed, table, [cutoff]):
        stage_satellite(
            table, SAT_STUDENT_DEMOGRAPHICS, feed.filter(date_filter), load
        ).publish()
    return table.read()


def silver_vault_build(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load both hubs, the link and the demographics satellite, and return their keys.

    All four tables are published together after they are staged and validated. Hubs are published
    first, so readers never see a link or satellite row without its hub row.
    """
    inputs = InputTables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    students = inputs["source_students"]
    schools = inputs["source_schools"]
    hub_student, hub_school, satellite = run_concurrently(
        spark,
        lambda: stage_hub(
            lake.table("silver/hub_student"), HUB_STUDENT, source_students=students
        ),
        lambda: stage_hub(
            lake.table("silver/hub_school"), HUB_SCHOOL, source_schools=schools
        ),
        lambda: stage_satellite(
            lake.table("silver/sat_student_demographics"),
            SAT_STUDENT_DEMOGRAPHICS,
            students,
        ),
    )
    hubs = hub_student.read(), hub_school.read()
    link_and_rejects = stage_enrollment_link(lake, inputs["source_enrollments"], *hubs)
    lake.publish(hub_student, hub_school, satellite, *link_and_rejects)
    names = ("hub_student", "hub_school", "link_enrollment", "sat_student_demographics")
    tagged = (
        lake.read(f"silver/{name}").withColumn("vault_table", F.lit(name))
        for name in names
    )
    vault = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    return vault.select("vault_table", "student_id", "school_id", "load_date")
