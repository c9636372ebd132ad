"""Derived vault tables: effectivity satellites, point-in-time tables and same-as links."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.parsing import matches_fully
from terrace.jobs.inputs import CHANGE_ORDER, InputTables
from terrace.jobs.silver.model import with_vault_keys
from terrace.operators.graph import connected_components
from terrace.operators.joins import balanced_join, lookup_join
from terrace.operators.periods import merge_periods
from terrace.operators.scd import get_daily_changes
from terrace.operators.temporal import build_point_in_time_table
from terrace.sources.lake import Lake

SUMMER_BREAK_DAYS = 120

MONTH_ENDS = (
    date(2025, 5, 31),
    date(2025, 6, 30),
    date(2025, 7, 31),
    date(2025, 8, 31),
)

# The student satellites of the point-in-time table, and their attributes.
STUDENT_SATELLITES = {"names": ("first_name", "last_surname"), "contact": ("email",)}


def sat_link_effectivity(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    max_gap_days: int = SUMMER_BREAK_DAYS,
) -> DataFrame:
    """Store each continuous period in which a student attended a school.

    The source has one row per school year. Rows that overlap or are within `max_gap_days` (a summer
    break by default) are merged into one period. Rows that end before they start are dropped.
    """
    keys = ["student_usi", "school_id"]
    associations = (
        InputTables(spark, data_dir)["school_associations"]
        .dropna(subset=[*keys, "entry_date"])
        .filter("exit_date IS NULL OR exit_date >= entry_date")
    )
    periods = merge_periods(associations, keys, "entry_date", "exit_date", max_gap_days)
    satellite = periods.toDF(*keys, "start_date", "end_date", "associations")
    return Lake(spark, lake_dir).store("silver/sat_link_effectivity", satellite)


def student_point_in_time(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    snapshot_dates: Sequence[date] = MONTH_ENDS,
) -> DataFrame:
    """Store a PIT table of the names and contact satellite rows in effect on each snapshot date."""
    attributes = [name for names in STUDENT_SATELLITES.values() for name in names]
    changes = with_vault_keys(
        InputTables(spark, data_dir).keyed("source_students")
    ).select("student_id", "load_date", *CHANGE_ORDER, *attributes)
    satellites = {
        name: get_daily_changes(
            changes, ["student_id"], "load_date", CHANGE_ORDER, tracked_columns
        )
        for name, tracked_columns in STUDENT_SATELLITES.items()
    }
    snapshots = build_point_in_time_table(satellites, ["student_id"], snapshot_dates)
    return Lake(spark, lake_dir).store("silver/pit_student", snapshots)


def student_identity_clusters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store a same-as table that maps each of a person's keys to their smallest key.

    A re-registered person gets a new key but often retains an old public ID for a while.
    Keys are in the same cluster if they are transitively connected by shared public IDs.
    """
    students = InputTables(spark, data_dir).keyed("source_students")
    components = connected_components(
        build_shared_id_links(students), "student_usi", "first_usi"
    )
    sizes = components.groupBy("component").agg((F.count("*") + 1).alias("size"))
    keys = students.select("student_usi").distinct()
    mapping = lookup_join(
        keys, components, {"student_usi": "node"}, {"component": "component"}
    ).select("student_usi", F.coalesce("component", "student_usi").alias("master_usi"))
    same_as = lookup_join(
        mapping, sizes, {"master_usi": "component"}, {"cluster_size": "size"}
    )
    return Lake(spark, lake_dir).store(
        "silver/same_as_student", same_as.fillna(1, "cluster_size")
    )


def get_valid_public_ids(students: DataFrame) -> DataFrame:
    """Return each student's distinct `public_id` values, excluding empty or all-zero placeholders."""
    ids = students.select("student_usi", F.trim("student_unique_id").alias("public_id"))
    return ids.filter(~matches_fully("public_id", "0*")).distinct()


def build_shared_id_links(students: DataFrame) -> DataFrame:
    """Link each student who shares a public ID to `first_usi`, the smallest key with that ID.

    This needs one link per student and ID, whereas linking all pairs would be quadratic.
    """
    ids = get_valid_public_ids(students)
    key_ranges = ids.groupBy("public_id").agg(
        F.min("student_usi").alias("first_usi"), F.max("student_usi").alias("last_usi")
    )
    links = balanced_join(ids, key_ranges.filter("first_usi < last_usi"), "public_id")
    return links.filter("student_usi != first_usi").select("student_usi", "first_usi")
