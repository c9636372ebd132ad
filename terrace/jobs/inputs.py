"""Warehouse input tables and the conventions shared by all jobs that read them.

The three `source_*` tables are change feeds: each row is a record's full state after a change. Rows
can arrive duplicated (with the same `change_id`), late and out of order. The `target_*` tables
are snapshots of the warehouse from before the feeds began. All timestamps are timezone-naive UTC.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.joins import lookup_join
from terrace.operators.latest import get_latest_per_key
from terrace.plans.runlog import RUN_LOG_SCHEMA

# Event-time order of a record's changes.
CHANGE_ORDER = ("modified_at", "change_id")
# Ingestion order of a record's changes.
LOAD_ORDER = ("load_date", *CHANGE_ORDER)

FEED_KEYS = {
    "source_students": "student_usi",
    "source_schools": "school_id",
    "source_enrollments": "enrollment_key",
}

ENROLLMENT_KEY = ("enrollment_key",)
# The enrollment's student and school. These are insert-only and excluded from change detection.
ENROLLMENT_OWNER = ("student_key", "school_key")
# Tracked columns, whose changes are applied and versioned.
ENROLLMENT_STATE = ("enrollment_status", "enrollment_date")
SCHOOL_STATE = ("school_name", "address")

_CHANGE_COLUMNS = "modified_at timestamp_ntz, load_date date, batch_id string"

SCHEMAS = {
    "source_enrollments": f"""
        change_id bigint, enrollment_key string, student_key bigint, school_key bigint,
        enrollment_status string, enrollment_date date, graduation_date date, remark string,
        {_CHANGE_COLUMNS}""",
    "source_students": f"""
        change_id bigint, student_usi bigint, student_unique_id string, first_name string,
        middle_name string, last_surname string, birth_date string, email string,
        language_id bigint, {_CHANGE_COLUMNS}""",
    "source_schools": f"""
        change_id bigint, school_id bigint, school_name string, address string,
        district_id bigint, category_id bigint, capacity string, {_CHANGE_COLUMNS}""",
    "school_associations": """
        association_id bigint, student_usi bigint, school_id bigint, school_year int,
        entry_date date, exit_date date, grade_level int, entry_type_id bigint,
        exit_type_id bigint, audit_faulty int""",
    "target_students": """
        student_key bigint, first_name string, last_name string, email string,
        last_updated timestamp_ntz, dim_student_id bigint, load_date date""",
    "target_schools": """
        version_id bigint, school_key bigint, school_name string, address string,
        start_date date, end_date date, current_flag int""",
    "target_enrollments": """
        enrollment_key string, student_key bigint, school_key bigint, enrollment_status string,
        enrollment_date date, last_updated timestamp_ntz""",
    "csv_lines": """
        line_id bigint, file_name string, entity string, line_no int, line_text string,
        arrived_at timestamp_ntz""",
    "run_log": RUN_LOG_SCHEMA,
    "flow_steps": """
        step_id bigint, pipeline_name string, step_name string, stage_name string,
        depends_on array<string>, max_retries int""",
    "student_registrations": """
        registration_id bigint, first_name string, middle_name string, last_surname string,
        birth_date string, email string, school_id bigint, audit_round int,
        audit_person_id bigint""",
    "dq_rules": """
        rule_id bigint, table_name string, column_name string, rule_kind string,
        check_operator string, expected bigint""",
    "code_values": "code_id bigint, code_set string, code_value string",
}


class InputTables:
    """Reader for the input tables in a directory, each a file or directory `<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def keyed(self, feed: str) -> DataFrame:
        """Return the feed's changes that have a non-null key."""
        return self[feed].filter(F.isnotnull(FEED_KEYS[feed]))

    def keyless(self, feed: str) -> DataFrame:
        """Return the feed's changes that have a null key, which loads reject."""
        return self[feed].filter(F.isnull(FEED_KEYS[feed]))

    def latest(self, feed: str, *columns: str) -> DataFrame:
        """Return the key and the given columns of each record's latest change."""
        return get_latest_per_key(
            self.keyed(feed), [FEED_KEYS[feed]], CHANGE_ORDER, columns
        )

    def decode(self, df: DataFrame, **code_columns: str) -> DataFrame:
        """Add a label from `code_values` for each code column, e.g. `language="language_id"`."""
        codes = self["code_values"]
        for label_column, code_column in code_columns.items():
            df = lookup_join(
                df, codes, {code_column: "code_id"}, {label_column: "code_value"}
            )
        return df


def starts_after_graduation() -> Column:
    """Return true where the enrollment date is after graduation. Equal or null dates give false."""
    return F.expr("(enrollment_date > graduation_date) IS TRUE")
