"""Data Vault hub, link and satellite definitions, and their source column mapping."""

from pyspark.sql import DataFrame

from terrace.operators.vault import Hub, Link, Satellite

HUB_STUDENT = Hub("student_id")
HUB_SCHOOL = Hub("school_id")
LINK_ENROLLMENT = Link({"student": HUB_STUDENT, "school": HUB_SCHOOL})

SAT_STUDENT_DEMOGRAPHICS = Satellite(
    ["student_id"], ["first_name", "last_surname", "birth_date", "email", "language_id"]
)

# The sources use different column names for the same business keys.
_VAULT_KEY_MAPPING = {
    "student_usi": "student_id",
    "student_key": "student_id",
    "school_key": "school_id",
}


def with_vault_keys(df: DataFrame) -> DataFrame:
    """Rename the student and school key columns to their vault names."""
    return df.withColumnsRenamed(_VAULT_KEY_MAPPING)
