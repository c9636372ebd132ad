"""Detect duplicate students with probabilistic record linkage.

The model follows Fellegi and Sunter, "A Theory for Record Linkage" (1969), with Winkler's term
frequency adjustment. Students who share a public id serve as labeled matches. They provide the
prior odds of a match and the rate at which true matches agree on each combination of fields
(m-probability). The rate for non-matches (u-probability) is estimated from term frequencies.

Students are blocked by match key instead of being compared pairwise. A placeholder shared by half
the table is just a high-frequency term, too weak as evidence to produce a match. For fuzzy match
keys, the match weight is penalized by the Levenshtein distance.
"""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.compare import all_of
from terrace.jobs.inputs import CHANGE_ORDER, InputTables
from terrace.jobs.learned.blocking import (
    FIELDS,
    MATCH_KEYS,
    MAX_EDITS,
    NEAR,
    comparable,
    memberships,
    spellings,
    terms_of,
)
from terrace.jobs.silver.derived import build_shared_id_links
from terrace.operators.joins import balanced_join, lookup_join
from terrace.operators.latest import get_latest_per_key
from terrace.session import run_concurrently
from terrace.sources.workspace import materialize, materialize_with_count

# Maximum plausible number of keys per person. Larger groups are assumed to share a default value.
PLAUSIBLE_KEYS = 50

_PAIR_KEY = ["student_usi", "matched_usi"]


def learned_student_matching(
    spark: SparkSession, data_dir: str, min_probability: float = 0.95
) -> DataFrame:
    """Match duplicate students on names, birth date and email, without comparing ids.

    Each row links a student to `matched_usi`, a lower key that is probably the same person, with
    the `match_probability`, the fields it was `matched_on` and their `edit_distance`. Where
    `linked_by_id` is true, a shared public id confirms the match. Other matches are left for a data
    steward to review and are not merged automatically, since twins can cause false positives.
    """
    return match_students(
        InputTables(spark, data_dir).keyed("source_students"), min_probability
    )


def match_students(students: DataFrame, min_probability: float) -> DataFrame:
    """Match students on the feed's full history, including former names and emails."""
    links = build_shared_id_links(students).toDF(*_PAIR_KEY).distinct()
    changes = comparable(students, "student_usi", *CHANGE_ORDER)
    records, (known_pairs, known_count), student_count = run_concurrently(
        students.sparkSession,
        lambda: materialize(
            get_latest_per_key(changes, ["student_usi", *FIELDS], CHANGE_ORDER)
        ),
        lambda: materialize_with_count(links),
        students.select("student_usi").distinct().count,
    )
    prior_odds = (known_count + 1) / max(student_count * (student_count - 1) / 2, 1)
    agreement_counts = _count_key_agreements(known_pairs, records)
    key_log_odds = [
        log(prior_odds * (count + 1) / (known_count + 2)) for count in agreement_counts
    ]

    members = materialize(memberships(records, "student_usi"))
    groups = _score_candidate_groups(members, records, student_count, key_log_odds)
    # An edit can occur at any position, so each one multiplies the u-probability by the length.
    log_odds = F.expr("log_odds - edit_distance * ln(length(spelling))")
    best_match = F.max(F.struct("match_probability", "matched_on", "edit_distance"))
    return (
        balanced_join(members, groups, "terms")
        .filter("student_usi != matched_usi")
        .withColumn(
            "edit_distance", F.levenshtein("spelling", "matched_spelling", MAX_EDITS)
        )
        .withColumn("match_probability", 1 / (1 + F.exp(-log_odds)))
        .filter(F.col("match_probability") >= min_probability)
        .groupBy(*_PAIR_KEY)
        .agg(best_match.alias("best"))
        .join(known_pairs.withColumn("linked", F.lit(True)), _PAIR_KEY, "left")
        .select(*_PAIR_KEY, "best.*", F.isnotnull("linked").alias("linked_by_id"))
    )


def _count_key_agreements(pairs: DataFrame, records: DataFrame) -> list[int]:
    """For each match key, count the pairs whose latest records agree on it."""
    latest = get_latest_per_key(records, ["student_usi"], CHANGE_ORDER, FIELDS)
    record_structs = latest.select("student_usi", F.struct(*FIELDS).alias("record"))
    for key, side in zip(_PAIR_KEY, "ab"):
        pairs = lookup_join(
            pairs, record_structs, {key: "student_usi"}, {side: "record"}
        )
    return list(
        pairs.agg(
            *(F.count_if(all_of(map(_field_matches, key))) for key in MATCH_KEYS)
        ).first()
    )


def _field_matches(field: str) -> Column:
    a, b = (F.col(f"{side}.{field.removeprefix(NEAR)}") for side in "ab")
    return (
        F.arrays_overlap(spellings(a), spellings(b))
        if field.startswith(NEAR)
        else a == b
    )


def _count_students_per_term(records: DataFrame) -> DataFrame:
    """Count distinct students per `term`, using partial aggregation before the shuffle."""

    def collect_terms(field: str) -> Column:
        values = F.collect_set(field.removeprefix(NEAR))
        return F.flatten(F.transform(values, lambda value: terms_of(field, value)))

    fields = dict.fromkeys(field for key in MATCH_KEYS for field in key)
    student_terms = records.groupBy("student_usi").agg(
        F.concat(*map(collect_terms, fields)).alias("terms")
    )
    exploded = student_terms.select(F.explode(F.array_distinct("terms")).alias("term"))
    return exploded.groupBy("term").agg(F.count("*").alias("holders"))


def _score_candidate_groups(
    members: DataFrame,
    records: DataFrame,
    student_count: int,
    key_log_odds: list[float],
) -> DataFrame:
    """Return the minimum student key and match log-odds for each group of two or more students."""
    groups = (
        members.groupBy("match_key", "terms")
        .agg(
            F.min("student_usi").alias("matched_usi"),
            F.min_by("spelling", "student_usi").alias("matched_spelling"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )
    # Sum in key field order, or floating-point rounding would make ties depend on join row order.
    log_freq = F.log((F.col("holders") - 1) / student_count)
    positions = range(max(map(len, MATCH_KEYS)))
    independent_log_u = sum(
        F.sum(F.when(F.col("place") == i, log_freq).otherwise(0.0)) for i in positions
    )
    # Values that co-occur far more often than by chance, such as a default name and birth date,
    # violate independence. The group's fraction of all pairs is then a floor on the u-probability.
    size = F.col("size")
    joint_log_u = F.when(size > PLAUSIBLE_KEYS, 2 * F.log((size - 1) / student_count))
    log_odds = F.get(F.lit(key_log_odds), "match_key") - F.greatest(
        independent_log_u, joint_log_u
    )
    key_names = F.lit(["+".join(key) for key in MATCH_KEYS])
    group_terms = groups.select("*", F.posexplode("terms").alias("place", "term"))
    return (
        balanced_join(group_terms, _count_students_per_term(records), "term")
        .groupBy("match_key", "terms", "matched_usi", "matched_spelling", "size")
        .agg(log_odds.alias("log_odds"))
        .withColumn("matched_on", F.get(key_names, "match_key"))
        .drop("match_key", "size")
    )
