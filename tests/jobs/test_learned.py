"""Evaluate the model-based checks on held-out data."""

from hashlib import sha256
from math import isfinite
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import functions as F

from terrace.jobs.inputs import SCHEMAS, InputTables
from terrace.jobs.learned.anomalies import learned_batch_anomalies
from terrace.jobs.learned.durations import learned_step_duration
from terrace.jobs.learned.faults import learned_faulty_associations
from terrace.jobs.learned.matching import learned_student_matching, match_students
from terrace.jobs.silver.derived import student_identity_clusters
from terrace.session import overridden
from tests.support import row_multiset, duckdb_rows


@pytest.fixture
def altered(spark, sample_dir, tmp_path):
    """Return a factory for sample datasets with one column replaced by a SQL expression."""

    def write_dataset(table: str, column: str, expression: str) -> str:
        df = InputTables(spark, sample_dir)[table].withColumn(
            column, F.expr(expression)
        )
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
        for other in SCHEMAS.keys() - {table}:
            (tmp_path / f"{other}.parquet").symlink_to(f"{sample_dir}/{other}.parquet")
        return str(tmp_path)

    return write_dataset


@pytest.fixture(scope="module")
def fault_scores(spark, sample_dir):
    return dict(learned_faulty_associations(spark, sample_dir).collect())


def test_fault_scores_meet_roc_auc_threshold(sample_dir, fault_scores):
    sql = "SELECT association_id, audit_faulty FROM school_associations WHERE school_year >= 2025"
    labels = dict(duckdb_rows(sample_dir, sql))
    assert fault_scores.keys() == labels.keys()
    negatives, positives = (
        [fault_scores[key] for key in labels if labels[key] == label]
        for label in (0, 1)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert u_statistic / (len(positives) * len(negatives)) >= 0.93


def test_holdout_labels_do_not_leak(spark, altered, fault_scores):
    flipped_label = "IF(school_year >= 2025, 1 - audit_faulty, audit_faulty)"
    data_dir = altered("school_associations", "audit_faulty", flipped_label)
    scores_df = learned_faulty_associations(spark, data_dir)
    assert dict(scores_df.collect()) == pytest.approx(fault_scores, abs=1e-12)


def test_single_class_labels_produce_constant_scores(spark, altered):
    scores_df = learned_faulty_associations(
        spark, altered("school_associations", "audit_faulty", "0")
    )
    assert scores_df.select("fault_score").distinct().count() == 1


def test_durations_are_predicted_without_target_leakage(spark, sample_dir, altered):
    predictions = learned_step_duration(spark, sample_dir).collect()
    assert (
        median(abs(row.expected_sec / row.duration_sec - 1) for row in predictions)
        <= 0.15
    )

    scaled_duration = (
        "IF(logged_at >= TIMESTAMP_NTZ '2025-08-01 00:00:00', 8, 1) * duration_sec"
    )
    new_predictions = learned_step_duration(
        spark, altered("run_log", "duration_sec", scaled_duration)
    ).collect()
    expected = sorted(row.expected_sec for row in predictions)
    assert sorted(row.expected_sec for row in new_predictions) == pytest.approx(
        expected
    )


def test_duration_is_predicted_for_unseen_step_but_null_without_training_data(
    spark, altered
):
    renamed_step = (
        "IF(logged_at >= TIMESTAMP_NTZ '2025-08-01 00:00:00', 'new', step_name)"
    )
    data_dir = altered("run_log", "step_name", renamed_step)
    assert all(
        row.expected_sec > 0 for row in learned_step_duration(spark, data_dir).collect()
    )
    first_date = (
        InputTables(spark, data_dir)["run_log"]
        .selectExpr("date(min(logged_at))")
        .first()[0]
    )
    untrained_df = learned_step_duration(spark, data_dir, learn_until=first_date)
    assert set(row_multiset(untrained_df.select("expected_sec"))) == {(None,)}


def test_anomalous_batches_are_flagged_with_few_false_positives(spark, sample_dir):
    batches = learned_batch_anomalies(spark, sample_dir).collect()
    enrollments = {
        row.load_date: row for row in batches if row.table_name == "source_enrollments"
    }
    high_null_rate_dates = duckdb_rows(
        sample_dir,
        "SELECT load_date FROM source_enrollments GROUP BY 1"
        " HAVING avg((enrollment_status IS NULL)::INT) > 0.15",
    )
    assert high_null_rate_dates
    for (load_date,) in high_null_rate_dates:
        assert enrollments[load_date].is_anomaly
        assert enrollments[load_date].metric == "null_share(enrollment_status)"
    median_count = median(row.row_count for row in enrollments.values())
    assert all(
        row.is_anomaly
        for row in enrollments.values()
        if row.row_count < median_count / 5
    )
    assert sum(row.is_anomaly for row in batches) < len(batches) / 10


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("with_typos", [False, True])
def test_matching_finds_duplicates_with_masked_ids(
    spark, sample_dir, scale, with_typos
):
    data_dir = str(Path(sample_dir).with_name(scale))
    clusters_df = student_identity_clusters(spark, data_dir)
    master_by_key = dict(clusters_df.select("student_usi", "master_usi").collect())
    masked_masters = sorted(
        {master for key, master in master_by_key.items() if key != master}
    )[::2]
    visible_id = F.when(
        ~F.col("master_usi").isin(masked_masters), F.col("student_unique_id")
    )
    students_df = InputTables(spark, data_dir)["source_students"].join(
        clusters_df, "student_usi"
    )
    if with_typos:
        # Synthetic typos: insert a letter into one name for each non-master key with a masked id.
        for parity, column in enumerate(["first_name", "last_surname"]):
            needs_typo = F.expr(
                f"student_usi != master_usi AND pmod(hash(student_usi), 2) = {parity}"
            )
            mistyped = F.when(
                needs_typo & visible_id.isNull(), F.overlay(column, F.lit("m"), 4, 0)
            )
            students_df = students_df.withColumn(column, F.coalesce(mistyped, column))

    matches_df = match_students(
        students_df.withColumn("student_unique_id", visible_id), 0.95
    )
    links = matches_df.filter("NOT linked_by_id").collect()
    true_positives = [
        link
        for link in links
        if master_by_key[link.student_usi] == master_by_key[link.matched_usi]
    ]
    expected_keys = {
        key
        for key, master in master_by_key.items()
        if master in masked_masters and key != master
    }
    precision = len(true_positives) / len(links)
    recall = len(expected_keys & {link.student_usi for link in true_positives}) / len(
        expected_keys
    )
    assert precision >= 0.85 and recall >= 0.85


def test_match_key_tie_breaking_is_independent_of_join_strategy(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    results = []
    for threshold in ("-1", "100m"):
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            results.append(row_multiset(learned_student_matching(spark, data_dir)))
    assert results[0] == results[1]


def test_shared_placeholder_values_produce_no_matches(spark, sample_dir):
    placeholders = {
        "first_name": "Unknown",
        "last_surname": "Pupil",
        "birth_date": "2000-01-01",
    }
    is_placeholder = F.col("student_usi") % 3 == 0
    students_df = InputTables(spark, sample_dir).keyed("source_students")
    for column, value in placeholders.items():
        students_df = students_df.withColumn(
            column, F.when(is_placeholder, value).otherwise(F.col(column))
        )
    matches_df = match_students(
        students_df.withColumn("email", F.lit(None).cast("string")), 0.5
    )
    assert matches_df.filter(is_placeholder).isEmpty()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (learned_faulty_associations, "fault_score", 1),
        (learned_student_matching, "match_probability", 1),
        (learned_step_duration, "expected_sec", float("inf")),
        (learned_batch_anomalies, "anomaly_score", float("inf")),
    ],
)
def test_scores_are_finite_on_any_input(spark, request, tables, job, column, highest):
    rows = job(spark, request.getfixturevalue(tables)).collect()
    assert all(isfinite(row[column]) and 0 <= row[column] <= highest for row in rows)
