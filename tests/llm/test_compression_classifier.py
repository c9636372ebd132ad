import zlib

import numpy as np
import pytest

from terrace.llm.compression_classifier import (
    fit_quality_model,
    remove_low_quality,
    score_quality,
)
from terrace.llm.queries import quality_scores
from tests.llm.corpus import (
    documents,
    generate_junk_text,
    edge_case_tables,
    generate_prose,
    read_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import row_multiset, create_df


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def fit_test_model(spark, n_good: int, n_bad: int):
    texts = [generate_prose(n, 150) for n in range(n_good)] + [
        generate_junk_text(n, 80) for n in range(n_bad)
    ]
    examples = [(n, text, int(n < n_good)) for n, text in enumerate(texts)]
    train_df = create_df(spark, "doc_id long, text string, quality int", examples)
    return fit_quality_model(train_df, train_df)


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir):
    labels_by_id = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = quality_scores(spark, sample_dir).filter("held_out").collect()
    labelled = [
        (*prediction, labels_by_id[doc_id])
        for doc_id, _, *prediction in scored
        if doc_id in labels_by_id
    ]
    scores, predicted, labels = np.array(labelled).T
    assert np.mean(predicted == labels) >= 0.95
    assert np.mean((scores - labels) ** 2) <= 0.04


def test_scores_every_row(spark, corpus_dir):
    scored = quality_scores(spark, corpus_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert row_multiset(row[:2] for row in scored) == row_multiset(
        (doc_id, is_held_out(doc_id))
        for (doc_id,) in read_rows(corpus_dir, "documents", "doc_id")
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus, tmp_path):
    tables = edge_case_tables()
    tables["labels"] = [
        (i, 0 if is_held_out(i) else quality, 1) for i, quality, _ in tables["labels"]
    ]
    relabelled_dir = write_corpus(tmp_path, tables)
    assert row_multiset(quality_scores(spark, relabelled_dir)) == row_multiset(
        quality_scores(spark, odd_corpus)
    )


def test_scores_full_text_and_preserves_high_quality_rows(spark):
    good_rows = [
        (1, generate_prose(500, 40)),
        (1, generate_prose(500, 40)),
        (None, generate_prose(501, 50_000)),
    ]
    bad_rows = [
        (2, generate_junk_text(502, 40)),
        (3, f"{generate_prose(503, 1000)} {generate_junk_text(504, 20_000)}"),
    ]
    docs = with_clashing_columns(documents(spark, good_rows + bad_rows))
    filtered_df = remove_low_quality(docs, fit_test_model(spark, 40, 20))
    assert row_multiset(filtered_df) == row_multiset(
        with_clashing_columns(documents(spark, good_rows))
    )


@pytest.mark.parametrize(
    ("n_good", "n_bad", "verdict"), [(0, 0, 1), (9, 0, 1), (0, 9, 0)]
)
def test_missing_training_class_gives_constant_prediction(
    spark, n_good, n_bad, verdict
):
    docs = documents(
        spark,
        [
            (1, generate_prose(9, 50)),
            (2, generate_junk_text(9, 50)),
            (3, None),
            (4, ""),
        ],
    )
    scored_df = score_quality(docs, fit_test_model(spark, n_good, n_bad))
    assert row_multiset(scored_df.select("predicted")) == {(verdict,): 4}
