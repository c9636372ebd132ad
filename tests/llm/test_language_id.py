import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from terrace.llm.crf import forward_backward
from terrace.llm.language_id import fit_language_model, identify_languages
from terrace.llm.queries import document_languages
from terrace.llm.sampling import sample_by_label
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_tables,
    generate_prose,
    read_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import row_multiset, create_df

LABELLED_SCHEMA = "text string, lang string"


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(n, 200, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    invalid_rows = [
        ("123 !", "digits"),
        (None, "nothing"),
        (generate_prose(1, 9), None),
    ]
    return fit_language_model(create_df(spark, LABELLED_SCHEMA, rows + invalid_rows))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3)) + 0.1
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        weights = potentials[positions, paths].prod(1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, lengths, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    text = f"{generate_prose(70, 12, 'aa')} 1999 -- {generate_prose(71, 5, 'bb').title()}.\n{generate_prose(72, 23, 'cc')}"
    row = identify_languages(
        with_clashing_columns(documents(spark, [(1, text)])), model
    ).first()
    assert row.spans == [("aa", 0, 12), ("bb", 12, 5), ("cc", 17, 23)]
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(23 / 40, abs=0.02))


def test_learned_transitions_label_unknown_word_from_context(model):
    assert model.languages == list(SYLLABLES)
    texts = [
        f"{generate_prose(80, 6, lang)} ω {generate_prose(81, 6, lang)}"
        for lang in SYLLABLES
    ]
    spans = model.label(pa.array(texts)).field("spans").to_pylist()
    assert spans == [
        [{"lang": lang, "first_word": 0, "n_words": 13}] for lang in SYLLABLES
    ]


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert identify_languages(documents(spark, [(1, "words")]), empty_model).first()[
        2:
    ] == ("und", 0, [])


def test_only_texts_without_letters_are_undetermined(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    predictions = document_languages(spark, corpus_dir).collect()
    assert all(0 <= row.score <= 1 for row in predictions)
    assert row_multiset(
        (row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions
    ) == row_multiset(
        (doc_id, is_held_out(doc_id), any(map(str.isalpha, text or "")))
        for doc_id, text in rows
    )


def test_held_out_predictions_are_accurate(spark, sample_dir):
    labels_by_id = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == labels_by_id[row.doc_id] for row in predictions])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus, tmp_path):
    relabelled = [
        (doc_id, text, "zz" if is_held_out(doc_id) else lang, *rest)
        for doc_id, text, lang, *rest in edge_case_tables()["documents"]
    ]
    relabelled_dir = write_corpus(tmp_path, {"documents": relabelled})
    assert row_multiset(document_languages(spark, relabelled_dir)) == row_multiset(
        document_languages(spark, odd_corpus)
    )


def test_sample_is_bounded_and_covers_every_label(spark):
    common_rows = [(generate_prose(n, 20), "common") for n in range(500)]
    rows = [
        *common_rows,
        *[("copied text", "copied")] * 500,
        (generate_prose(1, 5000), "long"),
    ]
    sample = sample_by_label(
        create_df(spark, LABELLED_SCHEMA, rows), "lang", max_bytes=3000
    )
    assert 3000 <= sum(map(len, sample["common"])) < 3200
    assert (sample["copied"], sample["long"]) == (
        ["copied text"],
        [generate_prose(1, 5000)],
    )
