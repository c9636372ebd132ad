import corpus_pipeline
from terrace.sources.workspace import materialize
from tests.llm.corpus import (
    edge_case_tables,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import row_multiset


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    tables = edge_case_tables()
    original = generate_prose(600, 200)
    question = generate_prose(601, 15)
    injected_docs = {
        300: original,
        301: original,
        302: f"{original} and more",
        303: f"{generate_prose(602, 80)} {question} {generate_prose(603, 80)}",
    }
    tables["documents"] += [
        (doc_id, text, "aa", "small", None) for doc_id, text in injected_docs.items()
    ]
    tables["benchmark"].append((50, question))
    data_dir = write_corpus(tmp_path, tables)
    docs = with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.columns == docs.columns
        assert row_multiset(output_df).keys() <= row_multiset(docs).keys()
        ids_by_stage[name], docs = (
            row_multiset(row.doc_id for row in output_df.select("doc_id").collect()),
            output_df,
        )

    clean_ids = set(range(100, 140))
    junk_ids = set(range(200, 215))
    assert ids_by_stage["quality_classifier"].keys() & (
        clean_ids | junk_ids | {*injected_docs}
    ) == clean_ids | {*injected_docs}
    assert ids_by_stage["jaccard_join"].keys() & (
        clean_ids | {*injected_docs}
    ) == clean_ids | {300, 303}
    assert ids_by_stage["decontamination"].keys() & (
        clean_ids | {*injected_docs}
    ) == clean_ids | {300}
    assert ids_by_stage["source_mixing"][300] == 3
    token_index_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
    assert (
        row_multiset(row.doc_id for row in token_index_df.collect())
        == ids_by_stage["source_mixing"]
    )
    assert list((tmp_path / "tokens").glob("*.planes"))


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    token_index_df = corpus_pipeline.run(spark, empty_corpus)
    assert (token_index_df.columns, token_index_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
