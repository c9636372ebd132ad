import os
import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from terrace.llm.plane_format import Layout, PlaneReader, PlaneWriter
from terrace.llm.queries import stored_token_checksums, resolve_tokenizer_path
from terrace.llm.token_planes import read_token_planes, write_token_planes
from terrace.llm.tokenizing import LETTERS, PUNCTUATION, Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    generate_prose,
    read_rows,
    with_clashing_columns,
)

TRICKY_CHARACTERS = st.sampled_from(" \t\n\x0b\x1c\x85\xa0́'sStΣİé1#<|>")
TRICKY_TEXT = st.text(TRICKY_CHARACTERS | st.characters(codec="utf-8"))


def packed_ids(tokenizer: Tokenizer, text: str | None, end_id: int) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4").tobytes()


def serialize_ids(layout: Layout, ids: np.ndarray) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout, level=1)
    for doc_id, token_ids in enumerate(np.array_split(ids, 3)):
        writer.add(pa.array([doc_id]), token_ids, np.array([len(token_ids)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text()
    encoder = Encoder(tokenizer_json)
    assert encoder.by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(max_examples=150)
@given(
    texts=st.lists(
        TRICKY_TEXT | st.sampled_from(EDGE_CASE_TEXTS), min_size=1, max_size=4
    )
)
def test_encoder_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, lengths = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    expected = [packed_ids(tokenizer, text, 2) for text in texts]
    assert ids.tobytes() == b"".join(expected)
    assert (4 * lengths).tolist() == list(map(len, expected))


def test_words_bypassing_splitter_match_reference_tokenizer(both_encoders):
    encoder, tokenizer = both_encoders
    text = " ".join(
        f"{letter}a{letter}{letter}{punct}!"
        for letter, punct in product(LETTERS, PUNCTUATION)
    )
    assert encoder.encode(pa.array([text]), 2)[0].tobytes() == packed_ids(
        tokenizer, text, 2
    )


def test_words_are_reencoded_after_cache_eviction(both_encoders, monkeypatch):
    monkeypatch.setattr("terrace.llm.tokenizing.CACHE_BYTES", 4000)
    monkeypatch.setattr("terrace.llm.tokenizing.CACHE_CHUNKS", 2)
    encoder, tokenizer = both_encoders
    for text in [generate_prose(seed % 7, 60) for seed in range(30)]:
        assert encoder.encode(pa.array([text]), 2)[0].tobytes() == packed_ids(
            tokenizer, text, 2
        )


@pytest.mark.parametrize("id_bytes", [1, 2, 3, 4])
@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("n_ids", [13 * 7, 100])
def test_range_reads_return_written_ids(id_bytes, plane_bits, n_ids):
    ids = np.random.default_rng(0).integers(256**id_bytes, size=n_ids, dtype=np.uint32)
    reader = PlaneReader(
        pa.BufferReader(serialize_ids(Layout(id_bytes, plane_bits, 13), ids))
    )
    for start, stop in [(0, n_ids), (0, 1), (12, 14), (13, 26), (n_ids - 1, n_ids)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_reader_rejects_truncated_or_corrupt_file():
    serialized = serialize_ids(Layout(2, 8, 64), np.arange(200, dtype=np.uint32))
    with pytest.raises(ValueError):
        PlaneReader(pa.BufferReader(serialized[:-1]))
    corrupted = serialized[:20] + bytes([serialized[20] ^ 1]) + serialized[21:]
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(corrupted)).read(0, 10)


def test_stored_documents_are_sorted_by_id_and_preserve_tokens(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = Counter(
        (doc_id, len(ids := packed_ids(tokenizer, text, 2)) // 4, zlib.crc32(ids))
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    )
    rows = sorted(
        stored_token_checksums(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_bit_planes_round_trip_across_files_and_ignore_failed_task_output(
    spark, tmp_path
):
    rows = [
        *edge_case_rows(),
        *((50 + n, generate_prose(n, 1000) * 600) for n in range(2)),
    ]
    output_dir = tmp_path / "token planes"
    docs_df = with_clashing_columns(documents(spark, rows))
    write_token_planes(
        docs_df,
        str(output_dir),
        resolve_tokenizer_path(),
        70_000,
        plane_bits=1,
        file_ids=100,
    )
    (output_dir / "ids-000000-00000-99999.planes").write_bytes(b"half a file")
    stored_rows = read_token_planes(spark, str(output_dir)).collect()

    encoder = Encoder(Path(resolve_tokenizer_path()).read_text())
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        (doc_id, encoder.encode(pa.array([text], pa.string()), 70_000)[0].tobytes())
        for doc_id, text in rows
    )
    stored_rows.sort(key=lambda row: row.start)
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]
    assert len({row.file for row in stored_rows}) > 1
    with pytest.raises(FileExistsError):
        write_token_planes(docs_df, str(output_dir), resolve_tokenizer_path(), 2)
