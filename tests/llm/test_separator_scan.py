from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from terrace.llm.prefix_scan import TILE_POSITIONS, exclusive_prefix_scan
from terrace.llm.separator_scan import count_tokens
from tests.support import row_multiset, create_df

SEPARATOR = 0x0100


def reference_scan(name: str, ids: list[int]) -> list[tuple]:
    docs, start = [], 0
    for position, token in enumerate(ids):
        if token == SEPARATOR:
            docs.append((name, len(docs), start, position - start, True))
            start = position + 1
    return docs + [(name, len(docs), start, len(ids) - start, False)] * (
        start < len(ids)
    )


@pytest.mark.parametrize(("dtype", "block_ids"), [("<u2", 1), ("<u2", 7), (">u4", 64)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, dtype, block_ids
):
    rng = np.random.default_rng(1)
    files = {
        "random.bin": rng.choice([SEPARATOR, 1, 5], 300, p=[0.1, 0.6, 0.3]).tolist(),
        "long one.bin": [SEPARATOR, *[9] * 200, SEPARATOR],
        "only-separators.bin": [SEPARATOR] * 14,
        # A misaligned read (odd byte offset) would decode these IDs as separators.
        "no-separator.bin": [1] * 21,
        "empty.bin": [],
    }
    for name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    (tmp_path / "notes.txt").write_text("not tokens")
    counts_df = count_tokens(spark, str(tmp_path), SEPARATOR, dtype, block_ids)
    assert row_multiset(
        counts_df.withColumn("file", F.substring_index("file", "/", -1))
    ) == row_multiset(
        [row for name, ids in files.items() for row in reference_scan(name, ids)]
    )


def test_count_tokens_returns_no_rows_for_empty_directory(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).isEmpty()


def test_count_tokens_raises_on_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PythonException, match="ends within an id"):
        count_tokens(spark, str(tmp_path), SEPARATOR)


def test_prefix_scan_accumulates_across_tiles(spark):
    positions = range(0, 4 * TILE_POSITIONS, 1000)
    values = [(7 * n) % 11 for n in range(17)]
    df = create_df(spark, "part int, value long", list(zip(positions, values)))
    aggregations = {"total": (F.sum, "value"), "peak": (F.max, "value")}
    assert row_multiset(
        exclusive_prefix_scan(df, [], ["part"], aggregations)
    ) == row_multiset(
        zip(
            positions, accumulate(values, initial=0), accumulate(values, max, initial=0)
        )
    )
