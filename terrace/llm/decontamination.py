"""Benchmark decontamination: detect and remove overlapping documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
searches it for every suffix of every benchmark item. The corpus is read once and never shuffled.
Tasks stream the benchmark from shared storage, so it does not need to fit in memory.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from terrace.llm.cluster import locate, configure_executors
from terrace.llm.columns import with_struct_fields
from terrace.llm.suffix_array import NO_WORD, SuffixArray
from terrace.llm.words import (
    SLICE_BYTES,
    WordSplitter,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    iter_text_slices,
)
from terrace.sources.workspace import create_scratch_folder

ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
split_words = WordSplitter(ASCII_NON_ALPHANUMERIC, lower=True)

ITEMS_PER_BATCH = 4096
MATCH_TYPE = pa.struct(
    {
        "item_id": pa.string(),
        "length": pa.int64(),
        "start": pa.int64(),
        "item_start": pa.int64(),
    }
)
OVERLAP_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_hit": pa.int64(), "matches": pa.list_(MATCH_TYPE)}
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the benchmark overlap columns `n_words`, `n_hit`, `matches` and `contaminated`.

    `benchmark` must have `item_id` and `text` columns. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. A match is a run of at least `min_words` words shared
    by a document and an item, or the entire item if it is shorter. `n_hit` counts the document's
    words covered by any match. `matches` holds the longest match per item, the earliest on a tie:
    `item_id` as a string, `length`, and the zero-based word offsets in the document (`start`) and
    the item (`item_start`).

    Null and empty texts match nothing. Items with the same id, including null, are reported as one.
    `shard_bytes` does not affect results; larger shards need more memory and fewer searches. A
    shard never spans Arrow batches, so raise the session's batch size along with it.
    """
    marked_docs = with_struct_fields(
        docs, _build_overlap_column(benchmark, min_words, shard_bytes)
    )
    return marked_docs.withColumn("contaminated", F.col("n_hit") > 0)


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Filter `docs` to the rows with no `mark_contamination` match, without adding columns."""
    return docs.where(
        _build_overlap_column(benchmark, min_words, shard_bytes)["n_hit"] == 0
    )


def get_longest_matches(marked_docs: DataFrame) -> DataFrame:
    """Return `n_documents` and the longest match across all shards for each matched item.

    Ties are broken by the smallest `doc_id`.
    """
    matches = marked_docs.select("doc_id", F.inline("matches"))
    location = F.struct("length", "doc_id", "start", "item_start")
    longest_match = F.min_by(
        location, F.struct(-F.col("length"), F.isnull("doc_id"), location)
    )
    summary = matches.groupBy("item_id").agg(
        F.count("*").alias("n_documents"), longest_match.alias("best")
    )
    return summary.select("item_id", "n_documents", "best.*")


def _build_overlap_column(
    benchmark: DataFrame, min_words: int, shard_bytes: int
) -> Column:
    configure_executors(benchmark.sparkSession)
    folder = create_scratch_folder(benchmark.sparkSession, "benchmark")
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "text AS text"
    ).distinct()
    items.hint("rebalance").write.parquet(folder.uri)
    folder.discard_at_exit()
    item_uris = [f"{folder.qualified_uri()}/{name}" for name in folder.names()]

    @F.arrow_udf(from_arrow_type(OVERLAP_TYPE))
    def compute_overlap(texts: pa.Array) -> pa.Array:
        results = []
        for row_slice in iter_text_slices(texts, shard_bytes):
            shard = _Shard(texts[row_slice])
            for item_ids, item_texts in _read_benchmark_items(item_uris):
                shard.search(item_ids, item_texts, min_words)
            results.append(shard.overlaps())
        return pa.concat_arrays(results)

    return compute_overlap("text")


def _read_benchmark_items(
    uris: Sequence[str],
) -> Iterator[tuple[list[str | None], pa.Array]]:
    for fs, path in map(locate, uris):
        with pq.ParquetFile(path, filesystem=fs) as file:
            for batch in file.iter_batches(ITEMS_PER_BATCH, use_threads=False):
                for row_slice in iter_text_slices(batch["text"]):
                    yield batch["item_id"][row_slice].to_pylist(), batch["text"][
                        row_slice
                    ]


class _Shard:
    """A suffix array index over a shard of documents, with the matches accumulated so far."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        # End each document with a unique terminator so that matches cannot span documents.
        terminators = len(words.vocabulary) + np.arange(len(texts))
        self._index = SuffixArray(
            np.insert(words.codes, words.offsets[1:], terminators)
        )
        self._vocabulary = words.vocabulary
        self._starts = lengths_to_offsets(words.counts + 1)
        self._match_ends = np.zeros(self._starts[-1], np.int64)
        self._longest: list[dict] = [{} for _ in range(len(texts))]

    def search(
        self, item_ids: list[str | None], texts: pa.Array, min_words: int
    ) -> None:
        item_words = split_words(texts)
        symbols = (
            pc.index_in(item_words.vocabulary, self._vocabulary)
            .fill_null(NO_WORD)
            .to_numpy()
        )
        query = np.insert(symbols[item_words.codes], item_words.offsets[1:], NO_WORD)
        item_starts = lengths_to_offsets(item_words.counts + 1)
        min_lengths = np.clip(item_words.counts, 1, min_words)
        n_suffixes = item_words.counts - min_lengths + 1
        suffixes = ranges(item_starts[:-1], n_suffixes), np.repeat(
            min_lengths, n_suffixes
        )
        for start, length, positions in self._index.maximal_matches(query, *suffixes):
            item_index = np.searchsorted(item_starts, start, "right") - 1
            self._record(
                item_ids[item_index], start - item_starts[item_index], length, positions
            )

    def overlaps(self) -> pa.StructArray:
        is_hit = np.maximum.accumulate(self._match_ends) > np.arange(
            len(self._match_ends)
        )
        matches = [
            [
                (item_id, -match[0], *match[1:])
                for item_id, match in _sort_by_item_id(matches_by_item)
            ]
            for matches_by_item in self._longest
        ]
        n_hit = np.diff(lengths_to_offsets(is_hit)[self._starts])
        columns = [
            np.diff(self._starts) - 1,
            n_hit,
            pa.array(matches, pa.list_(MATCH_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(OVERLAP_TYPE))

    def _record(
        self, item_id: str | None, item_start: int, length: int, positions: np.ndarray
    ) -> None:
        self._match_ends[positions] = np.maximum(
            self._match_ends[positions], positions + length
        )
        doc_indices = np.searchsorted(self._starts, positions, "right") - 1
        is_first = run_start_mask(doc_indices)
        for doc_index, position in zip(doc_indices[is_first], positions[is_first]):
            match = (-length, position - self._starts[doc_index], item_start)
            matches_by_item = self._longest[doc_index]
            matches_by_item[item_id] = min(match, matches_by_item.get(item_id, match))


def _sort_by_item_id(matches_by_item: dict) -> list[tuple]:
    return sorted(
        matches_by_item.items(), key=lambda entry: (entry[0] is None, entry[0])
    )
