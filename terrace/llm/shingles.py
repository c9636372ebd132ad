"""Compute the set of word shingles in a text as sorted 64-bit hashes ("tokens")."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from terrace.llm.words import (
    WordSplitter,
    as_bytes,
    update_hashes,
    run_start_mask,
    iter_text_slices,
)

split_words = WordSplitter(lower=True)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct hashes of each text's `width`-word shingles.

    A text shorter than `width` words has a single shingle, and a text with no words has none.
    """
    for row_slice in iter_text_slices(texts):
        words = split_words(texts[row_slice])
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
        )
        # Zero-pad each text to fill out short ones and keep shingles from crossing text boundaries.
        padded = np.insert(
            word_hashes[words.codes], np.repeat(words.offsets[1:], width), 0
        )
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingles = update_hashes(shingles, padded[offset : offset + len(shingles)])
        starts = words.offsets[:-1] + width * np.arange(len(words.counts))
        for start, n_words in zip(starts.tolist(), words.counts.tolist()):
            n_shingles = max(n_words - width + 1, min(n_words, 1))
            tokens = np.sort(shingles[start : start + n_shingles].view(np.int64))
            yield tokens[run_start_mask(tokens)]


def set_digest(tokens: np.ndarray) -> tuple[int, int]:
    """Return the 128-bit hash of a shingle set as two signed 64-bit integers."""
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(tokens), "<i8").tolist())
