"""Split Arrow batches of texts into words without creating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 2 << 20
# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_BITS = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words, where text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def keep(self, vocabulary_mask: np.ndarray) -> "Words":
        """Filter the words using a boolean mask over the vocabulary."""
        word_mask = vocabulary_mask[self.codes]
        return Words(
            self.vocabulary,
            self.codes[word_mask],
            lengths_to_offsets(word_mask)[self.offsets],
        )


class WordSplitter:
    """Splits texts on ASCII whitespace and `separators`, optionally lowercasing A to Z first."""

    def __init__(self, separators: bytes = b"", lower: bool = False):
        byte_values = bytes(range(256)).lower() if lower else bytes(range(256))
        self._table = bytes(
            ord(" ") if byte in separators else byte for byte in byte_values
        )

    def __call__(self, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(self._translated(texts))
        encoded = word_lists.values.dictionary_encode()
        words = Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
        return words.keep(pc.binary_length(words.vocabulary).to_numpy() > 0)

    def _translated(self, texts: pa.Array) -> pa.Array:
        translated = [text.translate(self._table) for text in as_bytes(texts)]
        return pa.array(translated, pa.large_binary()).view(pa.large_string())


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each ending once its size reaches `max_bytes`.

    Unused memory is released between slices. Arrow's memory pool would otherwise retain it in a
    worker that outlives the task.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = int(
            np.clip(
                np.searchsorted(offsets, offsets[start] + max_bytes),
                start + 1,
                len(texts),
            )
        )
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def update_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Update each rolling 64-bit hash with one value."""
    mixed = (hashes + values) * GOLDEN_RATIO_BITS
    return mixed ^ (mixed >> 32)
