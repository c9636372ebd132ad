"""Word features for language identification: affixes, character n-grams and lexicon matches."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrace.llm.crf import Features
from terrace.llm.words import (
    WordSplitter,
    Words,
    update_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)

HASH_BITS = 17
MAX_AFFIX_LENGTH = 4
MAX_NGRAM_LENGTH = 3
PREFIX, SUFFIX, GRAM = 1, 2, 3


def feature_count(n_lexicons: int) -> int:
    return (1 << HASH_BITS) + n_lexicons


def extract_alphabetic_words(texts: pa.Array) -> Words:
    """Return words containing a letter, lowercased and reduced to letters and combining marks."""
    words = WordSplitter()(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
    words = words.keep(has_letter.to_numpy(zero_copy_only=False))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    )
    encoded = normalized.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.offsets
    )


def extract_features(vocabulary: pa.Array, lexicons: Sequence[pa.Array]) -> Features:
    """Return each word's hashed prefix, suffix and n-gram features, plus one per matching lexicon."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    offsets = lengths_to_offsets(lengths)
    joined = "".join(vocabulary.to_numpy(zero_copy_only=False)) + " " * MAX_AFFIX_LENGTH
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    word_indices, feature_ids = [], []
    ngram_hashes = np.zeros(offsets[-1], np.uint64)
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        ngram_hashes = update_hashes(
            ngram_hashes, code_points[size - 1 :][: len(ngram_hashes)]
        )
        eligible_indices = np.flatnonzero(lengths >= size)
        positions = {
            PREFIX: (eligible_indices, offsets[eligible_indices]),
            SUFFIX: (eligible_indices, offsets[eligible_indices + 1] - size),
        }
        if size <= MAX_NGRAM_LENGTH:
            counts = np.maximum(lengths - size + 1, 0)
            positions[GRAM] = lengths_to_segment_ids(counts), ranges(
                offsets[:-1], counts
            )
        for kind, (indices, starts) in positions.items():
            word_indices.append(indices)
            feature_ids.append(
                (update_hashes(ngram_hashes[starts], kind) >> (64 - HASH_BITS)).astype(
                    np.int32
                )
            )
    for lexicon_index, lexicon in enumerate(lexicons):
        word_indices.append(
            np.flatnonzero(pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False))
        )
        feature_ids.append(
            np.full(len(word_indices[-1]), feature_count(lexicon_index), np.int32)
        )
    return Features(
        np.concatenate(word_indices), np.concatenate(feature_ids), len(vocabulary)
    )
