"""Text quality classification using compression dictionaries trained on good and bad text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.cluster import configure_executors
from terrace.llm.sampling import sample_by_label
from terrace.llm.words import as_bytes, iter_text_slices
from terrace.sources.workspace import scratch_table

BAD, GOOD = 0, 1
COMPRESSION_LEVEL = 3
# Compress in chunks so that back-references within a long text don't outweigh the dictionaries.
CHUNK_BYTES = 4096
# Fixed overhead per zstd frame: magic number, frame header and block header.
FRAME_OVERHEAD_BYTES = 9
# Calibration features are computed out of fold, with dictionaries trained on the other folds.
NUM_FOLDS = 4
RIDGE_PENALTY = 0.1
NEWTON_STEPS = 30


@dataclass(frozen=True)
class QualityModel:
    """Per-label dictionaries and logistic regression weights for the `_extract_features` columns."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        return _logistic(_extract_features(texts, self.dictionaries) @ self.weights)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 4 << 20,
    dictionary_bytes: int = 256 << 10,
) -> QualityModel:
    """Fit a model on documents whose `doc_id` has a `quality` of 1 (good) or 0 (bad) in `labels`.

    Training uses a hash-based sample: at most `max_rows` ids per label, and about `max_bytes` of
    their distinct texts. Null ids and other labels are ignored, and an id with both labels counts
    for both. With no training examples, every text scores 0.5.
    """
    ids = labels.select("doc_id", "quality").filter("doc_id IS NOT NULL").distinct()
    bad_ids, good_ids = (
        ids.filter(F.col("quality") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
        for label in (BAD, GOOD)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(bad_ids.union(good_ids)), "doc_id"
    )
    with scratch_table(labelled_docs) as materialized_docs:
        sample = sample_by_label(materialized_docs, "quality", max_bytes)
    texts_by_label = [
        [text.encode() for text in sample.get(label, [])] for label in (BAD, GOOD)
    ]

    features, targets = [], []
    for fold in range(NUM_FOLDS):
        train_texts = [
            [text for i, text in enumerate(texts) if i % NUM_FOLDS != fold]
            for texts in texts_by_label
        ]
        dictionaries = [
            _train_dictionary(texts, dictionary_bytes) for texts in train_texts
        ]
        for label, texts in enumerate(texts_by_label):
            features.append(_extract_features(texts[fold::NUM_FOLDS], dictionaries))
            targets += [label] * len(texts[fold::NUM_FOLDS])
    weights = _calibrate(np.concatenate(features), np.array(targets) == GOOD)
    return QualityModel(
        tuple(_train_dictionary(texts, dictionary_bytes) for texts in texts_by_label),
        tuple(weights),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (probability the whole text is good) and `predicted` (1 if score >= `threshold`).

    Only the `text` column is read. A null text is scored as an empty one, which gains nothing from
    the good dictionary.
    """
    scored_docs = docs.withColumn("score", _build_score_column(docs, model))
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def remove_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` predicts to be good, without adding columns."""
    return docs.filter(_build_score_column(docs, model) >= threshold)


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    configure_executors(docs.sparkSession)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            model.scores(as_bytes(texts[row_slice]))
            for row_slice in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(scores))

    return score_texts("text")


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a zstd dictionary, falling back to the raw texts if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, texts, k=1024, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-size:]


def _extract_features(
    texts: Sequence[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return one feature row per text: `bad_ratio - good_ratio`, `good_ratio` and an intercept.

    Each ratio is the compressed size per input byte with that dictionary. The second column lets
    the calibration discount the difference for highly repetitive text.
    """
    compressors = [
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]
    lengths = np.array([max(len(text), 1) for text in texts])
    bad_ratio, good_ratio = (
        np.array([_compressed_size(text, compressor) for text in texts]) / lengths
        for compressor in compressors
    )
    return np.column_stack([bad_ratio - good_ratio, good_ratio, np.ones(len(texts))])


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    chunks = (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    )
    return sum(
        len(compressor.compress(chunk)) - FRAME_OVERHEAD_BYTES for chunk in chunks
    )


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on Platt's smoothed targets to avoid overfitting small samples."""
    if not len(features):
        return np.zeros(features.shape[1])
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    penalty = RIDGE_PENALTY * np.diag(features.var(axis=0) + 1e-6)
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = _logistic(features @ weights)
        gradient = features.T @ (probabilities - targets) + penalty @ weights
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
