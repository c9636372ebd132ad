"""Word-level language identification with support for code-switched text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from terrace.llm.cluster import configure_executors
from terrace.llm.columns import with_struct_fields
from terrace.llm.crf import SequenceBatch, Field, Trainer
from terrace.llm.sampling import sample_by_label
from terrace.llm.word_features import (
    extract_features,
    feature_count,
    extract_alphabetic_words,
)
from terrace.llm.words import (
    SLICE_BYTES,
    Words,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_start_mask,
    iter_text_slices,
)

UNDETERMINED = "und"
LEXICON_WORDS = 2000
LEXICON_MIN_COUNT = 3
# Sequences per training batch, words per sequence, and per-word probability of switching source.
CHAINS, CHAIN_WORDS, SWITCH_RATE = 96, 48, 0.04
# With this many languages or more, tasks process smaller text slices.
LANGUAGES_PER_SLICE = 8

SPAN_TYPE = pa.struct(
    {"lang": pa.string(), "first_word": pa.int64(), "n_words": pa.int64()}
)
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(SPAN_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """A CRF language identifier. Uses about 0.5 MB per language, regardless of corpus size."""

    languages: list[str]
    lexicons: list[pa.Array]
    field: Field

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Return one `PREDICTION_TYPE` row per text."""
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), PREDICTION_TYPE)
        words = extract_alphabetic_words(texts)
        features = extract_features(words.vocabulary, self.lexicons)
        marginals, _ = self.field.infer(
            SequenceBatch(features, words.codes, words.counts)
        )
        doc_indices = lengths_to_segment_ids(words.counts)
        expected_counts = np.column_stack(
            [np.bincount(doc_indices, probs, len(texts)) for probs in marginals.T]
        )
        language_names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(
            words.counts > 0, expected_counts.argmax(axis=1), len(self.languages)
        )
        scores = np.minimum(
            expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1.0
        )
        columns = [
            language_names.take(predictions),
            scores,
            _build_language_spans(words, marginals.argmax(axis=1), language_names),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(PREDICTION_TYPE))


def fit_language_model(
    labelled_docs: DataFrame,
    max_bytes: int = 512 << 10,
    batches_per_language: int = 30,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on documents labelled with `lang`, sampling about `max_bytes` per language.

    Labels are document-level, so training splices the documents into synthetic code-switched
    sequences with word-level labels. Rows with a null `lang` or no letters are ignored.
    """
    sample = sample_by_label(labelled_docs, "lang", max_bytes)
    corpus = extract_alphabetic_words(
        pa.array([" ".join(texts) for texts in sample.values()], pa.string())
    )
    nonempty_indices = np.flatnonzero(corpus.counts)
    languages = [str(list(sample)[index]) for index in nonempty_indices]
    corpus = corpus._replace(
        offsets=lengths_to_offsets(corpus.counts[nonempty_indices])
    )
    lexicons = [_build_lexicon(corpus, index) for index in range(len(languages))]
    trainer = Trainer(feature_count(len(languages)), len(languages))
    rng = np.random.default_rng(seed)
    for _ in range(batches_per_language * len(languages)):
        labels, codes = _sample_code_switched_batch(corpus, rng)
        unique_codes, codes = np.unique(codes, return_inverse=True)
        features = extract_features(corpus.vocabulary.take(unique_codes), lexicons)
        trainer.learn(
            SequenceBatch(features, codes, np.full(CHAINS, CHAIN_WORDS)), labels
        )
    return LanguageModel(languages, lexicons, trainer.field)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `spans`, computed from each document's full text only.

    Forward-backward assigns per-language probabilities to each word that contains a letter.
    `lang_pred` is the language with the highest expected fraction of those words, and `score` is
    that fraction. `spans` lists runs of those words with the same most likely language, using
    zero-based offsets.

    A text that is null or has no letters is labelled `und` with score 0, as is every text if the
    model has no languages.
    """
    configure_executors(docs.sparkSession)
    slice_bytes = SLICE_BYTES // (1 + len(model.languages) // LANGUAGES_PER_SLICE)

    @F.arrow_udf(from_arrow_type(PREDICTION_TYPE))
    def predict_languages(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.label(texts[row_slice])
                for row_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return with_struct_fields(docs, predict_languages(F.make_valid_utf8("text")))


def _build_lexicon(corpus: Words, language_index: int) -> pa.Array:
    counts = np.bincount(
        corpus.codes[
            corpus.offsets[language_index] : corpus.offsets[language_index + 1]
        ]
    )
    most_frequent = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return corpus.vocabulary.take(
        most_frequent[counts[most_frequent] >= LEXICON_MIN_COUNT]
    )


def _sample_code_switched_batch(
    corpus: Words, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one batch of labels and codes as runs of consecutive words, each in a random language."""
    n_words = CHAINS * CHAIN_WORDS
    run_lengths = np.diff(
        [0, *np.flatnonzero(rng.random(n_words) < SWITCH_RATE), n_words]
    )
    languages = rng.integers(len(corpus.counts), size=len(run_lengths))
    labels = np.repeat(languages, run_lengths)
    word_offsets = (
        ranges(rng.integers(corpus.counts[languages]), run_lengths)
        % corpus.counts[labels]
    )
    return labels, corpus.codes[corpus.offsets[labels] + word_offsets]


def _build_language_spans(
    words: Words, labels: np.ndarray, language_names: pa.Array
) -> pa.ListArray:
    positions = ranges(0, words.counts)
    span_starts = np.flatnonzero(run_start_mask(labels) | (positions == 0))
    columns = [
        language_names.take(labels[span_starts]),
        positions[span_starts],
        np.diff(span_starts, append=len(labels)),
    ]
    spans = pa.StructArray.from_arrays(columns, fields=list(SPAN_TYPE))
    return pa.ListArray.from_arrays(
        np.searchsorted(span_starts, words.offsets).astype(np.int32), spans
    )
