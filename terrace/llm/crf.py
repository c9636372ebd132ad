"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from terrace.llm.words import lengths_to_offsets, lengths_to_segment_ids, ranges


class Features(NamedTuple):
    """Sparse features for a vocabulary of `n_words`: word `owners[i]` has feature `ids[i]`."""

    owners: np.ndarray
    ids: np.ndarray
    n_words: int


class SequenceBatch(NamedTuple):
    """Concatenated sequences of the given `lengths`, encoded as vocabulary indices in `codes`."""

    features: Features
    codes: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Field:
    """CRF parameters: emission weights per feature and label, and label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def blank(cls, n_features: int, n_labels: int) -> "Field":
        return cls(
            *(
                np.zeros((n_rows, n_labels), np.float32)
                for n_rows in (n_features, n_labels)
            )
        )

    def infer(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's marginal label probabilities and the expected transition counts."""
        word_ids, feature_ids, n_words = batch.features
        scores = np.column_stack(
            [
                np.bincount(word_ids, weights[feature_ids], n_words)
                for weights in self.weights.T
            ]
        )
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(
            np.float32
        )
        return forward_backward(
            potentials[batch.codes], batch.lengths, np.exp(self.transitions)
        )


class Trainer:
    """Maximizes the conditional likelihood of labelled sequences with mini-batch AdaGrad."""

    def __init__(self, n_features: int, n_labels: int, learning_rate: float = 0.2):
        self.field = Field.blank(n_features, n_labels)
        self._squares = Field.blank(n_features, n_labels)
        self._rate = learning_rate

    def learn(self, batch: SequenceBatch, labels: np.ndarray) -> None:
        """Take one gradient ascent step, where the gradient is observed minus expected counts."""
        marginals, expected_transitions = self.field.infer(batch)
        one_hot = np.eye(marginals.shape[1])[labels]
        transition_starts = ranges(
            lengths_to_offsets(batch.lengths)[:-1], batch.lengths - 1
        )
        transition_grads = (
            one_hot[transition_starts].T @ one_hot[transition_starts + 1]
            - expected_transitions
        )
        word_ids, feature_ids, n_words = batch.features
        active_features, inverse = np.unique(feature_ids, return_inverse=True)
        weight_grads = np.column_stack(
            [
                np.bincount(
                    inverse, np.bincount(batch.codes, errors, n_words)[word_ids]
                )
                for errors in (one_hot - marginals).T
            ]
        )
        self._climb(
            self.field.weights, self._squares.weights, active_features, weight_grads
        )
        self._climb(
            self.field.transitions,
            self._squares.transitions,
            slice(None),
            transition_grads,
        )

    def _climb(
        self,
        params: np.ndarray,
        squared_grad_sums: np.ndarray,
        rows: np.ndarray | slice,
        grads: np.ndarray,
    ) -> None:
        squared_grad_sums[rows] += grads**2
        params[rows] += self._rate * grads / np.sqrt(1 + squared_grad_sums[rows])


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute marginals and expected transition counts from emission and transition potentials.

    The computation is vectorized across sequences. Words are packed in time-major order, longest
    sequence first, so each time step is a block of rows that continues the first rows of the
    previous block.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    packed_order = lengths_to_offsets(lengths)[longest_first][
        ranges(0, batch_sizes)
    ] + lengths_to_segment_ids(batch_sizes)
    offsets = lengths_to_offsets(batch_sizes).tolist()
    emissions = emissions[packed_order]
    ones = np.ones_like(transitions)

    forward = emissions / (emissions @ ones)
    for prev_start, start, stop in zip(offsets, offsets[1:], offsets[2:]):
        unnormalized = (
            forward[prev_start : prev_start + stop - start] @ transitions
        ) * emissions[start:stop]
        forward[start:stop] = unnormalized / (unnormalized @ ones)

    marginals = forward
    pairwise_sums = np.zeros(transitions.shape)
    for prev_start, start, stop in zip(offsets[-3::-1], offsets[-2::-1], offsets[::-1]):
        prev_forward = forward[prev_start : prev_start + stop - start]
        backward = marginals[start:stop] / (prev_forward @ transitions)
        pairwise_sums += prev_forward.T @ backward
        prev_forward *= backward @ transitions.T

    unpacked_marginals = np.empty_like(marginals)
    unpacked_marginals[packed_order] = marginals / (marginals @ ones)
    return unpacked_marginals, pairwise_sums * transitions
