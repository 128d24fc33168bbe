"""A semi-Markov conditional random field (CRF), which labels whole segments rather than tokens.

A segmentation's score is the sum of its entities' feature weights and incoming transition weights.
Label 0 marks a single token outside any entity and scores 0. Entity length is bounded, so one
dynamic program over (position, label) jointly selects all boundaries and types. Computation is
vectorised across a batch, with sequences padded by tokens that can only take label 0.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LOG_ZERO = -1e9


class Segment(NamedTuple):
    """An entity of ``length`` tokens in one of a batch's sequences."""

    sequence: int
    start: int
    length: int
    label: int


class Lattice(NamedTuple):
    """The candidate segments of a batch, each with a row of hashed span-level ``features``.

    ``shape`` is (batch size, maximum sequence length, maximum entity length).
    """

    shape: tuple[int, int, int]
    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    features: np.ndarray


@dataclass
class SemiMarkovCrf:
    """A semi-Markov CRF with weights per (feature bucket, entity label) and per label transition."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Lattice, Sequence[Segment]]],
        num_buckets: int,
        num_labels: int,
        epochs: int = 3,
        learning_rate: float = 0.3,
    ) -> "SemiMarkovCrf":
        """Maximise the likelihood of the entities, labelled 1 to ``num_labels``, with AdaGrad."""
        shapes = (num_buckets, num_labels), (num_labels + 1, num_labels + 1)
        model = cls(*(np.zeros(shape, np.float32) for shape in shapes))
        accumulators = [np.full(shape, 1e-3, np.float32) for shape in shapes]
        for lattice, entities in list(batches) * epochs:
            gradients = model.gradients(lattice, entities)
            for params, acc, gradient in zip(
                (model.weights, model.transitions), accumulators, gradients
            ):
                acc += gradient**2
                params += learning_rate * gradient / np.sqrt(acc)
        return model

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Return the entities on each sequence's Viterbi path. Ties favour the shorter segment."""
        scores = self._scores(lattice)
        beta, _ = self._backward(scores, np.max)
        batch_size, num_tokens, max_length, num_labels = scores.shape
        position = np.zeros(batch_size, int)
        label = np.zeros(batch_size, int)
        entities = []
        for token in range(num_tokens):
            active = np.flatnonzero(position == token)
            path_scores = (
                scores[active, token] + beta[active, token + 1 : token + 1 + max_length]
            )
            path_scores += self.transitions[label[active], None]
            best = path_scores.reshape(len(active), max_length * num_labels).argmax(
                axis=1
            )
            lengths, label[active] = best // num_labels + 1, best % num_labels
            position[active] += lengths
            for i in np.flatnonzero(label[active]):
                entities.append(
                    Segment(
                        int(active[i]), token, int(lengths[i]), int(label[active[i]])
                    )
                )
        return sorted(entities)

    def gradients(
        self, lattice: Lattice, entities: Sequence[Segment]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients for weights and transitions: observed minus expected counts."""
        segment_grads, transition_grads = (
            -counts for counts in self._expected_counts(lattice)
        )
        previous_labels = {(e.sequence, e.start + e.length): e.label for e in entities}
        for sequence, start, length, label in entities:
            segment_grads[sequence, start, length - 1, label] += 1
            transition_grads[previous_labels.get((sequence, start), 0), label] += 1
        transition_grads[:, 0] = 0

        label_grads = segment_grads[
            lattice.sequence, lattice.start, lattice.length - 1, 1:
        ].T
        features = lattice.features.ravel()
        num_features = lattice.features.shape[1]
        weight_grads = [
            np.bincount(features, grad.repeat(num_features), len(self.weights))
            for grad in label_grads
        ]
        return np.stack(weight_grads, axis=1, dtype=np.float32), transition_grads

    def _scores(self, lattice: Lattice) -> np.ndarray:
        """Return segment scores indexed by (sequence, start, length - 1, label)."""
        scores = np.full(
            (*lattice.shape, len(self.transitions)), _LOG_ZERO, self.weights.dtype
        )
        scores[:, :, 0, 0] = 0
        candidate_scores = sum(
            self.weights.take(column, axis=0) for column in lattice.features.T
        )
        scores[lattice.sequence, lattice.start, lattice.length - 1, 1:] = (
            candidate_scores
        )
        return scores

    def _backward(
        self, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's backward scores, by previous label and by the label starting there."""
        batch_size, num_tokens, max_length, num_labels = scores.shape
        beta = np.zeros((batch_size, num_tokens + max_length, num_labels), scores.dtype)
        start_scores = np.zeros((batch_size, num_tokens, num_labels), scores.dtype)
        for token in reversed(range(num_tokens)):
            suffix_scores = beta[:, token + 1 : token + 1 + max_length]
            start_scores[:, token] = reduce_fn(scores[:, token] + suffix_scores, axis=1)
            beta[:, token] = reduce_fn(
                self.transitions + start_scores[:, token, None], axis=2
            )
        return beta, start_scores

    def _expected_counts(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts with forward-backward."""
        scores = self._scores(lattice)
        beta, start_scores = self._backward(scores, _log_sum_exp)
        # Initialise with the negative log partition function to normalise all sums to probabilities.
        alpha = np.full_like(beta, _LOG_ZERO)
        alpha[:, 0, 0] = -beta[:, 0, 0]
        marginals = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        for token in range(scores.shape[1]):
            ends = slice(token + 1, token + 1 + scores.shape[2])
            transition_scores = alpha[:, token, :, None] + self.transitions
            transition_counts += np.exp(
                transition_scores + start_scores[:, token, None]
            ).sum(axis=0)
            prefix_scores = (
                _log_sum_exp(transition_scores, axis=1)[:, None] + scores[:, token]
            )
            marginals[:, token] = np.exp(prefix_scores + beta[:, ends])
            alpha[:, ends] = _log_sum_exp(
                np.stack([alpha[:, ends], prefix_scores]), axis=0
            )
        return marginals, transition_counts


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)
