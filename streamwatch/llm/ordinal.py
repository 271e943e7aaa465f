"""Cumulative-link regression on sparse features (McCullagh, "Regression Models for Ordinal Data").

All grades share one weight vector, and ordered thresholds map the resulting score to grades:
``P(grade >= grades[k + 1]) = sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from streamwatch.llm import arrays

SPARSITY = 0.05

_STANDARD_ERRORS = 3.5
_STEPS = 200
_LEARNING_RATE = 0.5


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per slot."""
        return arrays.segment_sums(weights.take(self.slots) * self.values, self.bounds)

    def transposed_times(self, row_weights: np.ndarray, n_slots: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        sums = np.zeros(n_slots, np.float32)
        entry_weights = np.repeat(row_weights.astype(np.float32), np.diff(self.bounds))
        np.add.at(sums, self.slots, entry_weights * self.values)
        return sums

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Select the columns where ``column_mask`` is true and reindex them from zero."""
        entry_indices = np.flatnonzero(column_mask[self.slots])
        slots = (np.cumsum(column_mask) - 1)[self.slots[entry_indices]]
        return SparseRows(
            slots,
            self.values[entry_indices],
            np.searchsorted(entry_indices, self.bounds),
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending grades, ascending thresholds between them, and per-slot weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def reach_chances(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade >= g)`` for each row and grade ``g``, plus a trailing zero column."""
        return _exceedance_probabilities(features.times(self.weights), self.thresholds)


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, n_slots: int, sparsity: float = SPARSITY
) -> OrdinalModel:
    """Fit an ordinal model by maximum likelihood with L1 regularization.

    Most hashed words are uninformative and would only fit noise, so features are first screened for
    univariate association with the ratings. Each feature's penalty is ``sparsity`` times its
    column's L2 norm, so a rare word needs no more evidence than a common one.
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    weights = np.zeros(n_slots, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), weights)
    squared_features = features._replace(values=features.values**2)
    norms = np.sqrt(squared_features.transposed_times(np.ones(len(ranks)), n_slots))
    selected = np.zeros(n_slots, bool)
    for rank in range(1, len(grades)):
        binary_labels = ranks >= rank
        association = features.transposed_times(
            binary_labels - binary_labels.mean(), n_slots
        )
        selected |= (
            np.abs(association)
            > _STANDARD_ERRORS * np.float32(binary_labels.std()) * norms
        )
    weights[selected], thresholds = _run_proximal_adam(
        features.only(selected), ranks, norms[selected], sparsity
    )
    return OrdinalModel(grades, thresholds, weights)


def loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    probs = _exceedance_probabilities(scores, thresholds)
    row_indices = np.arange(len(ranks))
    p_at_least = probs[row_indices, ranks]
    p_above = probs[row_indices, ranks + 1]
    likelihoods = np.maximum(p_at_least - p_above, 1e-12)
    lower_terms = np.bincount(
        ranks, p_at_least * (1 - p_at_least) / likelihoods, probs.shape[1]
    )
    upper_terms = np.bincount(
        ranks + 1, p_above * (1 - p_above) / likelihoods, probs.shape[1]
    )
    return p_at_least + p_above - 1, (lower_terms - upper_terms)[1:-1]


def _run_proximal_adam(
    features: SparseRows, ranks: np.ndarray, norms: np.ndarray, sparsity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize the weights and thresholds with proximal Adam.

    Thresholds are parameterized as the first threshold followed by log gaps, to keep them ordered.
    """
    cumulative_counts = np.cumsum(np.bincount(ranks))[:-1]
    thresholds = np.log(cumulative_counts / (len(ranks) - cumulative_counts))
    threshold_params = np.append(thresholds[0], np.log(np.diff(thresholds)))
    weights = np.zeros(len(norms), np.float32)
    # Updates to frequent features are correlated, so reduce their step sizes.
    damping = np.sqrt(np.minimum(4 / norms, 1))
    weight_moments = _AdamMoments()
    threshold_moments = _AdamMoments()
    for step in range(_STEPS):
        learning_rate = _LEARNING_RATE * (1 - step / _STEPS) ** 0.5
        score_grad, threshold_grad = loss_gradients(
            features.times(weights), thresholds, ranks
        )
        grad_mean, grad_rms = weight_moments.update(
            features.transposed_times(score_grad, len(weights))
        )
        step_size = learning_rate * damping / grad_rms
        updated = weights - step_size * grad_mean
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * sparsity * norms, 0
        )
        grad_suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        grad_mean, grad_rms = threshold_moments.update(
            grad_suffix_sums * np.append(1, np.diff(thresholds))
        )
        threshold_params -= (
            learning_rate
            * grad_mean
            / grad_rms
            / np.append(1, np.maximum(np.diff(thresholds), 1))
        )
        thresholds = np.cumsum(
            np.append(threshold_params[0], np.exp(threshold_params[1:]))
        )
    return weights, thresholds


class _AdamMoments:
    """Exponential moving averages of a gradient and its square (Kingma and Ba, "Adam", 2015)."""

    def __init__(self) -> None:
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def update(self, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the moments and return the gradient's bias-corrected mean and root mean square."""
        self._steps += 1
        self._mean = 0.8 * self._mean + 0.2 * gradient
        self._square = 0.9 * self._square + 0.1 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.9**self._steps)) + 1e-3
        return self._mean / (1 - 0.8**self._steps), rms


def _exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    margins = scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh(margins / 2)
