"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector scores each example, and ordered thresholds map the scores to grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

N_STEPS = 600
INITIAL_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def only(self, column_mask: np.ndarray) -> Self:
        """Return a copy with every column outside ``column_mask`` set to zero."""
        entry_mask = column_mask[self.columns]
        return type(self)(
            self.rows[entry_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.shape,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_dot(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit_ordinal(
    features: SparseMatrix, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    ``levels`` encodes the grades as consecutive integers from 0. Weights are non-negative, so the penalty
    leaves most of them at 0. Adam with a decaying learning rate optimizes the weights, the first
    threshold and the log gaps between thresholds. This parameterization keeps the thresholds ordered.
    """
    n_weights = features.shape[1]
    n_thresholds = int(levels.max(initial=0))
    params = np.zeros(n_weights + n_thresholds)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(N_STEPS if n_thresholds else 0):
        gradient = loss_gradient(features, levels, params)
        gradient[:n_weights] += penalty
        first_moment += (gradient - first_moment) / min(step + 1, 10)
        second_moment += (gradient**2 - second_moment) / min(step + 1, 20)
        params -= (
            INITIAL_LEARNING_RATE
            * (1 - step / N_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:n_weights] = np.maximum(params[:n_weights], 0)
    return params[:n_weights], decode_thresholds(params[n_weights:])


def loss_gradient(
    features: SparseMatrix, levels: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood gradient at ``params``: the weights, then the `decode_thresholds` input."""
    weights, raw_thresholds = np.split(params, [features.shape[1]])
    scores = features.dot(weights)
    edges = np.concatenate([[-np.inf], decode_thresholds(raw_thresholds), [np.inf]])
    lower, upper = edges[levels], edges[levels + 1]
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    width_term = 1 / np.expm1(upper - lower)
    edge_gradient = np.bincount(levels, prob_below + width_term, len(edges))
    edge_gradient -= np.bincount(levels + 1, prob_above + width_term, len(edges))
    gap_gradient = np.cumsum(edge_gradient[-2:0:-1])[::-1] * np.append(
        1, np.exp(raw_thresholds[1:])
    )
    return np.concatenate(
        [features.transposed_dot(prob_above - prob_below), gap_gradient]
    )


def decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Convert the first threshold and the log gaps that follow it into ascending thresholds."""
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
