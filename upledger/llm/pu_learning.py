"""Train a linear classifier by positive-unlabelled (PU) learning (Kiryo et al., 2017).

A fraction ``prior`` of the unlabelled examples is positive. The negative-class risk is therefore
their risk as negatives minus ``prior`` times that of the positives. A flexible model can drive
this estimate below zero by overfitting the positives. The non-negative estimator prevents this by
switching to gradient ascent on the estimate while it is negative.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

TRAINING_STEPS = 300
LEARNING_RATE = 0.1
# L1 and L2 regularisation strengths, each divided by the number of positives.
LASSO, RIDGE = 0.02, 0.01

# Maps margins to each example's loss under a negative label, and the derivative of that loss.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the linear score of each row. The last weight is the intercept."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.count)
            + weights[-1]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, margins), sigmoid(margins)


def sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    probability = sigmoid(margins)
    return probability, probability * (1 - probability)


def risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float, loss_fn: Loss
) -> np.ndarray:
    """Return the gradient of the next step's objective with respect to each example's margin."""
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    losses, loss_grads = loss_fn(margins)
    if negative_weights @ losses < 0:
        return -negative_weights * loss_grads
    return negative_weights * loss_grads - positive_weights * loss_fn(-margins)[1]


def fit(
    examples: SparseRows, is_positive: np.ndarray, num_features: int, prior: float
) -> np.ndarray:
    """Fit and average two classifiers, returning non-negative weights followed by the intercept.

    The logistic-loss model fits every positive but is sensitive to label noise. The second model,
    warm-started from it on the bounded sigmoid loss, ignores noisy labels but also rare positives.
    """
    initial_weights = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    logistic_weights = _optimize_weights(
        initial_weights, examples, is_positive, prior, logistic_loss
    )
    sigmoid_weights = _optimize_weights(
        logistic_weights, examples, is_positive, prior, sigmoid_loss
    )
    return (logistic_weights + sigmoid_weights) / 2


def _optimize_weights(
    weights: np.ndarray,
    examples: SparseRows,
    is_positive: np.ndarray,
    prior: float,
    loss_fn: Loss,
) -> np.ndarray:
    """Run projected Adam for a fixed number of steps, decaying the learning rate to zero."""
    num_features = len(weights) - 1
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, TRAINING_STEPS + 1):
        margin_grads = risk_gradients(
            examples.margins(weights), is_positive, prior, loss_fn
        )
        risk_grad = np.bincount(
            examples.columns,
            examples.values * margin_grads[examples.rows],
            num_features,
        )
        penalty_grad = (LASSO + RIDGE * weights[:-1]) / is_positive.sum()
        gradient = np.append(risk_grad + penalty_grad, margin_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
