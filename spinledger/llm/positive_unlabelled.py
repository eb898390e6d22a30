"""Train a linear classifier from positive and unlabelled examples only (PU learning).

Examples are pre-aggregated: each row of ``features`` has a positive count and an unlabelled count.
Margins are ``bias - features @ weights`` with non-negative weights, so a feature can only lower the margin.
"""

from collections.abc import Callable
from math import log, sqrt

import numpy as np

NUM_STEPS = 1500
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4

# Takes the margins and returns the gradient of the risk with respect to them.
GradientFn = Callable[[np.ndarray], np.ndarray]


def estimate_prior(
    features: np.ndarray, positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the class prior, the fraction of positives among the unlabelled examples.

    A preliminary classifier is trained to separate the two samples. Its top-ranked examples are nearly all positive,
    so the ratio of the two samples' fractions in that top bin estimates the prior. An upper confidence bound selects
    the bin size: the best-bin estimate of Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).
    """
    p = positive_counts / positive_counts.sum()
    u = unlabelled_counts / unlabelled_counts.sum()
    bias, weights = _optimize_adam(
        features, lambda margins: (p + u) * _sigmoid(margins) - p
    )
    order = np.argsort(features @ weights - bias, kind="stable")
    top_p = np.cumsum(p[order])
    top_u = np.cumsum(u[order])
    error_bound = sum(
        sqrt(log(4 / 0.1) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best = np.argmax(top_p / (top_u + error_bound))
    return float(min(top_u[best] / top_p[best], 1))


def minimize_risk(
    features: np.ndarray,
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the bias and weights that minimize the non-negative PU risk under the sigmoid loss.

    The unbiased estimate of the risk on negatives is the risk on unlabelled examples minus the positives'
    contribution. A negative estimate indicates overfitting, so that step uses gradient ascent on it instead. See
    Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
    """
    positive_weights = prior * positive_counts / positive_counts.sum()
    negative_weights = unlabelled_counts / unlabelled_counts.sum() - positive_weights

    def compute_gradient(margins: np.ndarray) -> np.ndarray:
        scores = _sigmoid(margins)
        derivative = scores * (1 - scores)
        return derivative * (
            negative_weights - positive_weights
            if negative_weights @ scores >= 0
            else -negative_weights
        )

    return _optimize_adam(features, compute_gradient)


def _optimize_adam(
    features: np.ndarray, gradient_fn: GradientFn
) -> tuple[float, np.ndarray]:
    """Run full-batch Adam with linear learning rate decay, clipping the weights to be non-negative."""
    design_matrix = np.column_stack([np.ones(len(features)), -features])
    parameters, first_moment, second_moment = np.zeros((3, design_matrix.shape[1]))
    for step in range(1, NUM_STEPS + 1):
        gradient = (
            gradient_fn(design_matrix @ parameters) @ design_matrix
            + WEIGHT_DECAY * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= LEARNING_RATE * (1 - step / NUM_STEPS) * direction
        parameters[1:] = np.maximum(parameters[1:], 0)
    return float(parameters[0]), parameters[1:]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
