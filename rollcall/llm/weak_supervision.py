"""Weak supervision: learn from the votes of noisy labelers without ground-truth labels.

Both steps need only the frequency of each vote and feature pattern, which Spark aggregates over the corpus.
The label model is that of Dawid and Skene (1979) with one accuracy per labeler; training a classifier on its
probabilities follows Ratner et al., "Data Programming" (2016).
"""

from __future__ import annotations

import warnings

import numpy as np

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20.0

_TOLERANCE = 1e-7
_MAX_STEPS = 20_000


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def logistic(score: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(score / 2)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation over rows of votes (1, -1, or 0 to abstain).

    The class prior is uniform, so a single vote is uninformative and accuracies are learned from agreement.
    Estimates are clipped to [0.5, 0.99] so that no labeler's votes are inverted and any labeler can be outvoted.
    """
    accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        posterior = logistic(votes @ log_odds(accuracy))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        accuracy, previous_accuracy = np.clip(estimate, 0.5, 0.99), accuracy
        if np.abs(accuracy - previous_accuracy).max() < _TOLERANCE:
            return accuracy
    warnings.warn("The labelers' reliabilities did not converge", stacklevel=2)
    return accuracy


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft ``targets`` by Newton's method, with a unit Gaussian prior of mean ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + np.square(weights - prior).sum() / 2
        )

    weights = prior
    while True:
        predicted = logistic(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights = weights - step
