"""In-memory logistic regression for small inputs, such as a bounded sample or counts aggregated by Spark."""

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit weights that minimize L2-regularized cross-entropy using Newton's method. Targets may be soft labels."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - targets)) + penalty * weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
