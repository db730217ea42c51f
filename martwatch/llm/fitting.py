"""Numerical routines for fitting small models to aggregates or bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a smooth convex function using L-BFGS with backtracking line search.

    `objective` must return the function's value and gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(direction), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(x + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if value - trial[0] <= 1e-7 * max(abs(value), 1):
            return x + direction
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Fit a weighted logistic regression to hard or soft `targets`, with L2 regularization toward `prior`.

    Returns `prior` if there are no rows.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        delta = weights - prior
        loss = sample_weights @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + l2_penalty / 2 * (delta @ delta)
        return (
            loss,
            features.T @ (sample_weights * (sigmoid(log_odds) - targets))
            + l2_penalty * delta,
        )

    return minimize(objective, prior)
