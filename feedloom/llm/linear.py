"""Small linear classifiers, trained with numpy on bounded samples."""

from __future__ import annotations

import math

import numpy as np


def _descend(gradient, weights: np.ndarray, rate: float, steps: int) -> np.ndarray:
    """Nesterov's accelerated gradient descent."""
    ahead, t = weights, 1.0
    for _ in range(steps):
        new = ahead - rate * gradient(ahead)
        t, last = (1 + math.sqrt(1 + 4 * t * t)) / 2, t
        ahead, weights = new + (last - 1) / t * (new - weights), new
    return weights


def _curvature(x: np.ndarray) -> float:
    """The largest eigenvalue of x'x / n, by power iteration."""
    v = np.random.default_rng(0).normal(size=x.shape[1]).astype(x.dtype)
    for _ in range(20):
        v = x.T @ (x @ v) / len(x)
        size = np.linalg.norm(v)
        v /= size or 1.0
    return float(size) * 1.1 + 1e-12


def with_bias(x: np.ndarray) -> np.ndarray:
    """Add a column of ones."""
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-5, steps: int = 200) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine with squared hinge loss.

    Both classes weigh the same, however many rows each has.
    """
    x, sign = with_bias(x), np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(x.dtype) * len(x)

    def gradient(w: np.ndarray) -> np.ndarray:
        short = np.maximum(0, 1 - sign * (x @ w)) * share
        return penalty * w - 2 * x.T @ (sign * short) / len(x)

    return _descend(gradient, np.zeros(x.shape[1], x.dtype), 1 / (2 * _curvature(x) * float(share.max()) + penalty), steps)


def fit_softmax(x: np.ndarray, classes: np.ndarray, n_classes: int, penalty: float = 1e-5, steps: int = 200) -> np.ndarray:
    """Weights (features and bias by classes) of a multinomial logistic regression."""
    x = with_bias(x)
    wanted = np.eye(n_classes, dtype=x.dtype)[classes]

    def gradient(w: np.ndarray) -> np.ndarray:
        return x.T @ (softmax(x @ w) - wanted) / len(x) + penalty * w

    return _descend(gradient, np.zeros((x.shape[1], n_classes), x.dtype), 1 / (0.5 * _curvature(x) + penalty), steps)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities of each row's classes."""
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)
