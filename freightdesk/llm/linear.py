"""Logistic regression on a bounded training sample, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 250, sample_weight: np.ndarray | None = None
) -> tuple[np.ndarray, float]:
    """Weights and intercept for the raw features, by accelerated gradient descent on standardised ones.

    With one class only (or no rows) the weights are zero and the intercept is
    the smoothed log-odds of that class.
    """
    if not len(y):
        return np.zeros(x.shape[1]), 0.0
    weight = np.ones(len(y)) if sample_weight is None else sample_weight
    weight = (weight / weight.sum()).astype(np.float32)
    prior = (float((weight * y).sum()) * len(y) + 0.5) / (len(y) + 1.0)
    bias = float(np.log(prior / (1 - prior)))
    if y.min() == y.max():
        return np.zeros(x.shape[1]), bias
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale = np.where(scale > 1e-9, scale, np.inf)  # a constant feature gets no weight
    z = x - mean
    z /= scale
    z = z.astype(np.float32, copy=False)
    y = y.astype(np.float32)
    # The loss is smooth with a constant of at most a quarter of the largest eigenvalue of the covariance.
    probe = np.ones(z.shape[1], np.float32)
    for _ in range(12):
        probe = z.T @ (weight * (z @ probe))
        largest = float(np.linalg.norm(probe))
        probe /= max(largest, 1e-12)
    rate = np.float32(1.0 / (0.3 * max(largest, 1.0) + penalty))
    w = ahead = np.zeros(z.shape[1], np.float32)
    b = b_ahead = bias
    for step in range(steps):
        error = weight * (sigmoid(z @ ahead + np.float32(b_ahead)) - y)
        new_w = ahead - rate * (z.T @ error + np.float32(penalty) * ahead)
        new_b = b_ahead - float(rate) * float(error.sum())
        momentum = np.float32(step / (step + 3))
        ahead, b_ahead = new_w + momentum * (new_w - w), new_b + float(momentum) * (new_b - b)
        w, b = new_w, new_b
    weights = (w / scale).astype(np.float64)
    return weights, float(b - (weights * mean).sum())
