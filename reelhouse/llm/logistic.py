"""Logistic regression for small training samples held in memory."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 150, prior: np.ndarray | None = None) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last column of ``x`` is the unpenalized bias.

    Columns are scaled to equal size first, or rare words would learn slowly.
    With ``prior`` weights, all weights are drawn towards those, and few rows
    change them little.
    """
    scale = 1 / np.sqrt(np.einsum("ij,ij->j", x, x) / len(y) + 1 / len(y))
    x = x * scale
    start = np.zeros(x.shape[1], np.float32) if prior is None else (np.asarray(prior) / scale).astype(np.float32)
    weights = ahead = start
    shrink = np.full(x.shape[1], penalty / len(y), np.float32)
    if prior is None:
        shrink[-1] = 0
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(8):  # the largest eigenvalue bounds the step
        probe = x.T @ (x @ (probe / np.linalg.norm(probe)))
    rate = np.float32(4 * len(y) / (1.2 * np.linalg.norm(probe) + 4 * penalty))
    for step in range(steps):
        gradient = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(y) + shrink * (ahead - start)
        after = ahead - rate * gradient
        ahead = after + np.float32(step / (step + 3)) * (after - weights)
        weights = after
    return weights * scale
