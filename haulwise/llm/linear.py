"""Logistic regression on sparse rows, small enough to train on a bounded sample.

Corpus operators train on a sample of documented size and score the whole corpus in
tasks. A lasso penalty keeps only features that matter, so the model that goes to the
tasks is small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class SparseRows:
    """Rows of a matrix given by their non-zero columns, with value one unless ``values`` has others."""

    def __init__(self, columns: Sequence[np.ndarray], width: int, values: Sequence[np.ndarray] | None = None):
        self.shape = (len(columns), width)
        self.row = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
        self.column = np.concatenate([np.zeros(0, np.int64), *columns]).astype(np.int64)
        self.value = np.ones(len(self.column)) if values is None else np.concatenate([np.zeros(0), *values])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], minlength=self.shape[0])

    def sums(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * residuals[self.row], minlength=self.shape[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.clip(x, -60, 60) / 2))


def fit_logistic(rows: SparseRows, labels: np.ndarray, importance: np.ndarray | None = None, extra: np.ndarray | None = None,
                 lasso: float = 1e-4, ridge: float = 1e-6, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the sparse features, and of the dense columns ``extra`` with the intercept last.

    ``labels`` lie between 0 and 1; ``importance`` weighs the rows. Minimises the mean
    log loss with accelerated proximal gradient steps (Beck and Teboulle, 2009); the
    penalties spare ``extra`` and the intercept.
    """
    n = rows.shape[0]
    dense = np.column_stack([np.zeros((n, 0)) if extra is None else extra, np.ones(n)])
    importance = np.ones(n) if importance is None else importance
    importance = importance / max(importance.sum(), 1e-12)

    # The largest curvature, by power iteration, bounds the step.
    u, v, curvature = np.ones(rows.shape[1]), np.ones(dense.shape[1]), 1.0
    for _ in range(12):
        size = np.sqrt(u @ u + v @ v)
        curved = importance * (rows.times(u / size) + dense @ (v / size))
        u, v = rows.sums(curved), dense.T @ curved
        curvature = np.sqrt(u @ u + v @ v)
    step = 1 / (0.25 * 1.1 * curvature + ridge)

    w, d = np.zeros(rows.shape[1]), np.zeros(dense.shape[1])
    ahead_w, ahead_d, momentum = w, d, 1.0
    for _ in range(steps):
        residuals = importance * (sigmoid(rows.times(ahead_w) + dense @ ahead_d) - labels)
        moved = ahead_w - step * (rows.sums(residuals) + ridge * ahead_w)
        new_w = np.sign(moved) * np.maximum(np.abs(moved) - step * lasso, 0)
        new_d = ahead_d - step * (dense.T @ residuals)
        following = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        pull = (momentum - 1) / following
        ahead_w, ahead_d = new_w + pull * (new_w - w), new_d + pull * (new_d - d)
        w, d, momentum = new_w, new_d, following
    return w, d
