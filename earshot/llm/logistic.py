"""Regularized logistic regression on a sample that fits in memory."""

from collections import deque
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format that supports matrix-vector multiplication with ``@``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseMatrix":
        """Return the transpose without copying the data."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    penalties: np.ndarray | float,
) -> np.ndarray:
    """Minimize the total logistic loss plus sum(penalties * weights**2) / 2 with L-BFGS. Supports soft targets."""

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + np.sum(penalties * weights**2) / 2
        )
        return (
            loss,
            features.transpose() @ (sigmoid(logits) - targets) + penalties * weights,
        )

    weights, history = np.zeros(features.shape[1]), deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = compute_loss_and_gradient(weights)
    for _ in range(MAX_ITERATIONS):
        step = _newton_step(gradient, history)
        while (trial := compute_loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if loss - trial[0] <= TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Approximate the Newton step from recent steps and gradient differences (L-BFGS two-loop recursion)."""
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
