"""L-BFGS optimisation for models where each loss evaluation requires a full table scan."""

from __future__ import annotations

from collections import deque

import numpy as np

HISTORY_SIZE = 20


class BatchedLBFGS:
    """L-BFGS on ``cost * loss(w) + w' penalty w / 2``, for each column w of a weight matrix.

    The caller evaluates ``trial`` and passes the result to ``advance``, so multiple optimisers can
    share one pass. A rejected step still updates the column's curvature estimate, so there is no
    line search. ``curvature``, an upper bound on the loss's Hessian, preconditions the steps.
    """

    def __init__(
        self, penalty: np.ndarray, curvature: np.ndarray, cost: float, num_columns: int
    ):
        self.penalty, self.cost = penalty, cost
        hessian_bound = penalty + cost * curvature
        # Invert by eigendecomposition: some OpenBLAS builds hang in ``inv`` after a JVM is forked.
        scale = np.sqrt(np.outer(np.diag(hessian_bound), np.diag(hessian_bound)))
        eigenvalues, eigenvectors = np.linalg.eigh(hessian_bound / scale)
        self.inverse = (
            (eigenvectors / (eigenvalues.clip(0) + 1e-12)) @ eigenvectors.T / scale
        )
        self.weights = self.trial = self.gradient = np.zeros(
            (len(penalty), num_columns)
        )
        self.values = [np.full(num_columns, np.inf)]
        self.stride = np.ones(num_columns)
        self.history = deque(maxlen=HISTORY_SIZE)

    def has_converged(self, tolerance: float, window: int = 3) -> bool:
        """Check if the mean relative improvement over the last ``window`` passes is within tolerance."""
        if len(self.values) <= window:
            return False
        previous = self.values[-window - 1].sum()
        current = self.values[-1].sum()
        return previous - current <= window * tolerance * current

    def advance(self, loss: np.ndarray, loss_gradient: np.ndarray) -> None:
        """Update the state from the loss and gradient at ``trial``, then compute the next trial."""
        penalty_gradient = self.penalty @ self.trial
        objective = (
            self.cost * loss + _column_dot_products(self.trial, penalty_gradient) / 2
        )
        gradient = self.cost * loss_gradient + penalty_gradient
        if len(self.values) > 1:
            self.history.append((self.trial - self.weights, gradient - self.gradient))
        has_improved = objective < self.values[-1]
        self.values.append(np.minimum(objective, self.values[-1]))
        self.weights = np.where(has_improved, self.trial, self.weights)
        self.gradient = np.where(has_improved, gradient, self.gradient)
        self.stride = np.where(has_improved, 1.0, self.stride / 2)
        self.trial = self.weights - self.stride * self._direction()

    def _direction(self) -> np.ndarray:
        direction, alphas = self.gradient, []
        for step, grad_diff in reversed(self.history):
            alphas.append(
                _safe_divide(
                    _column_dot_products(step, direction),
                    _column_dot_products(step, grad_diff),
                )
            )
            direction = direction - alphas[-1] * grad_diff
        direction = self.inverse @ direction
        if self.history:
            step, grad_diff = self.history[-1]
            scale = _safe_divide(
                _column_dot_products(step, grad_diff),
                _column_dot_products(grad_diff, self.inverse @ grad_diff),
            )
            direction *= np.maximum(scale, 1)
        for step, grad_diff in self.history:
            correction = alphas.pop() - _safe_divide(
                _column_dot_products(grad_diff, direction),
                _column_dot_products(step, grad_diff),
            )
            direction = direction + correction * step
        return direction


def _column_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", left, right)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.inf)
