"""Ridge logistic regression on soft targets, for a bounded number of sparse rows."""

from typing import NamedTuple

import numpy as np

L2_PENALTY = 0.1
_MAX_NEWTON_STEPS = 50
_MAX_STEP_SIZE = 2
_TOLERANCE = 1e-10


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Every row has at least one entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns])

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseRows, n_features: int, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit `n_features` weights with Newton's method. `successes` may be fractional."""
    weights = np.zeros(n_features)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        grad = (
            features.column_sums(trials * probs - successes, n_features)
            + L2_PENALTY * weights
        )
        step = _newton_step(features, trials * probs * (1 - probs), grad)
        step_norm = np.abs(step).max()
        weights -= step / max(step_norm / _MAX_STEP_SIZE, 1)
        if step_norm < _TOLERANCE:
            break
    return weights


def _newton_step(
    features: SparseRows, variances: np.ndarray, grad: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step with conjugate gradients, without materializing the Hessian."""
    step = np.zeros_like(grad)
    residual = grad
    direction = grad
    while (residual_sq := residual @ residual) > _TOLERANCE * (grad @ grad):
        hessian_product = features.column_sums(
            variances * features.times(direction), len(grad)
        )
        hessian_product += L2_PENALTY * direction
        step_size = residual_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / residual_sq * direction
    return step
