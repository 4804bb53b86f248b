"""Cumulative-link (proportional odds) regression on sparse rows: P(grade > k) = sigmoid(x . weights - threshold k)."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_CELLS_PER_BATCH = 1 << 19


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        product = np.zeros(self.n_rows)
        for start in range(0, len(self.values), _CELLS_PER_BATCH):
            batch = slice(start, start + _CELLS_PER_BATCH)
            product += np.bincount(
                self.rows[batch],
                self.values[batch] * weights[self.columns[batch]],
                self.n_rows,
            )
        return product

    def transposed(self, n_columns: int) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, n_columns)


class OrdinalModel(NamedTuple):
    """A weight vector shared by all grades, with increasing thresholds between consecutive grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= k) for each row and grade k, followed by a column of zeros."""
        return _tail_probabilities(features.times(self.weights), self.thresholds)


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    n_columns: int,
    penalty: float,
    max_iterations: int = 60,
) -> OrdinalModel:
    """Fit the model by minimizing the negative log likelihood plus the L2 term `penalty * ||weights||^2 / 2`."""
    levels, ranks = np.unique(grades, return_inverse=True)
    weights = np.zeros(n_columns)
    n_thresholds = len(levels) - 1
    if n_thresholds < 1:
        return OrdinalModel(weights, np.zeros(0), levels)
    row_indices = np.arange(len(ranks))

    def to_thresholds(params: np.ndarray) -> np.ndarray:
        """Build the thresholds from the first threshold and log increments, which keeps them ordered."""
        return np.cumsum([params[0], *np.exp(params[1:n_thresholds])])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[n_thresholds:]
        tail_probs = _tail_probabilities(features.times(coefs), to_thresholds(params))
        p_at_least = tail_probs[row_indices, ranks]
        p_above = tail_probs[row_indices, ranks + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        threshold_grad = np.bincount(
            ranks, p_at_least * (1 - p_at_least) / likelihood, n_thresholds + 1
        )[1:]
        threshold_grad -= np.bincount(
            ranks, p_above * (1 - p_above) / likelihood, n_thresholds + 1
        )[:-1]
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *np.exp(params[1:n_thresholds]),
        ]
        weight_grad = features.transposed(n_columns).times(p_at_least + p_above - 1)
        loss = penalty * np.sum(coefs * coefs) / 2 - np.log(likelihood).sum()
        return loss, np.concatenate([increment_grad, weight_grad + penalty * coefs])

    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    logits = np.log(cdf / (1 - cdf))
    solution = _minimize(
        loss_and_grad,
        np.concatenate([logits[:1], np.log(np.diff(logits)), weights]),
        max_iterations,
    )
    return OrdinalModel(solution[n_thresholds:], to_thresholds(solution), levels)


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((scores[:, None] - [-np.inf, *thresholds, np.inf]) / 2)) / 2


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimize `objective` from the starting point `x` using L-BFGS with a backtracking line search."""
    loss, grad = objective(x)
    history = []
    for _ in range(max_iterations):
        direction = _quasi_newton_step(grad, history)
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_grad = objective(x - step_size * direction)
            if new_loss <= loss - 1e-4 * step_size * np.sum(grad * direction):
                break
        if not loss - new_loss > 1e-9 * loss:
            break
        delta_x = -step_size * direction
        delta_grad = new_grad - grad
        if (curvature := np.sum(delta_x * delta_grad)) > 0:
            history = [*history, (delta_x, delta_grad, curvature)][
                -_LBFGS_HISTORY_SIZE:
            ]
        x, loss, grad = x + delta_x, new_loss, new_grad
    return x


def _quasi_newton_step(grad: np.ndarray, history: list[tuple]) -> np.ndarray:
    if not history:
        return grad / max(1.0, np.sqrt(np.sum(grad * grad)))
    step, alphas = grad.copy(), []
    for delta_x, delta_grad, curvature in reversed(history):
        alphas.append(np.sum(delta_x * step) / curvature)
        step -= alphas[-1] * delta_grad
    step *= history[-1][2] / np.sum(history[-1][1] ** 2)
    for (delta_x, delta_grad, curvature), alpha in zip(history, reversed(alphas)):
        step += (alpha - np.sum(delta_grad * step) / curvature) * delta_x
    return step
