"""Logistic regression on a bounded set of sparse examples, with soft labels and a penalty on paired differences."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 400
_TOLERANCE = 1e-8


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows, stored in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def from_lists(
        cls, columns: pa.ChunkedArray, values: pa.ChunkedArray | None = None
    ) -> "SparseRows":
        """Build a matrix from per-row lists of column indices and values. Values default to 1."""
        column_lists = columns.combine_chunks()
        row_indices = np.repeat(
            np.arange(len(column_lists)), column_lists.value_lengths().to_numpy()
        )
        entries = (
            np.ones(len(row_indices))
            if values is None
            else values.combine_chunks().flatten().to_numpy()
        )
        return cls(
            row_indices, column_lists.flatten().to_numpy(), entries, len(column_lists)
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, column_count: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], column_count)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    importance: np.ndarray,
    shrinkage: np.ndarray,
    differences: SparseRows | None = None,
) -> np.ndarray:
    """Fit a logistic regression and return its weights w, one per entry of ``shrinkage``.

    The loss is the sum of the cross-entropy against ``targets`` (soft labels) with sample weights ``importance``,
    the L2 penalty ``shrinkage * w ** 2 / 2``, and half the squared logits of the rows of ``differences``.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        loss = (
            importance @ (np.logaddexp(0, logits) - targets * logits)
            + shrinkage @ weights**2 / 2
        )
        residuals = importance * (sigmoid(logits) - targets)
        gradient = shrinkage * weights + features.transposed_times(
            residuals, len(weights)
        )
        if differences is not None:
            logit_diffs = differences.times(weights)
            loss += logit_diffs @ logit_diffs / 2
            gradient += differences.transposed_times(logit_diffs, len(weights))
        return loss, gradient

    squared_features = features._replace(values=features.values**2)
    hessian_diag = shrinkage + squared_features.transposed_times(
        importance / 4, len(shrinkage)
    )
    if differences is not None:
        hessian_diag += np.bincount(
            differences.columns, differences.values**2, len(shrinkage)
        )
    return _minimise_lbfgs(compute_loss_and_gradient, hessian_diag)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS, starting at zero, given its approximate Hessian diagonal."""
    weights = np.zeros(len(hessian_diag))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, hessian_diag, history)
        if -gradient @ step <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (gradient_diff := trial[1] - gradient) <= 0:
            break
        history.append((step, gradient_diff))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(
    vector: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    alphas = []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ vector / (step @ gradient_diff))
        vector = vector - alphas[-1] * gradient_diff
    vector = vector / hessian_diag
    if history:
        step, gradient_diff = history[-1]
        vector *= (
            step @ gradient_diff / (gradient_diff @ (gradient_diff / hessian_diag))
        )
    for step, gradient_diff in history:
        vector += step * (
            alphas.pop() - gradient_diff @ vector / (step @ gradient_diff)
        )
    return vector
