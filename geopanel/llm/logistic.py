"""Logistic regression on a bounded sample, with the soft labels and penalties that MLlib lacks."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

_N_ITERATIONS = 400
_INITIAL_STEP_SIZE = 0.4
_MOMENTUM, _SCALE_MEMORY = 0.8, 0.9


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_dense(cls, matrix: np.ndarray) -> Self:
        """Build a sparse matrix from the non-zero entries of ``matrix``."""
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], matrix.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one entry per row of this matrix."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    penalty_gradient: Callable[[np.ndarray], np.ndarray],
    lowest: np.ndarray | float = -np.inf,
    offset: np.ndarray | float = 0.0,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit weights that minimise the total log loss plus a convex penalty.

    ``targets`` are probabilities, ``lowest`` is a lower bound on the weights, ``offset`` is added
    to each row's logit, and ``counts`` are sample weights. Add a column of ones for an intercept.
    Training is deterministic: a fixed number of full-batch Adam steps whose size decays to zero.
    """
    weights, first_moment, second_moment = np.zeros((3, features.shape[1]))
    for step in range(_N_ITERATIONS):
        errors = counts * (sigmoid(features.times(weights) + offset) - targets)
        gradient = features.transposed_times(errors) + penalty_gradient(weights)
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        lr = _INITIAL_STEP_SIZE * (1 - step / _N_ITERATIONS) ** 2
        weights = np.maximum(
            weights - lr * first_moment / (np.sqrt(second_moment) + 1e-9), lowest
        )
    return weights
