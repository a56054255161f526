"""Solvers for fitting linear models to samples of bounded size."""

from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 50
GRADIENT_STEPS = 150
BLOCK_ROWS = 1024


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_support_vectors(
    features: np.ndarray, is_positive: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM and return its weights and bias.

    Minimises ``|w|^2 + penalty * sum(squared hinge losses)`` using Newton's method on the rows
    that violate the margin (Keerthi and DeCoste, 2005).
    """
    labels = np.where(is_positive, 1.0, -1.0)
    ridge = np.append(np.ones(features.shape[1]), 1e-6) / penalty
    weights = np.zeros(len(ridge))
    margins = np.zeros(len(features))
    step_sizes = np.append(0, 0.5 ** np.arange(8))[:, None]
    for _ in range(NEWTON_STEPS):
        hessian = np.diag(ridge)
        rhs = np.zeros(len(ridge))
        for block in np.array_split(
            np.flatnonzero(margins < 1), len(features) // BLOCK_ROWS + 1
        ):
            support_vectors = np.pad(
                features[block], [(0, 0), (0, 1)], constant_values=1
            )
            hessian += support_vectors.T @ support_vectors
            rhs += labels[block] @ support_vectors
        direction = np.linalg.solve(hessian, rhs) - weights
        margin_deltas = labels * (
            features @ direction[:-1].astype(features.dtype) + direction[-1]
        )
        candidates = (
            weights + step_sizes * direction,
            margins + step_sizes * margin_deltas,
        )
        losses = candidates[0] ** 2 @ ridge + np.square(
            np.maximum(1 - candidates[1], 0)
        ).sum(axis=1)
        weights, margins = (values[losses.argmin()] for values in candidates)
        if losses.min() > losses[0] * (1 - 1e-4):
            break
    return weights[:-1], float(weights[-1])


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], n_rows)


def fit_logistic(
    features: SparseMatrix,
    soft_labels: np.ndarray,
    n_features: int,
    ridge: float = 1e-5,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using Nesterov's accelerated gradient."""
    active_columns, columns = np.unique(features.columns, return_inverse=True)
    compacted = features._replace(columns=columns)
    transposed = SparseMatrix(
        columns, features.rows, features.values / max(len(soft_labels), 1)
    )
    lipschitz = (
        np.bincount(features.rows, features.values**2).max(initial=0) / 4 + ridge
    )
    weights = lookahead = np.zeros(len(active_columns))
    for step in range(GRADIENT_STEPS):
        errors = sigmoid(compacted.times(lookahead, len(soft_labels))) - soft_labels
        updated = (
            lookahead
            - (transposed.times(errors, len(active_columns)) + ridge * lookahead)
            / lipschitz
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return np.bincount(active_columns, weights, n_features)
