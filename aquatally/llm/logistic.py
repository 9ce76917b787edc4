"""Fit a sparse logistic regression with a pairwise penalty on a sample of bounded size."""

from typing import NamedTuple

import numpy as np

_L1_PENALTY = 1.0
_L2_PENALTY = 0.1
# Prior for the intercept (the last weight), which it converges to when there is no data.
_PRIOR_INTERCEPT = -4.0
_TOLERANCE = 1e-3
_MAX_STEPS = 50_000


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.bincount(self.column, self.value * weights[self.row], self.shape[1])

    def column_squares(self) -> np.ndarray:
        """Return the sum of squared entries in each column."""
        return np.bincount(self.column, self.value**2, self.shape[1])

    def minus(self, other: "SparseRows") -> "SparseRows":
        """Subtract ``other`` from this matrix, dropping zero entries from the result."""
        coords = np.append(self.row, other.row) << 32 | np.append(
            self.column, other.column
        )
        unique_coords, inverse = np.unique(coords, return_inverse=True)
        values = np.bincount(inverse, np.append(self.value, -other.value))
        nonzero = values != 0
        return SparseRows(
            *np.divmod(unique_coords[nonzero], 1 << 32), values[nonzero], self.shape
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_paired_logistic(
    features: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pair_weight: float,
    non_negative: np.ndarray,
) -> np.ndarray:
    """Minimise the mean log loss plus ``pair_weight`` times the mean squared logit difference.

    ``pair_diffs`` has one row of feature differences per pair of inputs that should score similarly.
    All weights have a weak L2 penalty, and the ``non_negative`` ones also have an L1 penalty. Uses
    accelerated projected gradient descent with backtracking line search and adaptive restarts.
    Raises ``ArithmeticError`` if it does not converge.
    """
    prior = np.append(np.zeros(features.shape[1] - 1), _PRIOR_INTERCEPT)
    lower_bounds = np.where(non_negative, 0, -np.inf)
    pair_scale = pair_weight * len(labels) / max(pair_diffs.shape[0], 1)

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        logit_diffs = pair_diffs.times(weights)
        prior_diff = weights - prior
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + pair_scale * logit_diffs @ logit_diffs
        )
        gradient = features.column_sums(sigmoid(logits) - labels)
        gradient = gradient + 2 * pair_scale * pair_diffs.column_sums(logit_diffs)
        penalty = (
            _L2_PENALTY / 2 * prior_diff @ prior_diff
            + _L1_PENALTY * weights @ non_negative
        )
        return (
            loss + penalty,
            gradient + _L2_PENALTY * prior_diff + _L1_PENALTY * non_negative,
        )

    curvature = (
        features.column_squares() / 4
        + 2 * pair_scale * pair_diffs.column_squares()
        + _L2_PENALTY
    )
    weights, lookahead, step_size, momentum_steps = prior, prior, 1.0, 0
    for _ in range(_MAX_STEPS):
        objective, gradient = evaluate_objective(lookahead)
        while True:
            candidate = np.maximum(
                lookahead - step_size * gradient / curvature, lower_bounds
            )
            delta = candidate - lookahead
            predicted_change = gradient @ delta + curvature @ delta**2 / (2 * step_size)
            if evaluate_objective(candidate)[0] <= objective + predicted_change + 1e-9:
                break
            step_size /= 2
        if np.abs(delta * np.sqrt(curvature)).max() < _TOLERANCE * step_size:
            return candidate
        momentum_steps = (
            momentum_steps + 1 if (curvature * delta) @ (candidate - weights) > 0 else 0
        )
        weights, lookahead, step_size = (
            candidate,
            candidate + momentum_steps / (momentum_steps + 3) * (candidate - weights),
            step_size * 1.1,
        )
    raise ArithmeticError(f"The classifier did not converge in {_MAX_STEPS} steps.")
