"""Ordinal regression with a cumulative logit link (McCullagh, 1980), on sparse features.

All grades share one linear score and are separated by ordered thresholds:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tillcast.llm import arrays

_LBFGS_HISTORY_SIZE = 40


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        columns = np.concatenate(
            [np.zeros(0, np.int32), *(part.columns for part in parts)]
        )
        values = np.concatenate(
            [np.zeros(0, np.float32), *(part.values for part in parts)]
        )
        sizes = np.concatenate(
            [np.zeros(0, np.int64), *(np.diff(part.offsets) for part in parts)]
        )
        return cls(columns, values, arrays.lengths_to_offsets(sizes))

    def scaled(self, factors: np.ndarray) -> "SparseRows":
        """Multiply each column by its factor and drop entries that become zero."""
        values = self.values * factors[self.columns].astype(np.float32)
        sizes = arrays.count_per_row(values != 0, self.offsets)
        return SparseRows(
            self.columns[values != 0],
            values[values != 0],
            arrays.lengths_to_offsets(sizes),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(non_empty))
        products = weights.take(self.columns) * self.values
        sums[non_empty] = np.add.reduceat(products, self.offsets[:-1][non_empty])
        return sums

    def transposed_times(self, vector: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            vector.repeat(np.diff(self.offsets)) * self.values,
            num_features,
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model. ``grades`` are the ratings in ascending order, split by ``thresholds``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Return ``P(rating >= grade)`` for each score and grade."""
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))

    def expected_grades(self, scores: np.ndarray) -> np.ndarray:
        return self.tails(scores) @ np.diff(self.grades, prepend=0)


def fit(
    features: SparseRows,
    ratings: np.ndarray,
    num_features: int,
    penalty: float,
    iterations: int,
) -> OrdinalModel:
    """Maximise the log-likelihood minus the L2 term ``penalty / 2 * ||weights||^2`` using L-BFGS.

    With fewer than two distinct grades, return a model with zero weights and no thresholds.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(num_features))
    # Empty columns keep a weight of 0. Excluding them makes a long L-BFGS history cheap.
    is_used = np.bincount(features.columns, minlength=num_features) > 0
    used_features = replace(
        features, columns=(np.cumsum(is_used, dtype=np.int32) - 1)[features.columns]
    )
    weights = np.zeros(num_features)
    weights[is_used], thresholds = _fit_levels(
        used_features, levels, is_used.sum(), penalty, iterations
    )
    return OrdinalModel(grades, thresholds, weights)


def _fit_levels(
    features: SparseRows,
    levels: np.ndarray,
    num_features: int,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds for zero-based ``levels``."""
    # Centre the scores while fitting, or every weight update would also shift the thresholds.
    means = features.transposed_times(
        np.full(len(levels), 1 / len(levels)), num_features
    )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return weights and thresholds. Storing a start and log gaps keeps thresholds ordered."""
        return params[:num_features], np.cumsum(
            np.append(params[num_features], np.exp(params[num_features + 1 :]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = features.times(weights) - means @ weights
        bounds = np.r_[-np.inf, thresholds, np.inf]
        lower = scores - bounds[levels]
        upper = scores - bounds[levels + 1]
        # P(grade) = sigmoid(lower) - sigmoid(upper), factored to avoid catastrophic cancellation.
        gap = bounds[levels + 1] - bounds[levels]
        loss = (
            np.logaddexp(0, -lower) + np.logaddexp(0, upper) - np.log(-np.expm1(-gap))
        )
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        grad_lower = -_sigmoid(-lower) - gap_term
        grad_upper = _sigmoid(upper) + gap_term

        grad_bounds = np.bincount(levels, grad_lower, len(bounds))
        grad_bounds += np.bincount(levels + 1, grad_upper, len(bounds))
        grad_steps = -np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        grad_scores = grad_lower + grad_upper
        grad_weights = (
            features.transposed_times(grad_scores - grad_scores.mean(), num_features)
            + penalty * weights
        )
        return loss.sum() + penalty / 2 * weights @ weights, np.append(
            grad_weights, grad_steps
        )

    cdf = arrays.lengths_to_offsets(np.bincount(levels))[1:-1] / len(levels)
    thresholds = np.log(cdf / (1 - cdf))
    initial_params = np.r_[
        np.zeros(num_features), thresholds[0], np.log(np.diff(thresholds))
    ]
    weights, thresholds = unpack(_minimise(objective, initial_params, iterations))
    return weights, thresholds + means @ weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(objective: Callable, params: np.ndarray, iterations: int) -> np.ndarray:
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            with np.errstate(all="ignore"):
                new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * gradient @ step:
                break
            step /= 2
        if not loss - new_loss > 1e-7 * loss:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
