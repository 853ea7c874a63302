"""Linear model fitting on a bounded sample of sparse feature rows."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with `values` at (`rows`, `columns`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return a copy with the columns not selected by `column_mask` set to zero."""
        mask = column_mask[self.columns]
        return SparseRows(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert `logits` to probabilities, with classes along the first axis."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def fit_cumulative_link(
    features: SparseRows,
    labels: np.ndarray,
    lasso: float,
    ridge: float,
    steps: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights w >= 0 and ascending thresholds t with P(label > k) = sigmoid(w.x - t[k]).

    This is McCullagh's proportional odds model, fitted by penalized maximum likelihood. Thresholds
    are parameterized as an initial value plus positive increments to keep them ordered.
    """
    n_weights = features.shape[1]
    n_thresholds = max(int(labels.max()), 1)

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, deltas = np.split(params, [n_weights])
        thresholds = np.concatenate([[-np.inf], np.cumsum(deltas), [np.inf]])
        scores = features.times(weights)
        lower = thresholds[labels] - scores
        upper = thresholds[labels + 1] - scores
        # The likelihood is sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper)).
        interval_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        grad_lower = sigmoid(lower) + interval_term
        grad_upper = -sigmoid(-upper) - interval_term
        grad_thresholds = np.bincount(labels, grad_lower, len(thresholds))
        grad_thresholds += np.bincount(labels + 1, grad_upper, len(thresholds))
        grad_weights = (
            lasso + ridge * weights - features.transposed_times(grad_lower + grad_upper)
        )
        return np.concatenate([grad_weights, np.cumsum(grad_thresholds[-2:0:-1])[::-1]])

    x0 = np.concatenate([np.zeros(n_weights), np.ones(n_thresholds)])
    lower_bound = np.concatenate(
        [np.zeros(n_weights), [-np.inf], np.full(n_thresholds - 1, 1e-3)]
    )
    lr = np.concatenate([np.full(n_weights, 0.05), np.full(n_thresholds, 0.5)])
    weights, deltas = np.split(
        _minimize_adam(gradient, x0, steps, lr, lower_bound), [n_weights]
    )
    return weights, np.cumsum(deltas)


def fit_multinomial(
    features: SparseRows,
    labels: np.ndarray,
    n_classes: int,
    ridge: float,
    steps: int = 120,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression and return per-class weights and intercepts."""
    one_hot = np.arange(n_classes)[:, None] == labels

    def gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:, :-1]
        intercepts = params[:, -1:]
        residuals = (
            softmax(np.array([features.times(w) for w in weights]) + intercepts)
            - one_hot
        )
        grad_weights = (
            np.array([features.transposed_times(r) for r in residuals])
            + ridge * weights
        )
        return np.column_stack([grad_weights, residuals.sum(axis=1)])

    fitted = _minimize_adam(
        gradient, np.zeros((n_classes, features.shape[1] + 1)), steps, 0.3
    )
    return fitted[:, :-1], fitted[:, -1]


def _minimize_adam(
    gradient: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    steps: int,
    lr: np.ndarray | float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero.

    Parameters are clipped to `lower_bound` after each step.
    """
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, steps + 1):
        grad = gradient(params)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(params - lr * (1 - step / steps) * direction, lower_bound)
    return params
