"""Logistic regression and probability calibration on a sample of bounded size.

Spark ML scales every feature to unit variance during training. That lets thousands of rare hashed
n-grams outweigh the frequent, informative ones, so this module fits on unscaled features.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from salestrata.llm.support import arrays

_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Examples:
    """Labelled sparse rows in CSR layout; the entries of row `i` start at `offsets[i]`."""

    labels: np.ndarray
    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    blocks: Sequence[Examples], n_features: int, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the L2-regularised mean log loss."""
    n_examples = sum(len(block.labels) for block in blocks)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2_penalty / 2 * np.square(params[:-1]).sum()
        grad = np.append(l2_penalty * params[:-1], 0)
        for block in blocks:
            margins = arrays.segment_sums(
                params.take(block.features) * block.values, block.offsets
            )
            block_loss, residuals = _log_loss(margins + params[-1], block.labels)
            grad_terms = np.repeat(residuals, np.diff(block.offsets)) * block.values
            loss += block_loss / n_examples
            grad += (
                np.append(
                    np.bincount(block.features, grad_terms, n_features), residuals.sum()
                )
                / n_examples
            )
        return loss, grad

    params = _minimise(objective, n_features + 1)
    return params[:-1], float(params[-1])


def platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds (Platt, 1999).

    Targets are smoothed away from 0 and 1, so separable margins still give finite values.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(params[0] * margins + params[1], targets)
        return loss, np.array([_dot(residuals, margins), residuals.sum()])

    slope, intercept = _minimise(objective, 2).tolist()
    return slope, intercept


def _log_loss(log_odds: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total log loss and its derivative with respect to each row's log-odds."""
    return (
        np.sum(np.logaddexp(0, log_odds) - targets * log_odds),
        logistic(log_odds) - targets,
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Run L-BFGS from the origin on a convex objective that returns its value and gradient."""
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(params)
    for _ in range(_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        if -_dot(step, grad) <= _TOLERANCE * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(step, grad):
            step /= 2
        if _dot(step, trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over past steps and their gradient differences."""
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product in a fixed order, unlike threaded BLAS, so fits are reproducible."""
    return float((left * right).sum())
