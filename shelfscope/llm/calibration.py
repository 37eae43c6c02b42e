"""Probability calibration of raw classifier scores using held-out examples."""

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 100
_RIDGE = 1e-9
_SMOOTHING_FRACTION = 0.1


class LogisticCurve(NamedTuple):
    slope: float
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))


def fit_logistic_curve(scores: np.ndarray, is_positive: np.ndarray) -> LogisticCurve:
    """Fit a logistic curve that predicts ``is_positive`` from ``scores`` (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the fit stays finite even if the classes are
    perfectly separable or one is missing.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])

    def loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        predicted = LogisticCurve(*weights).probability(scores)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - predicted))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return LogisticCurve(*weights.tolist())


class IsotonicCurve(NamedTuple):
    """Piecewise-linear mapping from ``scores`` to ``probabilities``, clamped at both ends."""

    scores: tuple[float, ...]
    probabilities: tuple[float, ...]

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_isotonic_curve(scores: np.ndarray, is_positive: np.ndarray) -> IsotonicCurve:
    """Fit an isotonic regression (Zadrozny and Elkan, 2002), which outliers affect only locally.

    Adjacent violators are pooled until the positive rate increases monotonically. The result is
    blended with a small fraction of the logistic curve to preserve score order within each pool.
    """
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    if not len(unique_scores):
        return IsotonicCurve((0.0,), (0.5,))
    pools = []
    for positives, size in zip(np.bincount(inverse, is_positive), np.bincount(inverse)):
        pool = np.array([positives, size, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, sizes, widths = np.transpose(pools)
    isotonic_probs = np.repeat(positives / sizes, widths.astype(int))
    logistic_probs = fit_logistic_curve(scores, is_positive).probability(unique_scores)
    blended_probs = isotonic_probs + _SMOOTHING_FRACTION * (
        logistic_probs - isotonic_probs
    )
    return IsotonicCurve(tuple(unique_scores.tolist()), tuple(blended_probs.tolist()))
