"""NBSVM: a support vector machine over naive Bayes features (Wang and Manning, 2012).

Each sample is a sorted array of hashed n-gram feature indices. Word features are indexed below ``WORD_FEATURES``,
followed by word shape features. Each group is scaled to unit L2 norm, so that neither document length nor the many
word features outweigh the few shape features.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

WORD_FEATURES = 1 << 20
SHAPE_FEATURES = 1 << 16
FEATURES = WORD_FEATURES + SHAPE_FEATURES

_FOLDS = 3
_MAX_SWEEPS = 200
_TOLERANCE = 0.05


class Hyperplane(NamedTuple):
    """A linear model with a log-count ratio and a weight for each feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, samples: Sequence[np.ndarray]) -> np.ndarray:
        return (
            np.array(
                [
                    _scale_by_ratios(sample, self.ratios) @ self.weights[sample]
                    for sample in samples
                ],
                float,
            )
            + self.bias
        )


class CalibratedModel(NamedTuple):
    """A hyperplane with Platt scaling parameters that convert its margins to probabilities."""

    plane: Hyperplane
    slope: float
    intercept: float

    def probabilities(self, samples: Sequence[np.ndarray]) -> np.ndarray:
        return sigmoid(self.slope * self.plane.margins(samples) + self.intercept)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_calibrated(
    samples: Sequence[np.ndarray], labels: np.ndarray, c: float, seed: int
) -> CalibratedModel:
    """Fit on all samples and calibrate on out-of-fold margins."""
    plane = fit_hyperplane(samples, labels, c, seed)
    minority_count = np.bincount(labels, minlength=2).min()
    if minority_count == 0:
        return CalibratedModel(plane, 0.0, np.inf if labels.all() else -np.inf)
    if minority_count < _FOLDS:
        return CalibratedModel(
            plane, *_fit_logistic_curve(plane.margins(samples), labels)
        )
    indices_by_label = np.argsort(labels, kind="stable")
    margins = np.zeros(len(labels))
    for fold in range(_FOLDS):
        holdout_indices = indices_by_label[fold::_FOLDS]
        train_indices = np.setdiff1d(indices_by_label, holdout_indices)
        fold_model = fit_hyperplane(
            [samples[i] for i in train_indices], labels[train_indices], c, seed
        )
        margins[holdout_indices] = fold_model.margins(
            [samples[i] for i in holdout_indices]
        )
    return CalibratedModel(plane, *_fit_logistic_curve(margins, labels))


def fit_hyperplane(
    samples: Sequence[np.ndarray], labels: np.ndarray, c: float, seed: int
) -> Hyperplane:
    """Scale the binary features by their log-count ratios, then minimise the hinge loss."""
    ratios = log_count_ratios(samples, labels)
    values = [_scale_by_ratios(sample, ratios) for sample in samples]
    return Hyperplane(
        ratios,
        *fit_dual_svm(
            samples, values, 2.0 * labels - 1, c, np.random.default_rng(seed)
        ),
    )


def log_count_ratios(samples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute each feature's log-likelihood ratio of label 1 to label 0, with add-one smoothing."""
    counts = np.ones((2, FEATURES))
    for sample, label in zip(samples, labels, strict=True):
        counts[label][sample] += 1
    likelihoods = counts / counts.sum(axis=1, keepdims=True)
    return np.log(likelihoods[1] / likelihoods[0]).astype(np.float32)


def fit_dual_svm(
    features: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    signs: np.ndarray,
    c: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias minimising ``(|w|^2 + b^2) / 2 + c * sum(hinge)`` by dual coordinate descent.

    Follows Hsieh et al. (2008). Shrinking skips samples beyond the margin and rechecks them once the rest converge.
    """
    weights = np.zeros(FEATURES, np.float32)
    bias = 0.0
    duals = np.zeros(len(signs))
    hessian_diag = [float(row @ row) + 1 for row in values]
    active = all_indices = list(range(len(signs)))
    for _ in range(_MAX_SWEEPS):
        next_active, max_violation = [], 0.0
        for i in rng.permutation(active):
            gradient = signs[i] * (float(values[i] @ weights[features[i]]) + bias) - 1
            if duals[i] == 0 and gradient >= 0:
                continue
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), c) - duals[i]
            duals[i] += step
            weights[features[i]] += step * signs[i] * values[i]
            bias += step * signs[i]
            next_active.append(i)
            max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < _TOLERANCE and active is all_indices:
            break
        active = all_indices if max_violation < _TOLERANCE else next_active
    return weights, float(bias)


def _scale_by_ratios(sample: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[sample]
    shape_start = sample.searchsorted(WORD_FEATURES)
    for group in (values[:shape_start], values[shape_start:]):
        group /= np.sqrt(group @ group) or 1
    return values


def _fit_logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Smoothed targets keep the slope finite when the classes are separable."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(design @ coefficients)
        hessian = (design.T * (fitted * (1 - fitted))) @ design + 0.01 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (fitted - targets))
    return float(coefficients[0]), float(coefficients[1])
