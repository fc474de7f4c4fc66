"""Brute-force reference implementations for verifying the distributed statistics."""

from fractions import Fraction

import numpy as np


def auc(labels, scores) -> float | None:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((diffs > 0).mean() + (diffs == 0).mean() / 2) if diffs.size else None


def standardize(features: np.ndarray, train_features: np.ndarray) -> np.ndarray:
    """Scale by the training mean and sample standard deviation; constant columns become 0."""
    has_variance = np.ptp(train_features, axis=0) > 0
    std = np.where(has_variance, train_features.std(axis=0, ddof=1), np.inf)
    return (features - train_features.mean(axis=0)) / std


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def predict_probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-with_intercept(features) @ coefficients))


def elastic_net_objective(
    features, labels, coefficients, penalty=0.0, l1_share=0.0
) -> float:
    """Return the mean logistic loss plus the elastic-net penalty."""
    logits = with_intercept(features) @ coefficients
    weights = coefficients[1:]
    regularizer = l1_share * np.abs(weights).sum() + (1 - l1_share) / 2 * (
        weights @ weights
    )
    return np.mean(np.logaddexp(0, logits) - labels * logits) + penalty * regularizer


def fit_logistic(features, labels, penalty=0.0, l1_share=0.0) -> np.ndarray:
    """Minimise ``elastic_net_objective`` using reweighted least squares and coordinate descent."""
    design = with_intercept(features)
    coefs = np.zeros(design.shape[1])
    for _ in range(200):
        probabilities = predict_probabilities(features, coefs)
        hessian = (
            (design.T * probabilities * (1 - probabilities)) @ design / len(labels)
        )
        rhs = hessian @ coefs - design.T @ (probabilities - labels) / len(labels)
        previous_coefs = coefs.copy()
        for _ in range(50):
            for j in range(len(coefs)):
                reg_strength = penalty if j else 0.0
                partial_residual = (
                    rhs[j] - hessian[j] @ coefs + hessian[j, j] * coefs[j]
                )
                soft_thresholded = np.sign(partial_residual) * max(
                    abs(partial_residual) - reg_strength * l1_share, 0
                )
                coefs[j] = soft_thresholded / (
                    hessian[j, j] + reg_strength * (1 - l1_share)
                )
        if np.abs(coefs - previous_coefs).max() < 1e-10:
            return coefs
    raise AssertionError("the brute-force fit did not converge")


def fit_isotonic(labels, scores) -> dict[float, Fraction]:
    """Return each distinct score's fitted value using the isotonic regression max-min formula."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    distinct_scores = sorted(set(scores))
    cum_counts = [0, *(int((scores <= score).sum()) for score in distinct_scores)]
    cum_positives = [
        0,
        *(int(labels[scores <= score].sum()) for score in distinct_scores),
    ]
    return {
        score: max(
            min(
                Fraction(
                    cum_positives[b] - cum_positives[a], cum_counts[b] - cum_counts[a]
                )
                for b in range(i + 1, len(cum_counts))
            )
            for a in range(i + 1)
        )
        for i, score in enumerate(distinct_scores)
    }


def is_within_rank_error(
    values: np.ndarray, estimate: float, quantile: float, error: float = 0.001
) -> bool:
    """Check that ``estimate`` is in ``values`` with a rank within tolerance of ``quantile * n``.

    The tolerance is ``error * n + 1``, where ``n`` is the number of values.
    """
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = error * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )
