"""Cumulative-link ordinal regression: P(grade >= k) = sigmoid(score - threshold_k)."""

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-8
_BATCH_ROWS = 2048


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_logit(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and ordered thresholds by L2-regularized maximum likelihood.

    ``features`` is a binary matrix. ``labels`` holds each row's zero-based grade index, and every
    index up to the maximum must occur. The loss is convex, and infinite unless the thresholds are
    strictly increasing, so Newton's method with backtracking line search preserves their order.
    """
    n_features = features.shape[1]
    n_thresholds = labels.max()
    # One-hot masks for the thresholds immediately below and above each row's grade.
    lower_mask = labels[:, None] == np.arange(1, n_thresholds + 1)
    upper_mask = labels[:, None] == np.arange(n_thresholds)
    gap_jacobian = upper_mask.astype(float) - lower_mask
    batches = [
        slice(start, start + _BATCH_ROWS)
        for start in range(0, len(labels), _BATCH_ROWS)
    ]

    def compute_margins(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = np.concatenate(
            [features[batch] @ params[:n_features] for batch in batches]
        )
        bounds = np.concatenate([[-np.inf], params[n_features:], [np.inf]])
        return scores - bounds[labels], bounds[labels + 1] - scores

    def compute_loss(params: np.ndarray) -> float:
        if (np.diff(params[n_features:]) <= 0).any():
            return np.inf
        lower, upper = compute_margins(params)
        nll = (
            np.logaddexp(0, -lower)
            + np.logaddexp(0, -upper)
            - np.log(-np.expm1(-lower - upper))
        )
        return nll.sum() + penalty / 2 * params[:n_features] @ params[:n_features]

    def compute_derivatives(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lower, upper = compute_margins(params)
        p_below = sigmoid(-lower)
        p_above = sigmoid(-upper)
        gap_grad = np.exp(-lower - upper) / -np.expm1(-lower - upper)
        curvature = (
            lower_mask * (p_below - p_below**2)[:, None]
            + upper_mask * (p_above - p_above**2)[:, None]
        )
        row_terms = np.column_stack([p_above - p_below, -curvature])
        feature_terms = sum(features[batch].T @ row_terms[batch] for batch in batches)
        sqrt_curvature = np.sqrt(curvature.sum(axis=1, keepdims=True))
        scaled = (features[batch] * sqrt_curvature[batch] for batch in batches)
        weight_hess = sum(rows.T @ rows for rows in scaled) + penalty * np.eye(
            n_features
        )
        threshold_hess = (
            np.diag(curvature.sum(axis=0))
            + (gap_jacobian.T * (gap_grad + gap_grad**2)) @ gap_jacobian
        )
        gradient = np.append(
            feature_terms[:, 0] + penalty * params[:n_features],
            p_below @ lower_mask - p_above @ upper_mask - gap_grad @ gap_jacobian,
        )
        cross_hess = feature_terms[:, 1:]
        return gradient, np.block(
            [[weight_hess, cross_hess], [cross_hess.T, threshold_hess]]
        )

    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    params = np.append(np.zeros(n_features), np.log(label_cdf / (1 - label_cdf)))
    for _ in range(_MAX_ITERATIONS):
        gradient, hessian = compute_derivatives(params)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= _TOLERANCE * len(labels):
            return params[:n_features], params[n_features:]
        current_loss = compute_loss(params)
        while compute_loss(params - step) > current_loss - 1e-4 * gradient @ step:
            step /= 2
        params = params - step
    raise ArithmeticError(
        f"the ordinal regression did not converge in {_MAX_ITERATIONS} steps"
    )
