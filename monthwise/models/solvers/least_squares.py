"""Ordinary least squares, ridge and lasso regression with an unpenalised intercept.

Features are unscaled, ranging from fractions to hundreds of thousands, and some are constant or perfectly
collinear. All three solvers are direct, so this neither slows them down nor requires a convergence tolerance.
"""

import math
from collections.abc import Callable

import numpy as np

# A feature is treated as constant if it varies by less than this fraction of its mean, e.g. crawling-peg increments.
CONSTANT_TOLERANCE = 1e-10
# A direction is treated as collinear if it retains less than this fraction of the features' scale or variance.
COLLINEARITY_TOLERANCE = 1e-11
# A covariance below this fraction of the largest is round-off error, and acting on it would make the solver cycle.
ROUNDOFF_TOLERANCE = 1e-13


def center_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred columns and their means. Constant columns become exact zeros."""
    mean = values[0] + (values - values[0]).mean(axis=0)
    return values - mean, mean


def ordinary(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the OLS weights and intercept, choosing the minimum-norm weights if the solution is not unique."""
    (x, x_mean), (y, y_mean) = center_columns(x), center_columns(y)
    weights = np.zeros(x.shape[1])
    is_varying = np.abs(x).max(axis=0) > CONSTANT_TOLERANCE * np.abs(x_mean)
    if is_varying.any():
        # Determine the rank on unit-norm columns, but minimise the solution's norm in the original feature units.
        norms = np.linalg.norm(x[:, is_varying], axis=0)
        q, r = np.linalg.qr(x[:, is_varying] / norms)
        u, s, vt = np.linalg.svd(r)
        rank = np.count_nonzero(s > COLLINEARITY_TOLERANCE * s[0])
        solution = (y @ q @ u[:, :rank] / s[:rank]) @ vt[:rank] / norms
        null_space = np.linalg.qr((vt[rank:] / norms).T).Q
        weights[is_varying] = solution - null_space @ (solution @ null_space)
    return weights, y_mean - x_mean @ weights


def ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Minimise the sum of squared errors plus ``penalty`` times the squared L2 norm of the weights."""
    (x, x_mean), (y, y_mean) = center_columns(x), center_columns(y)
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    weights = (y @ u * s / (s**2 + penalty)) @ vt
    return weights, y_mean - x_mean @ weights


def lasso_alpha_max(x: np.ndarray, y: np.ndarray) -> float:
    """Return the smallest lasso penalty at which all weights are zero."""
    return np.abs(center_columns(y)[0] @ center_columns(x)[0]).max(initial=0.0) / len(y)


def lasso(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    """Minimise half the mean squared error plus ``alpha`` times the L1 norm of the weights."""
    weights, intercepts = lasso_path(x, y, np.array([alpha]))
    return weights[0], intercepts[0]


def lasso_path(
    x: np.ndarray, y: np.ndarray, alphas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lasso weights (one row per alpha) and intercepts for descending ``alphas``."""
    (x, x_mean), (y, y_mean) = center_columns(x), center_columns(y)
    weights = _solve_lasso_path(
        np.square(x).mean(axis=0),
        lambda j: x[:, j] @ x / len(y),
        y @ x / len(y),
        alphas,
    )
    return weights, y_mean - weights @ x_mean


def lasso_from_moments(
    covariance: np.ndarray, label_cov: np.ndarray, alphas: np.ndarray
) -> np.ndarray:
    """Compute the lasso weights for descending ``alphas`` from the feature and feature-label covariances."""
    return _solve_lasso_path(
        np.diag(covariance), lambda j: covariance[j], label_cov, alphas
    )


def _solve_lasso_path(
    variances: np.ndarray,
    get_cov_row: Callable[[int], np.ndarray],
    label_cov: np.ndarray,
    alphas: np.ndarray,
) -> np.ndarray:
    """Solve the lasso path, fetching covariances only for features that enter the model to avoid a full matrix.

    The weights are piecewise linear in alpha, with knots where a feature enters or leaves the active set, so the
    exact path takes one small linear solve per knot (Osborne, Presnell and Turlach, 2000).
    """
    std = np.sqrt(variances.clip(0))
    inv_std = 1 / np.where(std > 0, std, 1.0)
    scaled_cov = label_cov * inv_std
    is_varying = std > 0
    noise_floor = ROUNDOFF_TOLERANCE * np.abs(scaled_cov).max(initial=0.0)
    min_slack = 1e-15 * inv_std
    # Right-hand sides: scaled label covariances, signed penalties of the active set, and an entering-feature indicator.
    rhs = np.column_stack([scaled_cov, np.zeros((len(scaled_cov), 2))])
    signed_penalty, is_new = rhs[:, 1], rhs[:, 2]
    corr_cache = np.empty((0, len(scaled_cov)))
    cache_idx = np.full(len(scaled_cov), -1)
    path = np.zeros((len(alphas), len(scaled_cov)))
    active = np.empty(0, int)
    active_corr = corr_cache
    solution = np.empty((0, 3))
    current_alpha, n_done = np.inf, 0
    for _ in range(200 * (len(scaled_cov) + 1)):
        if solution is not None:
            # Active weights are base - alpha * slope. A feature enters when its residual covariance hits its penalty.
            base = solution[:, 0]
            slope = solution[:, 1]
            signs = np.sign(signed_penalty[active])
            residual_cov = scaled_cov - base @ active_corr
            abs_cov = np.abs(residual_cov)
            slack = np.maximum(
                inv_std - np.sign(residual_cov) * (slope @ active_corr), min_slack
            )
            knots = np.where(is_varying & (abs_cov > noise_floor), abs_cov / slack, 0.0)
            is_shrinking = np.maximum(signs * base, signs * slope) < 0
            knots[active] = np.divide(
                base, slope, out=np.zeros(len(active)), where=is_shrinking
            )
            knots = np.minimum(knots, current_alpha)
        current_alpha = knots.max(initial=0.0)

        if (n_reached := np.count_nonzero(alphas >= current_alpha)) > n_done:
            weights = base - np.outer(alphas[n_done:n_reached], slope)
            # At the alpha where a feature enters or leaves, the two terms cancel up to round-off error.
            path[n_done:n_reached, active] = np.where(
                np.abs(weights) > ROUNDOFF_TOLERANCE * np.abs(base), weights, 0.0
            )
        if n_reached == len(alphas):
            path[alphas >= np.abs(label_cov).max(initial=0.0)] = 0.0
            return path * inv_std
        n_done, feature = n_reached, knots.argmax()
        if cache_idx[feature] < 0:
            cache_idx[feature] = len(corr_cache)
            corr_cache = np.concatenate(
                [corr_cache, [get_cov_row(feature) * (inv_std[feature] * inv_std)]]
            )
        enters = not signed_penalty[feature]
        signed_penalty[feature], is_new[feature] = (
            enters * math.copysign(inv_std[feature], residual_cov[feature]),
            1.0,
        )
        (trial_active,) = signed_penalty.nonzero()
        trial_corr = corr_cache.take(cache_idx[trial_active], 0)
        solution = _solve_if_independent(
            trial_corr.take(trial_active, 1), rhs.take(trial_active, 0), enters
        )
        is_new[feature] = 0.0
        if solution is None:
            signed_penalty[feature] = knots[feature] = 0.0
        else:
            active, active_corr = trial_active, trial_corr
    raise ArithmeticError("the lasso path did not reach its smallest penalty")


def _solve_if_independent(
    correlations: np.ndarray, rhs: np.ndarray, has_new_feature: bool
) -> np.ndarray | None:
    """Solve the system, or return None if the feature flagged in the last ``rhs`` column is collinear with the rest.

    That feature's entry in the last solution column is its variance inflation factor, ``1 / (1 - R**2)``.
    """
    if not has_new_feature:
        return np.linalg.solve(correlations, rhs)
    try:
        solution = np.linalg.solve(correlations, rhs)
    except np.linalg.LinAlgError:
        return None
    return (
        solution
        if 0 < solution[:, -1] @ rhs[:, -1] < 1 / COLLINEARITY_TOLERANCE
        else None
    )
