"""Brute-force reference implementations of the models, using different algorithms from the library."""

import numpy as np


def ridge_predictions(x, y, new_x, penalty=1.0):
    """Predict with ridge regression, solved as least squares augmented with one row per weight."""
    x_mean = x.mean(axis=0)
    design = np.vstack([x - x_mean, np.sqrt(penalty) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(design, np.append(y - y.mean(), np.zeros(x.shape[1])))[0]
    return y.mean() + (new_x - x_mean) @ weights


def lasso_objective(x, y, weights, intercept, alpha):
    return (
        np.mean((y - x @ weights - intercept) ** 2) / 2 + alpha * np.abs(weights).sum()
    )


def lasso_duality_gap(x, y, weights, intercept, alpha):
    """Return the duality gap, an upper bound on how far the lasso objective is from its minimum."""
    x_centered = x - x.mean(axis=0)
    y_centered = y - y.mean()
    residual = y_centered - x_centered @ weights
    dual = residual * alpha / max(alpha, np.abs(residual @ x_centered).max() / len(y))
    return lasso_objective(x, y, weights, intercept, alpha) - (
        dual @ y_centered - dual @ dual / 2
    ) / len(y)


def svr_objective(x, y, weights, intercept, cost, epsilon):
    return (
        weights @ weights / 2
        + cost * (np.abs(y - x @ weights - intercept) - epsilon).clip(0).sum()
    )


def svr_minimum(x, y, cost, epsilon, n_iter=4000):
    """Return the minimum SVR objective, using the alternating direction method of multipliers (ADMM)."""
    design = np.column_stack([x, np.ones(len(y))])
    rho = 10 * cost / max(y.std(), epsilon)
    penalty = np.diag([*np.ones(x.shape[1]), 0.0])
    update_matrix = np.linalg.solve(penalty / rho + design.T @ design, design.T)
    residual = multiplier = np.zeros(len(y))
    for _ in range(n_iter):
        coefs = update_matrix @ (y - residual + multiplier)
        prox_input = y - design @ coefs + multiplier
        multiplier = np.sign(prox_input) * (np.abs(prox_input) - epsilon).clip(
            0, cost / rho
        )
        residual = prox_input - multiplier
    return svr_objective(x, y, coefs[:-1], coefs[-1], cost, epsilon)


def standardize(train, values):
    std = train.std(axis=0)
    return (values - train.mean(axis=0)) / np.where(std < 1e-9, 1.0, std)


def fit_predict_tree(x, y, weights, max_depth, min_split, min_leaf):
    """Fit a regression tree by recursive exhaustive split search and return its fitted values."""

    def squared_error(mask):
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    fitted = np.full(len(y), np.average(y, weights=weights))
    splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    splits = [left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf]
    if max_depth > 0 and len(y) >= min_split and splits:
        left = min(splits, key=lambda left: squared_error(left) + squared_error(~left))
        for mask in (left, ~left):
            fitted[mask] = fit_predict_tree(
                x[mask], y[mask], weights[mask], max_depth - 1, min_split, min_leaf
            )
    return fitted


def contiguous_folds(n, n_folds=5):
    """Return (train, test) index pairs for unshuffled k-fold cross-validation."""
    return [
        (np.setdiff1d(np.arange(n), test_idx), test_idx)
        for test_idx in np.array_split(np.arange(n), n_folds)
    ]


def expanding_window_folds(n, n_folds):
    """Return (train, test) index pairs for expanding-window cross-validation."""
    size = n // (n_folds + 1)
    return [
        (np.arange(start), np.arange(start, start + size))
        for start in range(n - n_folds * size, n, size)
    ]
