"""Linear models per key: least squares, ridge, lasso and support-vector regression.

A fitted model is a row with an ``intercept`` and an array of ``weights``. Scoring uses a join and a column
expression, with no Python UDF. Examples that are already ``partitioned`` by key are fitted without a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, arrays_zip, col, inline, struct

from monthwise.functions.arrays import dot
from monthwise.functions.numeric import finite_or_null
from monthwise.models.groups import Group, Record, apply_per_group, drop_failed_models
from monthwise.models.solvers.least_squares import (
    lasso_alpha_max,
    lasso,
    lasso_path,
    ordinary,
    ridge,
)
from monthwise.models.solvers.support_vector import support_vector, support_vectors
from monthwise.models.validation import Folds, fold_by_fold, tune
from monthwise.operators.splits import train_rows

LINEAR_SCHEMA = "weights array<double>, intercept double"
RIDGE_PENALTY = 1.0
LASSO_ALPHA = 0.1
LASSO_FOLDS = Folds(5)
# Default lasso regularization path, as multiples of the smallest alpha that sets all weights to zero.
ALPHA_PATH_RATIOS = np.geomspace(1, 1e-3, 100)
SVR_COST, SVR_EPSILON = 0.1, 0.01
SVR_COSTS = (0.1, 1.0, 10.0, 100.0)
SVR_EPSILONS = (0.01, 0.1, 0.2)
SVR_FOLDS = Folds(5, expanding=True)


def fit_least_squares(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit ordinary least squares, using the minimum-norm solution if features are constant or collinear."""
    return _fit_per_group(examples, keys, ordinary)


def fit_ridge(
    examples: DataFrame,
    keys: Sequence[str],
    penalty: float = RIDGE_PENALTY,
    partitioned: bool = False,
) -> DataFrame:
    """Fit ridge regression, minimizing the sum of squared errors plus ``penalty`` times the sum of squared weights."""
    return _fit_per_group(examples, keys, ridge, penalty, partitioned=partitioned)


def fit_lasso(
    examples: DataFrame,
    keys: Sequence[str],
    alpha: float = LASSO_ALPHA,
    partitioned: bool = False,
) -> DataFrame:
    """Fit lasso regression, minimizing half the mean squared error plus ``alpha`` times the L1 norm of the weights."""
    return _fit_per_group(examples, keys, lasso, alpha, partitioned=partitioned)


def fit_svr(
    examples: DataFrame,
    keys: Sequence[str],
    cost: float = SVR_COST,
    epsilon: float = SVR_EPSILON,
) -> DataFrame:
    """Fit linear support-vector regression. The features should be standardized."""
    return _fit_per_group(examples, keys, _fit_svr_or_mean, cost, epsilon)


def tune_lasso(
    examples: DataFrame,
    keys: Sequence[str],
    folds: Folds = LASSO_FOLDS,
    alphas: Sequence[float] | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Cross-validate every ``alpha``, numbered by ``step_no`` from largest to smallest, and refit each key's best.

    If ``alphas`` is omitted, each key gets its own regularization path based on ``ALPHA_PATH_RATIOS``.
    """

    @fold_by_fold
    def predict_grid(
        group: Group, train_mask: np.ndarray, val_mask: np.ndarray
    ) -> Iterator[tuple[Record, np.ndarray]]:
        path = (
            lasso_alpha_max(group.x, group.y) * ALPHA_PATH_RATIOS
            if alphas is None
            else np.sort(alphas)[::-1]
        )
        weights, intercepts = lasso_path(group.x[train_mask], group.y[train_mask], path)
        predictions = weights @ group.x[val_mask].T + intercepts[:, None]
        for step, (alpha, predicted) in enumerate(
            zip(path, predictions, strict=True), start=1
        ):
            yield {"step_no": step, "alpha": alpha}, predicted

    def refit_best(group: Group, best_params: Record) -> Record:
        return linear_record(*lasso(group.x, group.y, best_params["alpha"]))

    schema = f"step_no int, alpha double, {LINEAR_SCHEMA}"
    return tune(
        examples, keys, folds, predict_grid, refit_best, schema, partitioned=partitioned
    )


def tune_svr(
    examples: DataFrame, keys: Sequence[str], folds: Folds = SVR_FOLDS
) -> DataFrame:
    """Cross-validate every combination of ``c_value`` and ``epsilon`` in the grid, and refit each key's best."""

    @fold_by_fold
    def predict_grid(
        group: Group, train_mask: np.ndarray, val_mask: np.ndarray
    ) -> Iterator[tuple[Record, np.ndarray]]:
        x = group.x[train_mask]
        y = group.y[train_mask]
        param_sets = list(product(SVR_COSTS, SVR_EPSILONS))
        fits = (
            support_vectors(x, y, param_sets)
            if x.size
            else [_fit_svr_or_mean(x, y, *params) for params in param_sets]
        )
        for (cost, epsilon), (weights, intercept) in zip(param_sets, fits, strict=True):
            yield {"c_value": cost, "epsilon": epsilon}, group.x[
                val_mask
            ] @ weights + intercept

    def refit_best(group: Group, best_params: Record) -> Record:
        return linear_record(
            *_fit_svr_or_mean(
                group.x, group.y, best_params["c_value"], best_params["epsilon"]
            )
        )

    schema = f"c_value double, epsilon double, {LINEAR_SCHEMA}"
    return tune(examples, keys, folds, predict_grid, refit_best, schema, slow=True)


def linear_record(weights: np.ndarray, intercept: float) -> Record:
    """Convert a solver's result to a record matching ``LINEAR_SCHEMA``."""
    return {"weights": weights, "intercept": intercept}


def linear_prediction(model: Column, features: Column | str = "features") -> Column:
    """Return the prediction of a struct of ``weights`` and ``intercept``, or null if it isn't finite."""
    return dot(
        model.weights,
        features,
        lambda dot_product: finite_or_null(model.intercept + dot_product),
    )


def predict_linear(
    examples: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    name: str = "predicted",
    keep: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join examples to their models, adding the prediction column ``name`` and the model columns in ``keep``.

    With ``how='left'``, examples without a model are retained with a null prediction.
    """
    model_df = drop_failed_models(models).select(
        *keys, *keep, struct("weights", "intercept").alias("_model")
    )
    return (
        examples.join(model_df, list(keys), how)
        .withColumn(name, linear_prediction(col("_model")))
        .drop("_model")
    )


def model_terms(models: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode models with ``feature_names`` into ``term_name`` and ``weight`` rows, including the intercept."""
    names = array_append("feature_names", "intercept")
    weights = array_append("weights", col("intercept"))
    return drop_failed_models(models).select(
        *keep, inline(arrays_zip(names, weights)).alias("term_name", "weight")
    )


def _fit_per_group(
    examples: DataFrame,
    keys: Sequence[str],
    solver: Callable[..., tuple[np.ndarray, float]],
    *params: float,
    partitioned: bool = False,
) -> DataFrame:
    def fit(group: Group) -> Iterator[Record]:
        yield linear_record(*solver(group.x, group.y, *params))

    return apply_per_group(
        train_rows(examples), keys, fit, LINEAR_SCHEMA, partitioned=partitioned
    )


def _fit_svr_or_mean(
    x: np.ndarray, y: np.ndarray, cost: float, epsilon: float
) -> tuple[np.ndarray, float]:
    """Fit SVR. With no features, predict the mean like the other models, not the median that the SVR loss implies."""
    return support_vector(x, y, cost, epsilon) if x.size else ordinary(x, y)
