"""Pooled models, trained on the standardised examples of all markets together.

Each task reads only its own partition. The linear models are solved from aggregates whose size depends only on
the number of features, and the gradient-boosted trees use MLlib.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit

from monthwise.models.ensembles import BOOSTED_DEPTH, BOOSTED_TREES, LEARNING_RATE, SEED
from monthwise.models.groups import as_matrix
from monthwise.models.linear import LASSO_ALPHA, LINEAR_SCHEMA, SVR_COST, SVR_EPSILON
from monthwise.models.solvers.least_squares import lasso_from_moments
from monthwise.operators.splits import train_rows

POOLED_SCHEMA = f"{LINEAR_SCHEMA}, n_train bigint, objective double"
SPLIT_CANDIDATES = 64
BOOSTING_ROWS_PER_TASK = 50_000
MAX_PASSES = 500
# Line search: each SVR iteration evaluates these multiples of the last step and continues from the best.
STEP_LENGTHS = np.array([1.0, 2.0, 4.0])
# The SVR fit has converged when the relative improvement in the objective falls below this tolerance.
MIN_IMPROVEMENT = 5e-5
# Lower bound on a residual's distance to the epsilon-tube boundary when computing its weight.
SMOOTHING = 1e-5


class PooledFit(NamedTuple):
    """A fitted linear model with its training row count and final objective value."""

    weights: list[float]
    intercept: float
    n_train: int
    objective: float


def prepare_pooled_rows(scaled: DataFrame) -> DataFrame:
    """Select the training rows from standardised examples and standardise the label as well."""
    label = (col("label") - col("label_center")) / col("label_spread")
    return train_rows(scaled).select(
        "market_id", "month_start", label.alias("label"), "features"
    )


def fit_pooled_lasso(rows: DataFrame, alpha: float = LASSO_ALPHA) -> PooledFit | None:
    """Fit an exact lasso in a single pass over the rows. Return None if the input is empty."""
    moments = _second_moments(rows)
    if moments is None:
        return None
    n_rows = moments[-2, -2]
    means = moments[-2] / n_rows
    covariance = moments / n_rows - np.outer(means, means)
    weights = lasso_from_moments(
        covariance[:-2, :-2], covariance[-1, :-2], np.array([alpha])
    )[0]
    residual_coefs = np.append(-weights, [0.0, 1.0])
    objective = (
        residual_coefs @ covariance @ residual_coefs / 2 + alpha * np.abs(weights).sum()
    )
    return PooledFit(
        weights.tolist(), float(means @ residual_coefs), int(n_rows), float(objective)
    )


def fit_pooled_svr(
    rows: DataFrame, cost: float = SVR_COST, epsilon: float = SVR_EPSILON
) -> PooledFit | None:
    """Fit a linear SVR by iteratively reweighted least squares. Return None if the input is empty.

    The loss is the mean distance to the two epsilon-tube boundaries, minus epsilon. Each iteration majorises both
    distances with quadratics tangent at the current residuals, then solves the resulting ridge problem for the
    next model. Every iteration scans ``rows``, so it should be materialised or cached.
    """
    moments = _second_moments(rows)
    if moments is None:
        return None
    n_params = len(moments) - 1
    penalty = np.diag(np.append(np.ones(n_params - 1), 0.0))
    candidates = np.linalg.solve(
        penalty + cost * moments[:-1, :-1], cost * moments[-1, :-1]
    )[None]
    prev_objective = np.inf
    for _ in range(MAX_PASSES):
        sums = _sum_over_rows(
            rows,
            lambda z: np.array(
                [_svr_statistics(z, model, epsilon) for model in candidates]
            ),
        )
        sums = cost * sums.reshape(len(candidates), -1)
        objectives = (candidates[:, :-1] ** 2).sum(axis=1) / 2 + sums[:, -1]
        best = objectives.argmin()
        model, objective = candidates[best], objectives[best]
        if prev_objective - objective <= MIN_IMPROVEMENT * objective:
            return PooledFit(
                model[:-1].tolist(),
                float(model[-1]),
                int(moments[-2, -2]),
                float(objective),
            )
        system = sums[best, :-1].reshape(n_params, n_params + 1)
        step = np.linalg.solve(penalty + system[:, :-1], system[:, -1]) - model
        candidates, prev_objective = model + np.outer(STEP_LENGTHS, step), objective
    raise ArithmeticError("the pooled support-vector fit did not converge")


def fit_pooled_boosting(rows: DataFrame) -> GBTRegressionModel | None:
    """Fit gradient-boosted trees on all rows. Return None if the input is empty.

    Every level of every tree triggers a Spark job, so the partition count is based on row count, not core count.
    Rows are sorted within partitions to keep reruns deterministic.
    """
    n_partitions = math.ceil(rows.count() / BOOSTING_ROWS_PER_TASK)
    if n_partitions == 0:
        return None
    sorted_rows = rows.repartition(n_partitions, "market_id").sortWithinPartitions(
        "market_id", "month_start"
    )
    estimator = GBTRegressor(
        maxIter=BOOSTED_TREES,
        maxDepth=BOOSTED_DEPTH,
        # MLlib fits each tree to twice the residual, so halve the step size to get the intended learning rate.
        stepSize=LEARNING_RATE / 2,
        maxBins=SPLIT_CANDIDATES,
        featureSubsetStrategy="all",
        seed=SEED,
    )
    return estimator.fit(
        sorted_rows.select("label", array_to_vector(col("features")).alias("features"))
    )


def predict_pooled_boosting(scaled: DataFrame, model: GBTRegressionModel) -> DataFrame:
    """Score standardised examples, adding ``predicted`` on each market's original scale."""
    scored = model.transform(
        scaled.withColumn("features", array_to_vector(col("features")))
    )
    predicted = col("label_center") + col("label_spread") * col("prediction")
    return scored.withColumn("predicted", predicted).drop("features", "prediction")


def _svr_statistics(z: np.ndarray, model: np.ndarray, epsilon: float) -> np.ndarray:
    """Return the flattened weighted normal equations at ``model``, followed by its total loss."""
    design, label = z[:, :-1], z[:, -1]
    residual = label - design @ model
    upper, lower = (
        0.5 / np.maximum(np.abs(residual - bound), SMOOTHING)
        for bound in (epsilon, -epsilon)
    )
    system = (design.T * (upper + lower)) @ z
    system[:, -1] -= epsilon * (upper - lower) @ design
    return np.append(system, (np.abs(residual) - epsilon).clip(0).sum())


def _second_moments(rows: DataFrame) -> np.ndarray | None:
    sums = _sum_over_rows(rows, lambda z: z.T @ z)
    return sums.reshape(math.isqrt(len(sums)), -1) if len(sums) else None


def _sum_over_rows(
    rows: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``statistic`` over batches with columns ``[features, 1, label]`` and return the flattened result."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            statistic(as_matrix(batch["z"])) for batch in batches if batch.num_rows
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"slot": np.arange(total.size), "part": total.ravel()}
            )

    augmented = rows.select(concat("features", array(lit(1.0), "label")).alias("z"))
    partial_sums = augmented.mapInArrow(sum_partition, "slot bigint, part double")
    totals = partial_sums.groupBy("slot").agg(F.sum("part").alias("total"))
    return totals.toArrow().sort_by("slot")["total"].to_numpy()
