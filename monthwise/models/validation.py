"""Cross-validate a hyperparameter grid for each key and refit the best model."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from monthwise.models.groups import Group, Record, apply_per_group
from monthwise.operators.splits import contiguous_fold_id, expanding_fold_id

SCORE_SCHEMA = "n_held bigint, cv_mse double, is_best boolean"

# Each parameter set paired with its predictions for one fold's validation rows.
Predictions = Iterable[tuple[Record, np.ndarray]]
# Takes a group and its training and validation masks (one row per fold), and returns each fold's predictions.
Grid = Callable[[Group, np.ndarray, np.ndarray], Iterable[Predictions]]


class Folds(NamedTuple):
    """Contiguous cross-validation folds, each predicted from all other folds or, if expanding, from earlier ones."""

    count: int
    expanding: bool = False

    def assign(self, examples_df: DataFrame) -> DataFrame:
        """Return the training rows with a ``fold`` column, dropping keys with too few rows for this scheme."""
        fold = (
            expanding_fold_id(self.count)
            if self.expanding
            else contiguous_fold_id(self.count)
        )
        return examples_df.withColumn("fold", fold).filter("fold IS NOT NULL")


def tune(
    examples_df: DataFrame,
    keys: Sequence[str],
    folds: Folds,
    grid: Grid,
    refit: Callable[[Group, Record], Record] | None,
    schema: str,
    slow: bool = False,
    partitioned: bool = False,
) -> DataFrame:
    """Return one row per key and parameter set with ``cv_mse``, the unweighted mean of the per-fold MSEs.

    ``is_best`` flags each key's lowest score, with ties broken by grid order. That row also holds the model
    that ``refit`` fits on all training rows. ``schema`` declares both the parameter and model columns. A key's
    rows are shuffled once for all folds, parameter sets and the refit, and a grid can share work between them.
    """
    n_folds, expanding = folds

    def cross_validate(group: Group) -> Iterator[Record]:
        fold_ids = np.arange(1, n_folds + 1)[:, None]
        fold_mses = []
        val_masks = group["fold"] == fold_ids
        train_masks = group["fold"] < fold_ids if expanding else ~val_masks
        for val_mask, fold_predictions in zip(
            val_masks, grid(group, train_masks, val_masks), strict=True
        ):
            param_sets, predictions = zip(*fold_predictions, strict=True)
            fold_mses.append(((predictions - group.y[val_mask]) ** 2).mean(axis=1))
        scores = np.mean(fold_mses, axis=0)
        best_mask = np.arange(len(scores)) == scores.argmin()
        for params, score, is_best in zip(
            param_sets, scores.tolist(), best_mask.tolist(), strict=True
        ):
            model = refit(group, params) if refit and is_best else {}
            yield params | model | {
                "n_held": len(predictions[0]),
                "cv_mse": score,
                "is_best": is_best,
            }

    output_schema = f"{schema}, {SCORE_SCHEMA}"
    return apply_per_group(
        folds.assign(examples_df),
        keys,
        cross_validate,
        output_schema,
        ["fold"],
        slow=slow,
        partitioned=partitioned,
    )


def fold_by_fold(
    predict: Callable[[Group, np.ndarray, np.ndarray], Predictions],
) -> Grid:
    """Build a :data:`Grid` that calls ``predict`` once per fold with that fold's masks."""
    return lambda group, train_masks, val_masks: (
        predict(group, *masks) for masks in zip(train_masks, val_masks, strict=True)
    )


def select_best_models(cv_results_df: DataFrame) -> DataFrame:
    """Select each key's best parameters and refitted model, or its failure, from the output of :func:`tune`."""
    return cv_results_df.filter("is_best OR failure IS NOT NULL").drop(
        "n_held", "is_best"
    )
