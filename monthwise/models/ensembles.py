"""Random forests and gradient-boosted trees per key.

MLlib trains one model per job and holds it in one process. A full-depth forest over all markets would grow with
the data, and one job per market would be too slow, so each market's trees are trained within a single task and
stored in that market's row. An ensemble predicts ``base`` plus ``scale`` times the sum of its trees' predictions.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from monthwise.models.groups import (
    Group,
    Record,
    as_matrix,
    apply_per_group,
    drop_failed_models,
)
from monthwise.models.solvers.least_squares import center_columns
from monthwise.models.solvers.trees import (
    UNLIMITED_DEPTH,
    TreeLimits,
    TreeGrower,
    Trees,
    predict_pruned_trees,
    slice_trees,
    predict_trees,
)
from monthwise.models.validation import Folds, Predictions, tune
from monthwise.operators.skew import spread
from monthwise.operators.splits import train_rows

SEED = 42
ENSEMBLE_SCHEMA = (
    "struct<base: double, scale: double, depth: array<int>, value: array<double>, feature: array<int>, "
    "threshold: array<double>, jump: array<int>>"
)
FOREST_SCHEMA = (
    f"n_trees int, max_depth int, min_split int, min_leaf int, forest {ENSEMBLE_SCHEMA}"
)
# Tie-break order for forests with equal validation scores; smaller values are preferred.
SETTING_PRECEDENCE = ("max_depth", "min_leaf", "min_split", "n_trees")
FOREST_FOLDS = Folds(5, expanding=True)
BOOSTED_TREES = 100
BOOSTED_DEPTH = 3
LEARNING_RATE = 0.1

# Features, labels, and one row mask per training subset.
Problem = tuple[np.ndarray, np.ndarray, np.ndarray]


class ForestParams(NamedTuple):
    """Random forest hyperparameters. A ``max_depth`` of 0 means no limit."""

    n_trees: int
    max_depth: int = UNLIMITED_DEPTH
    min_split: int = 2
    min_leaf: int = 1


class ForestGrid(NamedTuple):
    """Grid search values for each field of :class:`ForestParams`."""

    n_trees: Sequence[int] = (50, 100, 200)
    max_depth: Sequence[int] = (UNLIMITED_DEPTH, 10, 20, 30)
    min_split: Sequence[int] = (2, 5, 10)
    min_leaf: Sequence[int] = (1, 2, 4)


DEFAULT_FOREST = ForestParams(n_trees=50, max_depth=10, min_leaf=4)
DEFAULT_GRID = ForestGrid()


def fit_forest(
    examples: DataFrame, keys: Sequence[str], params: ForestParams = DEFAULT_FOREST
) -> DataFrame:
    """Fit a random forest per key, returning one row with the ``forest`` and its hyperparameters."""

    def fit(group: Group) -> Iterator[Record]:
        yield params._asdict() | {"forest": train_forest(group.x, group.y, params)}

    return apply_per_group(train_rows(examples), keys, fit, FOREST_SCHEMA)


def tune_forest(
    examples: DataFrame,
    keys: Sequence[str],
    param_grid: ForestGrid = DEFAULT_GRID,
    folds: Folds = FOREST_FOLDS,
    refit: bool = True,
) -> DataFrame:
    """Cross-validate every combination in the grid and, if ``refit`` is set, train each key's best ``forest``.

    Only the largest, full-depth forest is trained for each leaf size. Smaller forests are prefixes of it, and
    pruning gives the other depths and split sizes, so 3 fits cover the 108 default combinations.
    """

    def predict_grid(
        group: Group, train_masks: np.ndarray, val_masks: np.ndarray
    ) -> list[Predictions]:
        return forest_grid_predictions(
            group.x, group.y, train_masks, val_masks, param_grid
        )

    def refit_best(group: Group, best_params: Record) -> Record:
        return {"forest": train_forest(group.x, group.y, ForestParams(**best_params))}

    return tune(
        examples,
        keys,
        folds,
        predict_grid,
        refit_best if refit else None,
        FOREST_SCHEMA,
        slow=True,
    )


def predict_ensembles(
    examples: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, str],
) -> DataFrame:
    """Score the examples that have a model, replacing ``features`` with prediction columns.

    ``outputs`` maps each ensemble column in ``models`` to its prediction column name. Examples and models
    are cogrouped because a join would copy the trees into every row.
    """
    passthrough_schema = examples.drop("features").schema
    schema = StructType(
        [
            *passthrough_schema,
            *(StructField(name, DoubleType()) for name in outputs.values()),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def predict(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not rows.num_rows or not model.num_rows:
            return arrow_schema.empty_table()
        x = as_matrix(rows["features"])
        predictions = [
            ensemble_prediction(_struct_to_record(model[column][0]), x)
            for column in outputs
        ]
        return pa.table(
            [*rows.select(passthrough_schema.names).columns, *predictions],
            schema=arrow_schema,
        )

    grouped_models = spread(
        drop_failed_models(models).select(*keys, *outputs), keys
    ).groupBy(*keys)
    return (
        spread(examples, keys)
        .groupBy(*keys)
        .cogroup(grouped_models)
        .applyInArrow(predict, schema)
    )


def train_forest(x: np.ndarray, y: np.ndarray, params: ForestParams) -> Record:
    """Train a forest that averages trees fitted on bootstrap samples. With no features, it predicts the mean.

    A smaller forest is a prefix of a larger one.
    """
    return train_forests(x, y, np.ones((1, len(y)), bool), params)[0]


def train_forests(
    x: np.ndarray,
    y: np.ndarray,
    subsets: np.ndarray,
    params: ForestParams,
    predict_masks: np.ndarray | None = None,
) -> list[Record]:
    """Train one forest per row subset in a single batch, equivalent to calling :func:`train_forest` on each.

    With ``predict_masks``, each forest can predict only the selected rows, and omits branches they don't reach.
    """
    n_trees, *limits = params
    tree_masks = (
        None if predict_masks is None else predict_masks.repeat(n_trees, axis=0)
    )
    trees = TreeGrower(x, TreeLimits(*limits)).grow(
        *_bootstrap(y, subsets, n_trees, x.shape[1]), only_for=tree_masks
    )
    return _split_forests_by_subset(trees, x, y, subsets, n_trees)


def forest_grid_predictions(
    x: np.ndarray,
    y: np.ndarray,
    train_masks: np.ndarray,
    val_masks: np.ndarray,
    param_grid: ForestGrid,
) -> list[Predictions]:
    """Return each parameter combination with its validation predictions, per fold. Masks have one row per fold."""
    max_trees = max(param_grid.n_trees)
    tree_counts = np.array(param_grid.n_trees)
    samples = _bootstrap(y, train_masks, max_trees, x.shape[1])
    trees = None
    predicted = {}
    for min_leaf in sorted(param_grid.min_leaf):
        trees = TreeGrower(x, TreeLimits(min_leaf=min_leaf)).grow(*samples, guide=trees)
        all_limits = [
            TreeLimits(*pair, min_leaf)
            for pair in product(param_grid.max_depth, param_grid.min_split)
        ]
        for fold, forest in enumerate(
            _split_forests_by_subset(trees, x, y, train_masks, max_trees)
        ):
            for limits, values in zip(
                all_limits,
                predict_pruned_trees(forest, x[val_masks[fold]], all_limits),
                strict=True,
            ):
                predicted[fold, limits] = (
                    forest["base"]
                    + values.cumsum(axis=0)[tree_counts - 1] / tree_counts[:, None]
                )
    combinations = product(
        param_grid.max_depth, param_grid.min_leaf, param_grid.min_split
    )
    all_limits = [
        TreeLimits(max_depth, min_split, min_leaf)
        for max_depth, min_leaf, min_split in combinations
    ]
    param_sets = [
        {"n_trees": n_trees} | limits._asdict()
        for limits in all_limits
        for n_trees in param_grid.n_trees
    ]
    return [
        zip(
            param_sets,
            np.concatenate([predicted[fold, limits] for limits in all_limits]),
            strict=True,
        )
        for fold in range(len(train_masks))
    ]


def train_boosted(
    x: np.ndarray, y: np.ndarray, subsets: np.ndarray, min_leaf: int = 1
) -> tuple[Record, np.ndarray]:
    """Train gradient-boosted trees with squared loss on each row subset in a single batch.

    Returns the first subset's ensemble, and every subset's predictions for all rows.
    """
    return train_boosted_batch([(x, y, subsets)], min_leaf)[0]


def train_boosted_batch(
    problems: Sequence[Problem], min_leaf: int = 1
) -> list[tuple[Record, np.ndarray]]:
    """Batched version of :func:`train_boosted` for problems with the same number of features.

    Boosting rounds are sequential, and for a single problem the overhead of a round exceeds its compute time.
    """
    xs, ys, all_subsets = zip(*problems, strict=True)
    x = np.concatenate(xs)
    y = np.concatenate(ys)
    offsets = accumulate(map(len, ys[:-1]), initial=0)
    samples = [
        start + np.flatnonzero(mask)
        for start, masks in zip(offsets, all_subsets, strict=True)
        for mask in masks
    ]
    base_scores = np.array([center_columns(y[rows])[1] for rows in samples])
    # Zero-gain splits are decided by rounding, so a sample's precision must not depend on other problems' rows.
    headroom_bits = np.array(
        [len(subset).bit_length() for subsets in all_subsets for subset in subsets]
    )
    feature_priorities = 1 + np.random.default_rng(SEED).random(
        (BOOSTED_TREES, x.shape[1])
    )
    grower = TreeGrower(x, TreeLimits(BOOSTED_DEPTH, min_leaf=min_leaf))
    results = []
    all_trees = grower.boost(
        y, samples, base_scores, headroom_bits, feature_priorities, LEARNING_RATE
    )
    for problem_x, (start, stop) in zip(
        xs, pairwise(accumulate(map(len, all_subsets), initial=0)), strict=True
    ):
        trees = slice_trees(all_trees, start, stop - start)
        predicted = base_scores[start:stop, None].repeat(len(problem_x), axis=1)
        for update in LEARNING_RATE * predict_trees(trees, problem_x).reshape(
            BOOSTED_TREES, *predicted.shape
        ):
            predicted += update
        results.append(
            (
                slice_trees(trees, 0, 1)
                | {"base": base_scores[start], "scale": LEARNING_RATE},
                predicted,
            )
        )
    return results


def ensemble_prediction(ensemble: Record, x: np.ndarray) -> np.ndarray:
    """Return the prediction of a forest or boosted model for each row."""
    return ensemble["base"] + ensemble["scale"] * predict_trees(ensemble, x).sum(axis=0)


def _bootstrap(
    y: np.ndarray, subsets: np.ndarray, n_trees: int, n_features: int
) -> tuple[np.ndarray, ...]:
    """Return the targets, bootstrap counts and feature priorities for each subset's trees.

    Sampling within a subset is independent of the rows outside it.
    """
    targets, counts = (
        np.zeros((len(subsets), n_trees, len(y)), dtype) for dtype in (float, int)
    )
    for mask, n_rows, subset_targets, subset_counts in zip(
        subsets, subsets.sum(axis=1), targets, counts, strict=True
    ):
        row_rng, feature_rng = np.random.default_rng(SEED).spawn(2)
        subset_counts[:, mask] = row_rng.multinomial(
            n_rows, np.full(n_rows, 1 / n_rows), size=n_trees
        )
        subset_targets[:, mask] = center_columns(y[mask])[0]
    feature_priorities = 1 + feature_rng.random((n_trees, n_features))
    return (
        targets.reshape(-1, len(y)),
        counts.reshape(-1, len(y)),
        np.tile(feature_priorities, (len(subsets), 1)),
    )


def _split_forests_by_subset(
    trees: Trees, x: np.ndarray, y: np.ndarray, subsets: np.ndarray, n_trees: int
) -> list[Record]:
    scale = 1 / n_trees if x.size else 0.0
    return [
        slice_trees(trees, i * n_trees, n_trees)
        | {"base": center_columns(y[subset])[1], "scale": scale}
        for i, subset in enumerate(subsets)
    ]


def _struct_to_record(struct: pa.StructScalar) -> Record:
    return {
        name: (
            field.values.to_numpy()
            if isinstance(field, pa.ListScalar)
            else field.as_py()
        )
        for name, field in struct.items()
    }
