"""Tests that sharing computation across folds or hyperparameters gives the same models as independent fits."""

from unittest.mock import patch

import numpy as np
import pytest
from monthwise.models.ensembles import (
    ForestGrid,
    ForestParams,
    ensemble_prediction,
    forest_grid_predictions,
    train_forest,
    train_forests,
)
from monthwise.models.solvers import split_search
from monthwise.models.solvers.split_search import BatchedSplitSearch
from monthwise.models.solvers.trees import TreeLimits, TreeGrower, predict_trees
from tests import brute_force


def make_problem_with_ties(n_rows, n_features):
    rng = np.random.default_rng(n_rows)
    x = rng.normal(size=(n_rows, n_features)).round(1)
    x[:, ::3] = x[:, ::3].round()
    return x, rng.normal(size=n_rows)


def spy_on(target, method_name):
    return patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


@pytest.mark.parametrize(
    ("n_rows", "width"), [(30, 70), (255, 3), (256, 3), (362, 2), (363, 2), (1500, 2)]
)
def test_bootstrap_trees_match_recursive_search_at_every_integer_width(n_rows, width):
    x, y = make_problem_with_ties(n_rows, width)
    sample_counts = np.random.default_rng(0).multinomial(
        n_rows, np.full(n_rows, 1 / n_rows)
    )
    trees = TreeGrower(x, TreeLimits(4)).grow(
        y[None], sample_counts[None], np.ones((1, width))
    )
    in_bag = sample_counts > 0
    expected = brute_force.fit_predict_tree(
        x[in_bag], y[in_bag], sample_counts[in_bag], 4, 2, 1
    )
    np.testing.assert_allclose(predict_trees(trees, x)[0, in_bag], expected)


@pytest.mark.parametrize("jitter", [0.0, 1e-11, 1.0])
@pytest.mark.parametrize("width", [12, 127, 128, 255, 256])
def test_target_order_fast_path_reduces_searches_without_changing_predictions(
    width, jitter
):
    x, y = make_problem_with_ties(40, width)
    y = y.round() + jitter * y
    x_test = make_problem_with_ties(99, width)[0]
    search_counts = []
    predictions = []
    for min_width in (width, width + 1):
        with patch.object(split_search, "IDEAL_MIN_WIDTH", min_width), spy_on(
            BatchedSplitSearch, "_search"
        ) as search_spy:
            predictions.append(
                predict_trees(train_forest(x, y, ForestParams(100)), x_test)
            )
        search_counts.append(
            sum(len(call.args[3]) for call in search_spy.call_args_list)
        )
    assert search_counts[0] < search_counts[1]
    np.testing.assert_array_equal(*predictions)


@pytest.mark.parametrize(("width", "min_leaf"), [(1, 1), (3, 4), (15, 1)])
def test_rows_with_identical_features_share_a_leaf(width, min_leaf):
    x = np.tile(make_problem_with_ties(12, width)[0], (4, 1))
    y = make_problem_with_ties(48, 1)[1]
    sample_counts = np.random.default_rng(0).multinomial(48, np.full(48, 1 / 48), 5)
    trees = TreeGrower(x, TreeLimits(min_leaf=min_leaf)).grow(
        np.tile(y, (5, 1)), sample_counts, np.ones((5, width))
    )
    for predictions, counts, in_bag in zip(
        predict_trees(trees, x), sample_counts, sample_counts > 0, strict=True
    ):
        expected = brute_force.fit_predict_tree(
            x[in_bag], y[in_bag], counts[in_bag], 99, 2, min_leaf
        )
        np.testing.assert_allclose(predictions[in_bag], expected)


@pytest.mark.parametrize("min_leaf", [1, 3])
def test_sample_without_duplicates_grows_same_tree_standalone_and_in_forest(min_leaf):
    x, y = make_problem_with_ties(60, 9)
    sample_counts = np.array([np.ones(60, int), np.arange(60) % 3])
    targets = np.tile(y.round(), (2, 1))
    grower = TreeGrower(x, TreeLimits(min_leaf=min_leaf))
    feature_priority = 1 + np.tile(np.arange(9) % 2, (2, 1))
    single_tree, forest = (
        grower.grow(
            targets[:n_trees], sample_counts[:n_trees], feature_priority[:n_trees]
        )
        for n_trees in (1, 2)
    )
    x_test = make_problem_with_ties(200, 9)[0]
    np.testing.assert_array_equal(
        predict_trees(single_tree, x_test)[0], predict_trees(forest, x_test)[0]
    )


@pytest.mark.parametrize("width", [2, 20])
def test_forest_grid_predictions_match_independent_fits(width):
    (x, y), fold_ids, val_folds = (
        make_problem_with_ties(90, width),
        np.arange(90) // 30,
        np.array([[1], [2]]),
    )
    train_masks = fold_ids < val_folds
    val_masks = fold_ids == val_folds
    grid = ForestGrid((9, 4), (0, 3), (2, 7, 300), (4, 1, 2))
    fold_predictions = forest_grid_predictions(x, y, train_masks, val_masks, grid)
    for train_mask, val_mask, predictions in zip(
        train_masks, val_masks, map(list, fold_predictions), strict=True
    ):
        assert len(predictions) == 36
        for params, y_pred in predictions:
            standalone_forest = train_forest(
                x[train_mask], y[train_mask], ForestParams(**params)
            )
            np.testing.assert_allclose(
                y_pred, ensemble_prediction(standalone_forest, x[val_mask]), atol=1e-13
            )


def test_forest_grid_reuses_splits_valid_for_larger_min_leaf():
    (x, noise), train_masks = make_problem_with_ties(150, 6), np.arange(150)[None] < 120
    y = x.sum(axis=1) + 0.1 * noise
    with spy_on(BatchedSplitSearch, "best_splits") as shared_spy:
        forest_grid_predictions(
            x, y, train_masks, ~train_masks, ForestGrid(n_trees=[20])
        )
    with spy_on(BatchedSplitSearch, "best_splits") as standalone_spy:
        for min_leaf in ForestGrid().min_leaf:
            train_forests(x, y, train_masks, ForestParams(20, min_leaf=min_leaf))
    n_shared, n_standalone = (
        sum(len(call.args[2]) for call in spy.call_args_list)
        for spy in (shared_spy, standalone_spy)
    )
    assert n_shared < 0.7 * n_standalone


def test_held_out_row_count_does_not_affect_zero_gain_splits():
    rng = np.random.default_rng(0)
    params = ForestParams(1000)
    x = rng.integers(0, 2, (130, 6)).astype(float)
    y = rng.integers(0, 2, 130).astype(float)
    (masked_forest,) = train_forests(x, y, np.arange(130)[None] < 120, params)
    standalone_forest = train_forest(x[:120], y[:120], params)
    np.testing.assert_array_equal(
        predict_trees(masked_forest, x), predict_trees(standalone_forest, x)
    )
    np.testing.assert_array_equal(masked_forest["size"], standalone_forest["size"])
