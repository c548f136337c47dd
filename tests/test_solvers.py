"""Tests for the numerical solvers, checked against brute-force references and optimality certificates."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from monthwise.models.ensembles import (
    ForestParams,
    ensemble_prediction,
    train_boosted,
    train_forest,
)
from monthwise.models.solvers.least_squares import (
    lasso_alpha_max,
    lasso_path,
    ordinary,
    ridge,
)
from monthwise.models.solvers.trees import (
    TreeLimits,
    TreeGrower,
    prune_trees,
    predict_trees,
)
from tests import brute_force

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@st.composite
def degenerate_problems(draw):
    """Generate small problems with ties or widely varying scales, plus constant, duplicate and collinear features."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    n_rows = draw(st.integers(1, 30))
    n_features = draw(st.integers(2, 12))
    x = rng.normal(size=(n_rows, n_features))
    y = rng.normal(size=n_rows)
    if draw(st.booleans()):
        x, y = x.round(), y.round()
    else:
        x *= 10.0 ** rng.integers(-1, 4, n_features)
    return np.column_stack([x, x[:, 0], x[:, 0] - x[:, 1], np.full(n_rows, 0.1)]), y


@deterministic_settings
@given(degenerate_problems())
def test_lasso_path_is_optimal(problem):
    x, y = problem
    alphas = np.geomspace(10, 1e-4, 12)
    for alpha, weights, intercept in zip(
        alphas, *lasso_path(x, y, alphas), strict=True
    ):
        assert (
            brute_force.lasso_duality_gap(x, y, weights, intercept, alpha)
            <= 1e-6 * y.var() + 1e-12
        )
        assert weights[-1] == 0


def make_problem_with_roundoff_at_first_knot():
    x1 = np.array([0.0, 1, 2, -1, 0, 0, -2, -1, 1, 0, 1, 0, -1])
    x2 = np.array([1.0, 1, -1, -1, 1, 0, 0, 2, 1, 1, 0, 0, -1])
    y = np.array([0.0, -1, 1, -2, 1, -1, -1, -1, 0, 0, 0, -1, 0])
    return np.column_stack([x1, x2, x1, x1 - x2, np.full(13, 0.1)]), y


@deterministic_settings
@example(make_problem_with_roundoff_at_first_knot())
@given(degenerate_problems())
def test_lasso_weights_are_zero_at_alpha_max(problem):
    x, y = problem
    assert not lasso_path(x, y, np.array([lasso_alpha_max(x, y)]))[0].any()


def test_lasso_step_does_not_solve_for_every_feature():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 60))
    y = rng.normal(size=40)
    with patch.object(np.linalg, "solve", side_effect=np.linalg.solve) as solve_spy:
        (weights,), (intercept,) = lasso_path(x, y, np.array([0.01]))
    assert max(call.args[1].shape[1] for call in solve_spy.call_args_list) <= 3
    assert brute_force.lasso_duality_gap(x, y, weights, intercept, 0.01) <= 1e-9


def test_lasso_handles_too_many_features_for_full_gram_matrix():
    x = np.random.default_rng(0).normal(size=(30, 200_000))
    y = 3 * x[:, 7]
    (weights,), (intercept,) = lasso_path(x, y, np.array([0.1]))
    assert (
        brute_force.lasso_duality_gap(x, y, weights, intercept, 0.1) <= 1e-9
        and weights.argmax() == 7
    )


@deterministic_settings
@given(degenerate_problems())
def test_least_squares_returns_minimum_norm_solution(problem):
    x, y = problem
    expected = np.linalg.lstsq((x - x.mean(axis=0))[:, :-1], y - y.mean(), rcond=1e-12)[
        0
    ]
    weights, intercept = ordinary(x, y)
    np.testing.assert_allclose(weights, [*expected, 0.0], atol=1e-7)
    assert np.mean(x @ weights + intercept) == pytest.approx(y.mean(), abs=1e-8)


def test_least_squares_ignores_roundoff_in_constant_feature():
    diffs = np.diff(100 + 0.01 * np.arange(21))
    assert np.ptp(diffs) > 0
    assert ordinary(diffs[:, None], np.random.default_rng(0).normal(size=20))[0] == [
        0.0
    ]


@deterministic_settings
@given(degenerate_problems())
def test_ridge_matches_augmented_least_squares(problem):
    x, y = problem
    weights, intercept = ridge(x, y, 1.0)
    np.testing.assert_allclose(
        x @ weights + intercept, brute_force.ridge_predictions(x, y, x), atol=1e-8
    )


@pytest.mark.parametrize(
    "limits",
    [
        TreeLimits(1),
        TreeLimits(3),
        TreeLimits(30),
        TreeLimits(30, 10),
        TreeLimits(4, 2, 4),
    ],
)
@pytest.mark.parametrize("n_rows", [1, 2, 40])
def test_trees_match_recursive_search(limits, n_rows):
    rng = np.random.default_rng(n_rows)
    x = np.column_stack(
        [
            np.ones(n_rows),
            rng.integers(0, 4, (n_rows, 2)),
            rng.normal(size=n_rows).round(1),
        ]
    )
    y = rng.normal(size=n_rows)
    sample_counts = rng.multinomial(n_rows, np.full(n_rows, 1 / n_rows), 4)
    trees = TreeGrower(x, limits).grow(
        np.tile(y, (4, 1)), sample_counts, np.ones((4, 4))
    )
    for predictions, counts in zip(predict_trees(trees, x), sample_counts, strict=True):
        in_bag = counts > 0
        np.testing.assert_allclose(
            predictions[in_bag],
            brute_force.fit_predict_tree(x[in_bag], y[in_bag], counts[in_bag], *limits),
        )


def test_trees_match_recursive_search_on_long_history():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 2)).round(1)
    y = rng.normal(size=1500)
    sample_counts = np.ones(1500, int)
    trees = TreeGrower(x, TreeLimits(3)).grow(
        y[None], sample_counts[None], np.ones((1, 2))
    )
    np.testing.assert_allclose(
        predict_trees(trees, x)[0],
        brute_force.fit_predict_tree(x, y, sample_counts, 3, 2, 1),
    )


def test_trees_take_zero_gain_split_to_fit_xor():
    x = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]])
    y = np.array([0.0, 1, 1, 0])
    trees = TreeGrower(x, TreeLimits()).grow(
        y[None], np.ones((1, 4), int), np.ones((1, 2))
    )
    assert predict_trees(trees, x)[0].tolist() == y.tolist()


@pytest.mark.parametrize(
    "limits", [TreeLimits(3, 2, 1), TreeLimits(0, 10, 2), TreeLimits(10, 5, 4)]
)
@pytest.mark.parametrize(
    ("n_rows", "width"), [(90, 30), (200, 5), (200, 10), (200, 20), (200, 45)]
)
def test_pruned_forest_matches_forest_trained_with_same_limits(limits, n_rows, width):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n_rows, width))
    y = rng.normal(size=n_rows)
    x_test = rng.normal(size=(20, width))
    full_forest = train_forest(x, y, ForestParams(200, min_leaf=limits.min_leaf))
    limited_forest = train_forest(x, y, ForestParams(50, *limits))
    np.testing.assert_array_equal(
        predict_trees(prune_trees(full_forest, limits), x_test)[:50],
        predict_trees(limited_forest, x_test),
    )


def test_forest_reuses_grower_buffers_and_matches_individually_grown_trees():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(100, 200)).round(1)
    targets = np.tile(rng.normal(size=100), (100, 1))
    sample_counts = rng.multinomial(100, np.full(100, 0.01), 100)
    feature_priority = 1 + rng.random((100, 200))
    grower = TreeGrower(x, TreeLimits())
    tracemalloc.start()
    forest = grower.grow(targets, sample_counts, feature_priority)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * np.count_nonzero(sample_counts) * x.shape[1]
    for tree_idx in ([0], [41], [99]):
        single_tree = grower.grow(
            targets[tree_idx], sample_counts[tree_idx], feature_priority[tree_idx]
        )
        np.testing.assert_array_equal(
            predict_trees(forest, x)[tree_idx], predict_trees(single_tree, x)
        )


def test_tree_separates_all_rows_when_node_count_exceeds_narrow_sort_key_range():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(5000, 2))
    y = rng.normal(size=5000)
    trees = TreeGrower(x, TreeLimits()).grow(
        y[None], np.ones((1, 5000), int), np.ones((1, 2))
    )
    np.testing.assert_array_equal(predict_trees(trees, x)[0], y)


def test_boosting_matches_sequential_fitting_and_ignores_held_out_rows():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 4, (30, 3)).astype(float)
    y = rng.normal(size=30)
    train_masks = np.array([np.arange(30) < 24, np.arange(30) >= 6])
    ensemble, predictions = train_boosted(x, y, train_masks)
    np.testing.assert_allclose(ensemble_prediction(ensemble, x), predictions[0])
    expected = np.full(24, y[:24].mean())
    for _ in range(100):
        expected += 0.1 * brute_force.fit_predict_tree(
            x[:24], y[:24] - expected, np.ones(24), 3, 2, 1
        )
    np.testing.assert_allclose(predictions[0, :24], expected, atol=1e-9)


def test_boosting_sorts_root_node_rows_only_once():
    rng = np.random.default_rng(6)
    original_sort = TreeGrower._sort_by_each_feature
    with patch.object(
        TreeGrower, "_sort_by_each_feature", autospec=True, side_effect=original_sort
    ) as sort_spy:
        train_boosted(
            rng.normal(size=(60, 4)), rng.normal(size=60), np.ones((1, 60), bool)
        )
    assert sort_spy.call_count == 1 + 100 * 2
