"""Tests that top-k search with pruning matches brute-force scoring of every pair."""

import math

import numpy as np
import pytest

from monthwise.llm import top_k
from monthwise.llm.segment_bounds import MAX_SCORE, BlockSearch, VectorSummary
from monthwise.llm.top_k import search_top_k
from tests.llm.support import table, add_conflicting_columns
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows, element_type="bigint"):
    return table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_matches_brute_force_across_blocks_with_many_ties(spark, metric):
    matrix = np.random.default_rng(1).integers(-2, 3, (450, 10))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    expected = []
    for query in range(0, len(matrix), 2):
        scores = (
            matrix @ matrix[query]
            if metric == "inner_product"
            else ((matrix - matrix[query]) ** 2).sum(axis=1)
        )
        order = np.argsort(
            -scores if metric == "inner_product" else scores, kind="stable"
        )
        expected += [
            (query, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(order[order != query][:4], 1)
        ]
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    assert (
        collect_sorted_rows(
            search_top_k(
                queries_df,
                vectors_df,
                4,
                metric,
                segment_lengths=(6, 2),
                block_components=2000,
            )
        )
        == expected
    )


def test_bounds_prune_most_smooth_vectors_and_keep_top_k():
    random_walks = np.random.default_rng(2).normal(size=(2020, 64)).cumsum(axis=1)
    queries = random_walks[:20]
    candidates = random_walks[20:]
    distances = ((queries[:, None] - candidates) ** 2).sum(axis=2)
    kth_distances = np.sort(distances, axis=1)[:, 4]
    search = BlockSearch(
        VectorSummary.of(queries, (32, 8, 2)),
        VectorSummary.of(candidates, (32, 8, 2)),
        by_distance=True,
    )
    unpruned_pairs = set(
        zip(
            *search.survivors(np.arange(20), np.arange(2000), -kth_distances),
            strict=True,
        )
    )
    assert (
        set(zip(*np.nonzero(distances <= kth_distances[:, None]), strict=True))
        <= unpruned_pairs
    )
    assert len(unpruned_pairs) < 0.01 * distances.size


def test_score_thresholds_skip_most_exact_scoring_for_random_vectors(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(200_020, 64))
    queries, candidates = vectors[:20], vectors[20:]
    scores = queries @ candidates.T
    thresholds = np.sort(scores, axis=1)[:, -6:-4].mean(axis=1)
    scored_counts = []
    original_exact_scores = BlockSearch._exact_scores

    def exact_scores_spy(search, query, candidate):
        scored_counts.append(len(query))
        return original_exact_scores(search, query, candidate)

    monkeypatch.setattr(BlockSearch, "_exact_scores", exact_scores_spy)
    summaries = [
        VectorSummary.of(matrix, (32, 8, 2))
        for matrix in (queries, candidates[:10_000])
    ]
    hits = BlockSearch(*summaries, by_distance=False).best(
        5, np.full(20, -1), thresholds
    )
    expected_indices = np.nonzero(scores[:, :10_000] >= thresholds[:, None])
    assert set(zip(hits.query, hits.candidate, strict=True)) == set(
        zip(*expected_indices, strict=True)
    )
    assert sum(scored_counts) < 0.05 * 20 * 10_000


@pytest.mark.parametrize("component", [1, -(2**40)])
def test_breaks_ties_by_smallest_id_across_waves(spark, component):
    vectors_df = make_vectors_df(
        spark, [(0, [2**40]), *[(vec_id, [component]) for vec_id in range(1, 200)]]
    )
    result_df = search_top_k(
        vectors_df.filter("vec_id = 0"), vectors_df, 6, block_components=5
    )
    assert collect_sorted_rows(result_df.select("rank", "vec_id")) == [
        (rank, rank) for rank in range(1, 7)
    ]


def test_waves_cover_every_block_once_with_capped_size():
    waves = list(top_k._schedule_waves(100_000, first_size=3))
    assert [block for wave in waves for block in wave] == list(range(100_000))
    assert [len(wave) for wave in waves[:3]] == [3, 9, 36]
    assert max(map(len, waves)) == 3 * top_k.MAX_WAVE_FACTOR


def test_handles_invalid_duplicate_and_empty_inputs(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [math.inf]),
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [3.0]),
        (2, []),
        (3, [1.0, 1.0, *[5.0] * 5000]),
        *invalid_rows,
    ]
    vectors_df = add_conflicting_columns(
        make_vectors_df(spark, rows, "float"), "score", "rank", "query_id"
    )
    queries_df = vectors_df.filter("vec_id IN (0, 5, 7)")
    assert collect_sorted_rows(search_top_k(queries_df, vectors_df, 9)) == [
        (0, 1, 3, 3.0),
        (0, 2, 1, 0.5),
        (0, 3, 2, 0.0),
    ]
    assert collect_sorted_rows(
        search_top_k(queries_df, vectors_df, 1, exclude_self=False)
    ) == [(0, 1, 0, 5.0)]
    assert search_top_k(queries_df, vectors_df.limit(0), 1).collect() == []
    assert search_top_k(vectors_df.limit(0), vectors_df, 1).collect() == []


def test_large_integer_scores_are_exact_or_clamped(spark):
    large_value = 2**30 + 1
    vectors_df = make_vectors_df(
        spark,
        [
            (0, [large_value, 1]),
            (1, [large_value, 1]),
            (2, [large_value, 2]),
            (3, [2**40, 0]),
        ],
    )
    expected = [
        (0, 1, 3, MAX_SCORE),
        (0, 2, 2, large_value**2 + 2),
        (0, 3, 1, large_value**2 + 1),
    ]
    assert (
        collect_sorted_rows(
            search_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 3)
        )
        == expected
    )
