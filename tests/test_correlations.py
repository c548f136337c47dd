"""Tests for correlation matrices and the top correlated markets search, with pandas as the reference."""

import numpy as np
import pandas as pd
import pytest

from monthwise.models import neighbours
from monthwise.models.neighbours import find_nearest_markets
from monthwise.operators.correlation import correlate_within
from monthwise.plans.correlations import approx_top_correlated_markets
from monthwise.session import create_small_dataframe
from tests.support import group_by_market, run_sql

FIRST_MONTH = 12 * 2010 + 1


def make_random_markets(n_markets: int, seed: int) -> pd.DataFrame:
    """Generate synthetic indices, one column per market, with a common factor, varying date ranges and a few gaps."""
    rng = np.random.default_rng(seed)
    log_returns = rng.normal(0.004, 0.04, (180, n_markets)) + rng.normal(
        0, 0.03, (180, 1)
    )
    levels = 100 * np.exp(log_returns.cumsum(axis=0))
    months = np.arange(180)[:, None]
    end = np.where(rng.random(n_markets) < 0.05, rng.integers(130, 160, n_markets), 180)
    is_observed = (
        (months >= rng.integers(0, 125, n_markets))
        & (months < end)
        & (rng.random(levels.shape) > 0.01)
    )
    return pd.DataFrame(np.where(is_observed, levels, np.nan))


def make_market_arrays_df(spark, markets: pd.DataFrame):
    records = []
    for market, series in markets.items():
        span = series.loc[series.first_valid_index() : series.last_valid_index()]
        values = [None if np.isnan(value) else value for value in span]
        records.append(
            {
                "market_id": market,
                "region": 1,
                "first_month": FIRST_MONTH + span.index[0],
                "values": values,
            }
        )
    return create_small_dataframe(
        spark,
        records,
        "market_id bigint, region int, first_month int, values array<double>",
    )


def compute_correlation_shortfalls(result_df, markets: pd.DataFrame) -> np.ndarray:
    """Return the exact minus the returned correlation at each rank, asserting that everything else is exact."""
    exact_corr = markets.corr(min_periods=12)
    peers_by_market = group_by_market(result_df, order="peer_rank")
    shortfalls = []
    for market in markets:
        candidates = exact_corr[market].drop(market).dropna()
        exact_top = candidates.nlargest(5)
        if exact_top.empty:
            assert market not in peers_by_market
            continue
        peers = peers_by_market[market]
        assert (
            peers.peer_rank.tolist() == list(range(1, len(exact_top) + 1))
            and peers.other_market_id.is_unique
        )
        assert (
            peers.n_months.tolist()
            == markets[markets[market].notna()][peers.other_market_id].count().tolist()
        )
        np.testing.assert_allclose(
            peers.correlation, candidates[peers.other_market_id], rtol=1e-9
        )
        shortfalls += list(exact_top.to_numpy() - peers.correlation.to_numpy())
    return np.array(shortfalls)


@pytest.mark.parametrize("tile_size", [3, 100])
def test_tiled_matrix_contains_each_pair_once(spark, tile_size):
    markets = make_random_markets(20, seed=1)
    matrix = correlate_within(
        make_market_arrays_df(spark, markets), ["region"], "market_id", tile_size
    ).collect()
    assert sorted(row[1:3] for row in matrix) == [
        (a, b) for a in range(20) for b in range(a + 1, 20)
    ]
    expected = markets.corr()
    assert [row.correlation for row in matrix] == pytest.approx(
        [expected[row.member_a][row.member_b] for row in matrix]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_top_correlated_markets_within_tolerance_on_input_tables(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    monthly_pdf = (
        run_sql(data_dir, "monthly_last_value")
        .to_pandas()
        .query("series_name == 'equity_index'")
    )
    markets = monthly_pdf.pivot(
        index="month_end", columns="market_id", values="obs_value"
    )
    assert (
        np.mean(
            compute_correlation_shortfalls(
                approx_top_correlated_markets(spark, data_dir), markets
            )
            <= 0.05
        )
        >= 0.95
    )


def test_search_within_tolerance_with_small_buckets(spark):
    markets = make_random_markets(1200, seed=2)
    result_df = find_nearest_markets(
        make_market_arrays_df(spark, markets), count=5, min_months=12, bucket_size=30
    )
    assert np.mean(compute_correlation_shortfalls(result_df, markets) <= 0.05) >= 0.95


def test_search_within_tolerance_with_many_date_ranges_and_short_histories(spark):
    rng = np.random.default_rng(4)
    months = np.arange(180)[:, None]
    start = rng.integers(0, 166, 900)
    length = np.where(
        rng.random(900) < 0.5, rng.integers(13, 30, 900), rng.integers(30, 180, 900)
    )
    levels = 100 * np.exp(rng.normal(0.004, 0.04, (180, 900)).cumsum(axis=0))
    markets = pd.DataFrame(
        np.where((months >= start) & (months < start + length), levels, np.nan)
    )
    assert (
        len(
            {
                (series.first_valid_index() // 12, series.last_valid_index() // 12)
                for _, series in markets.items()
            }
        )
        > 90
    )
    result_df = find_nearest_markets(
        make_market_arrays_df(spark, markets), count=5, min_months=12, bucket_size=30
    )
    assert np.mean(compute_correlation_shortfalls(result_df, markets) <= 0.05) >= 0.9


def test_fallback_search_compares_only_overlapping_markets(spark, monkeypatch):
    def overlapping_buckets_spy(queries_df, candidates_df, min_months):
        members_df = original_overlapping_buckets(queries_df, candidates_df, min_months)
        compared_groups.extend(
            set(row[2])
            for row in members_df.groupBy("own", "other")
            .agg({"market_id": "collect_set"})
            .collect()
        )
        return members_df

    markets = make_random_markets(30, seed=3)
    markets[28] = markets[29] = markets[0]
    markets[27] = np.where(markets.index < 150, 3.1, markets[27])
    late_markets = pd.DataFrame(
        np.random.default_rng(3).normal(size=(24, 9)), range(175, 199), range(30, 39)
    )
    markets = pd.concat([markets, late_markets], axis=1)
    compared_groups = []
    original_overlapping_buckets = neighbours._overlapping_buckets
    monkeypatch.setattr(neighbours, "_overlapping_buckets", overlapping_buckets_spy)
    result_df = find_nearest_markets(
        make_market_arrays_df(spark, markets), count=5, min_months=12, bucket_size=1
    )
    assert len(compute_correlation_shortfalls(result_df, markets)) == 5 * 39
    assert compared_groups and all(
        max(market_ids) < 30 or min(market_ids) >= 30 for market_ids in compared_groups
    )
