"""Tests for operators on small DataFrames, forcing the partitioning that large inputs would trigger."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from monthwise.functions.dates import is_in_date_range
from monthwise.operators import skew
from monthwise.operators.align import align_long
from monthwise.operators.long_series import LongSeries, exact_quantiles
from monthwise.operators.splits import contiguous_fold_id, expanding_fold_id, train_size
from monthwise.operators.windows import add_lag_and_rolling_features
from monthwise.plans import price_bars
from monthwise.sources.tables import table_path
from tests import brute_force
from tests.support import month, collect_sorted_rows


@pytest.fixture(scope="module")
def ticks():
    """Return a long series with gaps spanning several blocks, an all-NaN series and a single-row series."""
    values = np.random.default_rng(0).integers(0, 25, 150).astype(float)
    values[:20] = values[60:100] = values[-3:] = np.nan
    keys = ["long"] * 150 + ["blank"] * 5 + ["lone"]
    return pd.DataFrame(
        {"key": keys, "at": range(156), "value": [*values, *[np.nan] * 5, 7.0]}
    )


@pytest.fixture(scope="module", params=[1, 9, 1000])
def blocks(request, spark, ticks):
    series = LongSeries.cut(
        spark.createDataFrame(ticks).replace(np.nan, None), ["key"], "at", request.param
    )
    assert (
        series.rows.groupBy("_block").count().agg(F.max("count")).first()[0]
        <= request.param
    )
    return series


def to_sorted_pandas(df):
    return df.toPandas().sort_values("at", ignore_index=True)


def test_row_numbers_continue_across_blocks(blocks, ticks):
    numbered_pdf = to_sorted_pandas(blocks.numbered())
    assert (
        numbered_pdf.row_no.tolist() == (ticks.groupby("key").cumcount() + 1).tolist()
    )
    assert (
        numbered_pdf.n_rows.tolist()
        == ticks.groupby("key").key.transform("size").tolist()
    )


def test_fills_nulls_across_blocks(blocks, ticks):
    expected = ticks.groupby("key").value.transform(
        lambda values: values.ffill().bfill()
    )
    np.testing.assert_array_equal(
        to_sorted_pandas(blocks.filled("value", "filled")).filled, expected
    )


def test_computes_lags_across_blocks(blocks, ticks):
    lagged_pdf = to_sorted_pandas(blocks.lagged("value", 12))
    for lag in range(1, 13):
        np.testing.assert_array_equal(
            lagged_pdf[f"lag_{lag}"], ticks.groupby("key").value.shift(lag)
        )


@pytest.mark.parametrize("block_size", [1, 7, 40])
def test_exact_quantiles(spark, ticks, block_size):
    probabilities = {"least": 0.0, "q1": 0.25, "odd": 0.613, "greatest": 1.0}
    result_df = exact_quantiles(
        spark.createDataFrame(ticks.dropna()),
        ["key"],
        "value",
        probabilities,
        block_size,
    )
    expected = (
        ticks.dropna()
        .groupby("key")
        .value.quantile(list(probabilities.values()))
        .unstack()
    )
    np.testing.assert_allclose(
        result_df.toPandas().set_index("key").sort_index(), expected
    )


@pytest.mark.parametrize(("n_slots", "most_kept"), [(4, 299), (skew.FILTER_SLOTS, 6)])
def test_prefilter_keeps_each_matching_row_once_regardless_of_slot_count(
    spark, monkeypatch, n_slots, most_kept
):
    monkeypatch.setattr(skew, "FILTER_SLOTS", n_slots)
    df = spark.range(300).selectExpr("id", "id % 100 AS key")
    retained_ids = [
        row.id
        for row in skew.prefilter_by_key_hash(
            df, "key", spark.range(6).selectExpr("id % 2 AS key")
        ).collect()
    ]
    assert {0, 1, 100, 101, 200, 201} <= set(retained_ids) and len(retained_ids) == len(
        set(retained_ids)
    ) <= most_kept


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 100 THEN 0 WHEN id < 280 THEN id % 7 END AS key"
    )
    lookup_df = spark.range(12).selectExpr("id % 4 AS key", "id AS detail")
    joined_df = skew.salted_join(
        skewed_df, lookup_df, "key", xxhash64("id"), rows_per_lane=5, how=how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_fold_ids_and_train_size_match_reference_for_each_row_count(spark):
    sizes_df = spark.range(1, 100).withColumnRenamed("id", "n_train")
    df = sizes_df.withColumn("row_no", explode(sequence(lit(1), col("n_train") + 1)))
    columns = {
        "block": contiguous_fold_id(5),
        "step": expanding_fold_id(3),
        "share": train_size(col("n_train"), 0.7),
    }
    for n, group in (
        df.withColumns(columns).toPandas().sort_values("row_no").groupby("n_train")
    ):
        contiguous_ids, expanding_ids = np.full((2, n + 1), np.nan)
        for fold, (_, val_idx) in enumerate(
            brute_force.contiguous_folds(n) if n >= 5 else [], start=1
        ):
            contiguous_ids[val_idx] = fold
        for fold, (train_idx, val_idx) in enumerate(
            brute_force.expanding_window_folds(n, 3) if n >= 4 else [], start=1
        ):
            expanding_ids[train_idx], expanding_ids[val_idx] = (
                np.nan_to_num(expanding_ids[train_idx]),
                fold,
            )
        np.testing.assert_array_equal(
            group[["block", "step"]].T, [contiguous_ids, expanding_ids]
        )
        assert set(group.share) == {n * 7 // 10}


def test_rolling_statistics_are_exact_for_large_values(spark):
    values = [1e12 + 1, 1e12 + 2, 1e12 + 3, 0.1, 0.1, 0.1, None]
    rows = [(1, month(i), value) for i, value in enumerate(values)]
    monthly_df = spark.createDataFrame(
        rows, "key int, month_start date, obs_value double"
    )
    result = collect_sorted_rows(
        add_lag_and_rolling_features(monthly_df, ["key"], lags=[5], sizes=[3])
    )
    assert [result[i][3:] for i in (1, 2, 5, 6)] == [
        (None, None, None),
        (None, 1e12 + 2, 1.0),
        (1e12 + 1, 0.1, 0.0),
        (1e12 + 2, None, None),
    ]


def test_date_range_filter_applies_only_with_both_bounds(spark):
    days_df = spark.createDataFrame([(month(i),) for i in range(5)], "day date")
    ranges = [(month(1), month(3)), (month(4), None), (None, date(1990, 1, 1))]
    assert [
        days_df.where(is_in_date_range("day", *bounds)).count() for bounds in ranges
    ] == [3, 5, 5]


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner"):
        align_long(spark.range(1), ["id"], "left")


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_approx_quartiles_within_one_percent_rank_error_and_other_stats_exact(
    request, spark, folder, tables
):
    data_dir = request.getfixturevalue(tables)
    bars_pdf = pd.read_parquet(table_path(data_dir, "price_bars"))
    closes = bars_pdf[np.isfinite(bars_pdf.close_price)].groupby("ticker").close_price
    summary_pdf = (
        price_bars.approx_close_summary(spark, data_dir).toPandas().set_index("ticker")
    )
    clipping_pdf = (
        price_bars.approx_clip_bars(spark, data_dir, folder.path)
        .toPandas()
        .set_index("ticker")
    )
    assert set(summary_pdf.index) == set(clipping_pdf.index) == set(closes.groups)
    assert folder.load("clipped_bars").count() == closes.size().sum()

    for ticker, prices in closes:
        stats = summary_pdf.loc[ticker]
        clip_stats = clipping_pdf.loc[ticker]
        sorted_prices = np.sort(prices)
        n = len(prices)
        quantiles = [
            stats.q1,
            stats.median_value,
            stats.q3,
            clip_stats.q1,
            clip_stats.q3,
        ]
        for q, value in zip([0.25, 0.5, 0.75, 0.25, 0.75], quantiles, strict=True):
            low, high = np.clip(
                [np.floor((q - 0.01) * n) - 1, np.ceil((q + 0.01) * n)], 0, n - 1
            ).astype(int)
            assert sorted_prices[low] <= value <= sorted_prices[high]
        exact_stats = stats[
            ["n_values", "mean_value", "std_value", "min_value", "max_value"]
        ]
        np.testing.assert_allclose(
            exact_stats, prices.agg(["size", "mean", "std", "min", "max"]), atol=1e-9
        )
        lower = clip_stats.q1 - 1.5 * (clip_stats.q3 - clip_stats.q1)
        upper = clip_stats.q3 + 1.5 * (clip_stats.q3 - clip_stats.q1)
        expected = [
            lower,
            upper,
            (prices < lower).sum(),
            (prices > upper).sum(),
            prices.clip(lower, upper).mean(),
        ]
        np.testing.assert_allclose(clip_stats["lower_bound":], expected)
