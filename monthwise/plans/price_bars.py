"""Jobs on full-resolution price bars, where a single intraday ticker can cause heavy data skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, greatest, struct, when

from monthwise.functions.aggregates import mean
from monthwise.functions.numeric import clip_to_bounds, iqr_bounds, is_finite
from monthwise.operators.long_series import LongSeries, exact_quantiles
from monthwise.operators.metrics import describe
from monthwise.operators.skew import prefilter_by_key_hash, salted_join
from monthwise.operators.splits import contiguous_fold_id, split_name, train_size
from monthwise.operators.windows import mean_and_stddev, zero_out_float_noise
from monthwise.sources.catalog import join_by_code
from monthwise.sources.prices import get_daily_closes, deduplicate_bars
from monthwise.sources.tables import read_table
from monthwise.storage.folder import get_output_folder

TICKER_KEYS = ("ticker",)
BAR_COLUMNS = ("ticker", "bar_ts", "close_price")
BAR_LAGS = (1, 3, 12)
BAR_FOLDS = 5
QUARTILES = {"q1": 0.25, "q3": 0.75}
BARS_PER_LANE = 500_000


def clean_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill then backfill each ticker's close prices, and clip them to exact IQR bounds.

    Bars are deduplicated by ticker and timestamp, keeping the most recently downloaded finite close.
    """
    bars = _read_ticker_histories(spark, data_dir)
    quartiles = exact_quantiles(
        bars.filled("close_price", "filled_close"),
        TICKER_KEYS,
        "filled_close",
        QUARTILES,
    )
    filled = bars.filled("close_price", "filled_close", per_series=quartiles)
    clipped_close = clip_to_bounds("filled_close", *iqr_bounds("q1", "q3"))
    return filled.select(
        *BAR_COLUMNS, "filled_close", clipped_close.alias("clipped_close")
    )


def bar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lags, the lagged difference and rolling statistics over each ticker's bars.

    Offsets count bars, regardless of day boundaries and trading halts. The three-bar statistics exclude the
    current bar, so they can be used to predict it without target leakage.
    """
    bars = _read_ticker_histories(spark, data_dir).lagged("close_price", max(BAR_LAGS))
    close_cols = ["close_price", *(f"lag_{lag}" for lag in range(1, max(BAR_LAGS) + 1))]
    feature_cols = {"lagged_diff": col("lag_1") - col("lag_2")}
    feature_cols["past_mean_3"], feature_cols["past_std_3"] = mean_and_stddev(
        close_cols[1:4]
    )
    feature_cols["rolling_mean_12"], feature_cols["rolling_std_12"] = mean_and_stddev(
        close_cols[:12]
    )
    cleaned = zero_out_float_noise(
        bars.withColumns(feature_cols), ["past_std_3", "rolling_std_12"]
    )
    return cleaned.select(
        *BAR_COLUMNS, *(close_cols[lag] for lag in BAR_LAGS), *feature_cols
    )


def bar_time_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each ticker's bars with a finite close 80/20 by time, and assign the training rows to five folds.

    Split and fold boundaries are exact. The output is partitioned by ``split``.
    """
    bars = deduplicate_bars(
        read_table(spark, data_dir, "price_bars").filter(is_finite("close_price"))
    )
    numbered = LongSeries.cut(
        bars.select(*BAR_COLUMNS), TICKER_KEYS, "bar_ts"
    ).numbered()
    split_bars = numbered.withColumn("n_train", train_size(col("n_rows"))).select(
        *BAR_COLUMNS,
        "row_no",
        split_name().alias("split"),
        contiguous_fold_id(BAR_FOLDS).alias("fold"),
    )
    return get_output_folder(spark, output_dir).save(
        "split_bars", split_bars, partition_by=["split"]
    )


def daily_oil_in_local_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the oil price to each market's local currency for every day with both an oil and an FX quote.

    All markets share the oil ticker, so the join key must include the date as well as the ticker. Bars for
    other tickers, including the large intraday ones, are filtered out on read.
    """
    catalog = read_table(spark, data_dir, "source_catalog").filter(
        "source_kind = 'price'"
    )

    def first_source(series_name: str) -> Column:
        source = struct("source_id", "source_code", "start_date")
        return F.min(when(col("series_name") == series_name, source)).alias(series_name)

    markets = (
        catalog.groupBy("market_id")
        .agg(first_source("oil"), first_source("fx_rate"))
        .dropna()
    )
    tickers = markets.select(
        explode(array("oil.source_code", "fx_rate.source_code")).alias("ticker")
    )
    bars = prefilter_by_key_hash(
        read_table(spark, data_dir, "price_bars"), "ticker", tickers
    )
    closes = get_daily_closes(bars).select("ticker", "trade_date", "close_price")
    fx_sources = markets.select(
        "market_id",
        "fx_rate.source_id",
        "fx_rate.source_code",
        col("oil.source_code").alias("oil_code"),
        greatest("oil.start_date", "fx_rate.start_date").alias("start_date"),
    )
    fx_rates = join_by_code(
        fx_sources, closes.toDF("source_code", "trade_date", "fx_rate"), "inner"
    )
    return (
        fx_rates.filter("start_date IS NULL OR trade_date >= start_date")
        .join(closes.toDF("oil_code", "trade_date", "oil"), ["oil_code", "trade_date"])
        .selectExpr(
            "market_id", "trade_date", "oil", "fx_rate", "oil * fx_rate AS oil_local"
        )
    )


def approx_close_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker's raw close prices in one pass, using a quantile sketch for the quartiles.

    All rows with a finite close are counted, including duplicates. The quartiles have a rank error of at most
    0.1%; all other statistics are exact.
    """
    valid_bars = read_table(spark, data_dir, "price_bars").filter(
        is_finite("close_price")
    )
    return describe(valid_bars, TICKER_KEYS, "close_price", approximate=True)


def approx_clip_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip raw close prices to approximate IQR bounds, save them, and return clipping statistics per ticker.

    Quantile sketches depend on merge order and are non-deterministic, so the bounds are saved before use.
    """
    folder = get_output_folder(spark, output_dir)
    lower, upper = iqr_bounds("q1", "q3")
    quartiles = approx_close_summary(spark, data_dir).select(
        "ticker", "n_values", "q1", "q3"
    )
    bounds = folder.save(
        "fences", quartiles.withColumns({"lower_bound": lower, "upper_bound": upper})
    )

    valid_bars = read_table(spark, data_dir, "price_bars").filter(
        is_finite("close_price")
    )
    # Salt on the row index within the file because it differs even between duplicate rows.
    salt = col("_metadata.row_index")
    key_counts = bounds.selectExpr("ticker", "n_values AS count")
    with_bounds = salted_join(
        valid_bars,
        bounds,
        "ticker",
        salt,
        BARS_PER_LANE,
        sizes=key_counts,
        multiplies=False,
    )
    clipped_close = clip_to_bounds("close_price", "lower_bound", "upper_bound").alias(
        "clipped_close"
    )
    clipped_bars = folder.save(
        "clipped_bars", with_bounds.select(*valid_bars.columns, clipped_close)
    )

    clip_stats = clipped_bars.groupBy("ticker").agg(
        count_if(col("close_price") < col("clipped_close")).alias("n_below"),
        count_if(col("close_price") > col("clipped_close")).alias("n_above"),
        mean("clipped_close").alias("clipped_mean"),
    )
    return bounds.join(clip_stats, "ticker")


def _read_ticker_histories(spark: SparkSession, data_dir: str) -> LongSeries:
    bars = deduplicate_bars(read_table(spark, data_dir, "price_bars"))
    return LongSeries.cut(bars.select(*BAR_COLUMNS), TICKER_KEYS, "bar_ts")
