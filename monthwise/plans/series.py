"""Per-series data quality checks, cleaning and derived metrics for user-supplied monthly series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lag,
    last_day,
    lit,
    when,
)

from monthwise.functions.dates import month_number, truncate_to_month
from monthwise.functions.numeric import (
    clip_to_bounds,
    snap_to_zero,
    finite_or_null,
    is_finite,
    percent_change,
)
from monthwise.operators.clean import fill_forward_backward, with_iqr_bounds
from monthwise.operators.metrics import error_metrics
from monthwise.operators.resample import (
    INDICATOR,
    get_latest_per_month,
    resample_monthly,
    to_month_end,
)
from monthwise.operators.splits import held_out_rows, split_by_time
from monthwise.operators.windows import add_lag_and_rolling_features
from monthwise.sources.catalog import MIN_MONTHS
from monthwise.sources.tables import read_table

SERIES_KEYS = ("market_id", "series_name")
MONTH_KEYS = (*SERIES_KEYS, "month_start")


def read_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every supplied series and resample it to a gap-free calendar of ``month_start`` dates."""
    return resample_monthly(
        read_table(spark, data_dir, "indicator_values"), SERIES_KEYS, INDICATOR
    )


def monthly_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to month ends, with each month's last known value and a null for empty months."""
    return to_month_end(read_monthly_series(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, the missing months of every series and record the fill direction.

    Zero is not treated as missing. An all-null series stays null.
    """
    return to_month_end(
        fill_forward_backward(read_monthly_series(spark, data_dir), SERIES_KEYS).drop(
            "obs_value"
        )
    )


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip every series to its interquartile range (IQR) outlier bounds.

    Bounds computed over the full history leak test months into the training data, so ``train_clipped_value``
    uses bounds computed from the training months only.
    """
    value = col("obs_value")
    clipped_value = clip_to_bounds(value, "lower_bound", "upper_bound")
    with_split = split_by_time(read_monthly_series(spark, data_dir), SERIES_KEYS)
    with_train_bounds = with_iqr_bounds(
        with_split, SERIES_KEYS, when(col("split") == "train", value)
    )
    with_full_bounds = with_iqr_bounds(
        with_train_bounds.withColumn("train_clipped_value", clipped_value),
        SERIES_KEYS,
        value,
    )
    columns = [
        "lower_bound",
        "upper_bound",
        clipped_value.alias("clipped_value"),
        "train_clipped_value",
    ]
    return to_month_end(with_full_bounds.select(*MONTH_KEYS, value, *columns))


def calendar_lags_and_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags and rolling statistics to every series by calendar month, so that gaps do not misalign them.

    Lags are 1, 3, 6 and 12 months. Rolling means and standard deviations use 3-, 6- and 12-month windows ending
    with the current month, and are null unless every month in the window has a value.
    """
    return to_month_end(
        add_lag_and_rolling_features(read_monthly_series(spark, data_dir), SERIES_KEYS)
    )


def inflation_rate_real_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year inflation from each market's price index, and subtract it from the interest rate.

    The models' ``real_interest`` feature subtracts an index level from a percentage. Here both terms are
    percentages.
    """
    observations = get_latest_per_month(
        read_table(spark, data_dir, "indicator_values"), SERIES_KEYS, INDICATOR
    )
    rates = observations.filter("series_name = 'interest_rate'").select(
        "market_id", "month_start", col("obs_value").alias("interest_rate")
    )
    prev_year_value = lag("obs_value", 12).over(
        Window.partitionBy(*SERIES_KEYS).orderBy("month_start")
    )
    prices = (
        read_monthly_series(spark, data_dir)
        .filter("series_name = 'inflation'")
        .withColumn("base", prev_year_value)
    )
    inflation = percent_change("obs_value", "base")
    return to_month_end(
        prices.join(rates, ["market_id", "month_start"], "left").select(
            "market_id",
            "month_start",
            col("obs_value").alias("price_index"),
            snap_to_zero(inflation).alias("inflation_pct"),
            "interest_rate",
            snap_to_zero(col("interest_rate") - inflation).alias("real_interest_pct"),
        )
    )


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive forecast (previous month's value) on each series' holdout set, as a baseline for models.

    The holdout set is the last 20% of the months where both the current and previous month have a value.
    """
    prev_month_value = lag("obs_value").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("month_start")
    )
    forecasts = read_monthly_series(spark, data_dir).select(
        *MONTH_KEYS,
        col("obs_value").alias("actual"),
        prev_month_value.alias("predicted")
    )
    holdout = held_out_rows(split_by_time(forecasts.dropna(), SERIES_KEYS))
    metrics = error_metrics(
        holdout, SERIES_KEYS, last_day(F.min("month_start")).alias("first_test_month")
    )
    return metrics.select(
        *SERIES_KEYS,
        col("n_scored").alias("n_test"),
        "first_test_month",
        "mse",
        "rmse",
        "mae",
        "r2"
    )


def series_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' row count and date range, and whether it has the required year of history.

    ``n_months`` counts all calendar months spanned, including empty ones; ``n_valued_months`` only those with a value.
    """
    monthly_stats = (
        read_table(spark, data_dir, "indicator_values")
        .groupBy(*SERIES_KEYS, truncate_to_month("obs_date").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            bool_or(is_finite("obs_value")).alias("has_value"),
        )
    )
    has_date = isnotnull("month_start")
    month_span = (
        month_number(F.max("month_start")) - month_number(F.min("month_start")) + 1
    )
    n_months = coalesce(month_span, lit(0)).cast("bigint")
    return monthly_stats.groupBy(*SERIES_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(has_date, 0).otherwise(col("n_rows"))).alias("n_undated"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        n_months.alias("n_months"),
        count_if(has_date & col("has_value")).alias("n_valued_months"),
        (n_months >= MIN_MONTHS).alias("has_history"),
    )


def duplicate_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (series, month) keys, which would cause fan-out in a join on month.

    Three distinct counts in one aggregation would shuffle every row four times. Instead, dates are counted with a
    day-of-month bitmask, and loads and values are aggregated separately, then joined for the few duplicate months.
    """
    dated = read_table(spark, data_dir, "indicator_values").filter(
        "obs_date IS NOT NULL"
    )
    rows = dated.withColumns(
        {
            "month_start": truncate_to_month("obs_date"),
            "obs_value": finite_or_null("obs_value"),
        }
    )

    def aggregate_duplicates(*agg_exprs: Column) -> DataFrame:
        return (
            rows.groupBy(*MONTH_KEYS)
            .agg(count("*").alias("n_rows"), *agg_exprs)
            .filter("n_rows > 1")
        )

    load_stats = aggregate_duplicates(
        expr("bigint(bit_count(bit_or(shiftleft(1L, day(obs_date))))) AS n_dates"),
        count_distinct("loaded_at").alias("n_loads"),
    )
    value_stats = aggregate_duplicates(
        count_distinct("obs_value").alias("n_values"),
        F.min("obs_value").alias("min_value"),
        F.max("obs_value").alias("max_value"),
    )
    return load_stats.join(value_stats.drop("n_rows"), list(MONTH_KEYS)).withColumn(
        "is_conflict", col("n_values") > 1
    )
