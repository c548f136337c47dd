"""Metrics for the forecast report, and exports for other reporting tools.

All are computed from the published prediction files. Each file covers one market, target and model, and has one
row per date after cleaning. The output folder of the monthly runs can be used as ``data_dir``; without a
``markets`` table, market names and currencies are null.
"""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from monthwise.functions.aggregates import correlation
from monthwise.functions.dates import is_in_date_range
from monthwise.functions.numeric import (
    format_fixed_point,
    format_or_null,
    round_significant,
)
from monthwise.operators.metrics import describe, error_metrics, pivot_predictions
from monthwise.operators.splits import split_by_time
from monthwise.operators.windows import CHANGE_LOOKBACK_ROWS, recent_percent_change
from monthwise.sources.forecast_files import FILE_KEYS, clean_lines
from monthwise.sources.tables import read_optional_table, read_table
from monthwise.storage.exports import export_comparison, export_csv
from monthwise.storage.folder import materialize, get_output_folder

TARGET_KEYS = ("market_id", "target_name")
PUBLISHED_MODELS = ("lasso", "stacked", "mlr", "random_forest", "svr")
DEFAULT_START = date(2012, 1, 1)
DEFAULT_END = date(2023, 12, 1)

# The headline (target, model) pair for each asset class in the comparison.
HEADLINE_FILES = {"fx": ("fx_rate", "stacked"), "equity": ("equity_index", "lasso")}

# Card display formats for levels (per asset class) and percentages.
LEVEL_FORMATS = {"fx": "%.2f", "equity": "%,.0f"}
PERCENT_FORMAT = "%.2f%%"

# Comparison table rows: (label, metric, format per asset class).
COMPARISON_ROWS = (
    ("R² Score", "r2", {"fx": "%.4f", "equity": "%.4f"}),
    ("MSE", "mse", {"fx": "%.2f", "equity": "%,.0f"}),
    ("MAE", "mae", {"fx": "%.2f", "equity": "%.2f"}),
)

# Summary cards: (section, label, metric, decimals per asset class). Zero-decimal values get thousands separators.
LEVEL_DECIMALS = {"fx": 2, "equity": 0}
SUMMARY_CARDS = (
    ("overview", "R² Score", "r2", {"fx": 3, "equity": 3}),
    ("overview", "Mean Squared Error", "mse", LEVEL_DECIMALS),
    ("overview", "Mean Absolute Error", "mae", {"fx": 2, "equity": 2}),
    ("performance", "R² Score", "r2", {"fx": 4, "equity": 4}),
    ("performance", "MSE", "mse", LEVEL_DECIMALS),
    ("performance", "MAE", "mae", LEVEL_DECIMALS),
    ("summary", "Count", "n_values", LEVEL_DECIMALS),
    ("summary", "Mean", "mean_value", LEVEL_DECIMALS),
    ("summary", "Std", "std_value", LEVEL_DECIMALS),
    ("summary", "Min", "min_value", LEVEL_DECIMALS),
    ("summary", "25%", "q1", LEVEL_DECIMALS),
    ("summary", "50%", "median_value", LEVEL_DECIMALS),
    ("summary", "75%", "q3", LEVEL_DECIMALS),
    ("summary", "Max", "max_value", LEVEL_DECIMALS),
)


def read_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all prediction files, parsing mixed date formats, dropping blank lines and applying corrections."""
    return clean_lines(read_table(spark, data_dir, "forecast_lines"))


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published model's holdout R2, MSE and MAE, and the date range of its market's files.

    The holdout set is the last 20% of a file's dates.
    """
    metrics = materialize(
        _compute_holdout_metrics(read_forecast_files(spark, data_dir))
    )
    date_ranges = metrics.groupBy("market_id").agg(
        F.min("first_date").alias("span_start"), F.max("last_date").alias("span_end")
    )
    markets = date_ranges.join(
        read_optional_table(spark, data_dir, "markets"), "market_id", "left"
    )
    enriched = metrics.join(markets, "market_id")
    return enriched.select(
        *FILE_KEYS,
        "market_name",
        "span_start",
        "span_end",
        "n_scored",
        "r2",
        "mse",
        "mae",
    )


def report_market_analysis(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return each published model's latest actual and prediction, recent percent change and WAPE.

    The change is relative to the 30th most recent date, and is 0 for shorter files. WAPE (weighted absolute
    percentage error) is the mean absolute error divided by the mean actual.
    """
    latest_first = Window.partitionBy(*FILE_KEYS).orderBy(desc("forecast_date"))
    ranked = _read_forecasts_between(spark, data_dir, start, end).withColumn(
        "from_end", row_number().over(latest_first)
    )
    abs_error = F.abs(col("actual") - col("predicted"))

    def nth_latest(value: Column, position: int) -> Column:
        return F.max(when(col("from_end") == position, value))

    latest = nth_latest(col("actual"), 1)
    base = nth_latest(col("actual"), CHANGE_LOOKBACK_ROWS)
    agg_exprs = {
        "latest_date": F.max("forecast_date"),
        "latest_actual": latest,
        "latest_predicted": nth_latest(col("predicted"), 1),
        "latest_abs_error": nth_latest(abs_error, 1),
        "change_pct": recent_percent_change(latest, base, count("*")),
        "wape_pct": try_divide(100 * avg(abs_error), avg("actual")),
    }
    metrics = ranked.groupBy(*FILE_KEYS).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    enriched = metrics.join(
        read_optional_table(spark, data_dir, "markets"), "market_id", "left"
    )
    return enriched.select(*FILE_KEYS, "currency_code", *agg_exprs)


def report_headline_cards(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Format the latest metrics of each market's two headline models for display on the report's cards."""
    metrics = report_market_analysis(spark, data_dir, start, end).filter(
        _is_headline(*HEADLINE_FILES)
    )

    def format_level(name: str) -> Column:
        cases = [
            when(_is_headline(asset), format_or_null(name, fmt))
            for asset, fmt in LEVEL_FORMATS.items()
        ]
        return coalesce(*cases).alias(name)

    return metrics.select(
        *TARGET_KEYS,
        "currency_code",
        *[
            format_level(name)
            for name in ("latest_actual", "latest_predicted", "latest_abs_error")
        ],
        *[
            format_or_null(name, PERCENT_FORMAT).alias(name)
            for name in ("change_pct", "wape_pct")
        ],
    )


def report_summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format holdout metrics and summary statistics of the actuals for each market's two headline models.

    Returns one row per card, with the numeric value in ``figure`` and the display text in ``shown``.
    """
    forecasts = read_forecast_files(spark, data_dir).filter(
        _is_headline(*HEADLINE_FILES)
    )
    metrics = _compute_holdout_metrics(forecasts).join(
        describe(forecasts, FILE_KEYS, "actual"), list(FILE_KEYS)
    )

    def build_card(
        section: str, label: str, metric: str, decimals: dict[str, int]
    ) -> Column:
        scale = coalesce(
            *[when(_is_headline(asset), n) for asset, n in decimals.items()]
        )
        return struct(
            lit(section), lit(label), col(metric).cast("double").alias("figure"), scale
        )

    cards = inline(array(*[build_card(*spec) for spec in SUMMARY_CARDS])).alias(
        "section", "label", "figure", "decimals"
    )
    scales = sorted({n for *_, decimals in SUMMARY_CARDS for n in decimals.values()})
    cases = [
        when(col("decimals") == n, format_fixed_point("figure", n, grouped=n == 0))
        for n in scales
    ]
    return (
        metrics.select(*TARGET_KEYS, cards)
        .withColumn("shown", coalesce(*cases))
        .drop("decimals")
    )


def report_comparative(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the correlation between each market's exchange rate and equity index, and the min and max of each.

    The correlation uses the actual values of the two headline files on their common dates.
    """
    forecasts = _read_forecasts_between(spark, data_dir, start, end).filter(
        _is_headline(*HEADLINE_FILES)
    )
    actuals = [
        F.max(when(_is_headline(asset), col("actual"))).alias(asset)
        for asset in HEADLINE_FILES
    ]
    pivoted = forecasts.groupBy("market_id", "forecast_date").agg(
        count("*").alias("n_files"), *actuals
    )
    return pivoted.groupBy("market_id").agg(
        count_if(col("n_files") == len(HEADLINE_FILES)).alias("n_common"),
        count_if(isnotnull("fx") & isnotnull("equity")).alias("n_pairs"),
        correlation("fx", "equity").alias("correlation"),
        F.min("fx").alias("fx_min"),
        F.max("fx").alias("fx_max"),
        F.min("equity").alias("equity_min"),
        F.max("equity").alias("equity_max"),
    )


def report_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each market's headline holdout metrics as a table with one row per metric and one column per target."""
    forecasts = read_forecast_files(spark, data_dir).filter(
        _is_headline(*HEADLINE_FILES)
    )

    def format_cell(metric: str, asset: str, fmt: str) -> Column:
        return F.max(when(_is_headline(asset), format_or_null(metric, fmt))).alias(
            f"{asset}_model"
        )

    row_structs = [
        struct(
            lit(label).alias("metric_name"),
            *[format_cell(metric, *asset_fmt) for asset_fmt in formats.items()],
        )
        for label, metric, formats in COMPARISON_ROWS
    ]
    markets = (
        _compute_holdout_metrics(forecasts)
        .groupBy("market_id")
        .agg(array(*row_structs).alias("table"))
    )
    return markets.select("market_id", inline("table"))


def report_actual_summary(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Summarise the actual values of every prediction file, with exact quartiles."""
    return describe(
        _read_forecasts_between(spark, data_dir, start, end), FILE_KEYS, "actual"
    )


def report_error_series(
    spark: SparkSession,
    data_dir: str,
    start: date | None = DEFAULT_START,
    end: date | None = DEFAULT_END,
) -> DataFrame:
    """Return actuals, predictions and errors in a date range, with the endpoints of the identity line (y = x).

    The range is inclusive. If either bound is None, no date filter is applied.
    """
    file_window = Window.partitionBy(*FILE_KEYS)
    return _read_forecasts_between(spark, data_dir, start, end).select(
        *FILE_KEYS,
        "forecast_date",
        "actual",
        "predicted",
        (col("actual") - col("predicted")).alias("forecast_error"),
        F.min("actual").over(file_window).alias("line_min"),
        F.max("actual").over(file_window).alias("line_max"),
    )


def best_model_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and runner-up published models per market and target, ranked by holdout MSE.

    MSE is compared at nine significant digits so that floating-point summation order never breaks a tie.
    """
    rank_window = Window.partitionBy(*TARGET_KEYS).orderBy(
        round_significant("mse", 9), "model_name"
    )
    metrics = materialize(
        _compute_holdout_metrics(read_forecast_files(spark, data_dir))
        .select(*FILE_KEYS, "mse")
        .dropna()
    )
    pivot_exprs = [
        F.max(when(col("place") == rank, col(column))).alias(f"{prefix}_{suffix}")
        for rank, prefix in enumerate(("best", "runner_up"), start=1)
        for column, suffix in (("model_name", "model"), ("mse", "mse"))
    ]
    top_models = metrics.withColumn("place", row_number().over(rank_window)).filter(
        "place <= 2"
    )
    model_counts = metrics.groupBy(*TARGET_KEYS).agg(count("*").alias("n_models"))
    return model_counts.join(
        top_models.groupBy(*TARGET_KEYS).agg(*pivot_exprs), list(TARGET_KEYS)
    )


def export_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute RMSE, MAE and R2 over all dates of each prediction file, and export them as CSV and JSON."""
    folder = get_output_folder(spark, output_dir)
    metrics = error_metrics(read_forecast_files(spark, data_dir), FILE_KEYS).filter(
        "n_scored > 0"
    )
    comparison = folder.save(
        "model_comparison", metrics.select(*FILE_KEYS, "n_scored", "rmse", "mae", "r2")
    )
    export_comparison(folder, comparison, TARGET_KEYS)
    return comparison


def export_predictions_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot predictions to one column per model, alongside the actual value, and export them as CSV.

    Predictions are aligned by date, never by their position in a file.
    """
    folder = get_output_folder(spark, output_dir)
    wide = pivot_predictions(
        read_forecast_files(spark, data_dir),
        [*TARGET_KEYS, "forecast_date"],
        PUBLISHED_MODELS,
    )
    saved = folder.save("model_predictions", wide)
    export_csv(folder, "model_predictions_csv", saved)
    return saved


def _read_forecasts_between(
    spark: SparkSession, data_dir: str, start: date | None, end: date | None
) -> DataFrame:
    return read_forecast_files(spark, data_dir).filter(
        is_in_date_range("forecast_date", start, end)
    )


def _is_headline(*assets: str) -> Column:
    target_model_pairs = [HEADLINE_FILES[asset] for asset in assets]
    conditions = [
        (col("target_name") == target) & (col("model_name") == model)
        for target, model in target_model_pairs
    ]
    return reduce(or_, conditions)


def _compute_holdout_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute each file's error metrics over the last 20% of its dates, along with its full date range."""
    with_split = split_by_time(forecasts, FILE_KEYS, order="forecast_date")
    masked = with_split.withColumn(
        "predicted", when(col("split") == "test", col("predicted"))
    )
    date_bounds = F.min("forecast_date").alias("first_date"), F.max(
        "forecast_date"
    ).alias("last_date")
    return error_metrics(masked, FILE_KEYS, *date_bounds)
