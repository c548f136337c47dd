"""Per-market forecasts of the equity index and the exchange rate.

Each job saves its fitted models, and reloading them reproduces the published predictions.
Markets whose fit fails are excluded from the output and listed in the accompanying ``failed_models`` report.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, inline, lit

from monthwise.models.ensembles import fit_forest, predict_ensembles
from monthwise.models.linear import (
    fit_lasso,
    fit_least_squares,
    fit_ridge,
    fit_svr,
    model_terms,
    predict_linear,
    tune_lasso,
)
from monthwise.models.stacking import fit_stacks
from monthwise.models.validation import select_best_models
from monthwise.operators.metrics import error_metrics
from monthwise.operators.splits import expand_folds, held_out_rows
from monthwise.plans.modelling import (
    FORECAST_COLUMNS,
    compute_holdout_metrics,
    get_model_folder,
    read_examples,
    save_fitted,
    save_models,
    save_scalers_and_scale,
)
from monthwise.plans.panel import (
    EQUITY,
    FX,
    MARKET_KEYS,
    SAME_MONTH_FEATURES,
    TARGETS,
    Target,
)
from monthwise.storage.exports import export_csv, select_with_report_headers
from monthwise.storage.folder import Folder, get_output_folder
from monthwise.storage.stages import run_concurrently

COMPARISON_TRAIN_SHARE = 0.7
BACKTEST_FOLDS = 5

# Takes a folder, examples and feature names; saves the fitted models and returns full-history predictions.
Trainer = Callable[[Folder, DataFrame, list[str]], DataFrame]


def train_lasso(folder: Folder, examples: DataFrame, names: list[str]) -> DataFrame:
    """Fit and save cross-validated lasso models, and return their predictions. Implements :data:`Trainer`."""
    models = save_models(
        folder, select_best_models(tune_lasso(examples, MARKET_KEYS)), names
    )
    scored = predict_linear(examples, models, MARKET_KEYS, keep=["alpha"])
    return scored.selectExpr(*FORECAST_COLUMNS, "alpha", "predicted")


def train_stack(folder: Folder, examples: DataFrame, names: list[str]) -> DataFrame:
    """Fit and save stacked ensembles, and return their predictions. Implements :data:`Trainer`."""
    ensembles = save_models(folder, fit_stacks(examples, MARKET_KEYS), names)
    return ensembles.select("market_id", inline("history")).drop("fold")


TRAINERS: dict[str, Trainer] = {"Lasso": train_lasso, "Stacked": train_stack}


def equity_lasso_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and publish each market's cross-validated lasso for the equity index.

    The penalty is selected from 100 candidates using five contiguous folds, so a market needs at least five
    training rows. Predictions cover its full history.
    """
    return run_forecast(spark, data_dir, output_dir, EQUITY, "Lasso")


def fx_lasso_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and publish each market's cross-validated lasso for the exchange rate.

    The penalty is selected from 100 candidates using five contiguous folds, so a market needs at least five
    training rows. Predictions cover its full history.
    """
    return run_forecast(spark, data_dir, output_dir, FX, "Lasso")


def fx_past_only_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the exchange rate lasso without any indicator data from the month being predicted.

    The default features leak the target: ``oil_local / oil`` equals the same month's exchange rate.
    This job measures forecast accuracy without that leakage.
    """
    target = replace(FX, excluded=SAME_MONTH_FEATURES)
    examples, names = read_examples(spark, data_dir, target)
    return publish_forecast(
        get_output_folder(spark, output_dir) / "fx_rate_past_only",
        "Lasso",
        examples,
        names,
    )


def equity_stacked_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and publish each market's four-model stacked ensemble for the equity index.

    Each month has lasso, ridge, random forest and boosted tree predictions, plus their learned blend.
    """
    return run_forecast(spark, data_dir, output_dir, EQUITY, "Stacked")


def fx_stacked_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and publish each market's four-model stacked ensemble for the exchange rate.

    Each month has lasso, ridge, random forest and boosted tree predictions, plus their learned blend.
    """
    return run_forecast(spark, data_dir, output_dir, FX, "Stacked")


def holdout_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the lasso and stacked ensemble on both targets, holding out the last 30% of each market's months.

    The longer holdout checks whether the model ranking from the default 20% is stable. Returns one row per
    market, target and model.
    """
    folder = get_output_folder(spark, output_dir) / "holdout_comparison"

    def evaluate(
        target: Target, model_name: str, examples: DataFrame, names: list[str]
    ) -> DataFrame:
        predictions = TRAINERS[model_name](
            folder / target.name / model_name.lower(), examples, names
        )
        return compute_holdout_metrics(predictions, model_name).withColumn(
            "target_name", lit(target.name)
        )

    read = partial(read_examples, spark, data_dir, share=COMPARISON_TRAIN_SHARE)
    inputs = zip(
        TARGETS,
        run_concurrently(spark, *[partial(read, target) for target in TARGETS]),
        strict=True,
    )
    tasks = [
        partial(evaluate, target, model_name, *dataset)
        for target, dataset in inputs
        for model_name in TRAINERS
    ]
    metrics = reduce(DataFrame.unionByName, run_concurrently(spark, *tasks))
    columns = [
        "target_name",
        "model_name",
        "n_train",
        "n_test",
        "test_mean",
        "test_variance",
        "mse",
        "r2",
    ]
    return folder.save("metrics", metrics.select("market_id", *columns))


def least_squares_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a multiple linear regression of the equity index for each market with more training rows than features.

    Some features are perfectly collinear, so the fit is not unique and the minimum-norm solution is used.
    """
    examples, names = read_examples(spark, data_dir, EQUITY)
    fitted = fit_least_squares(
        examples.filter(col("n_train") > len(names)), MARKET_KEYS
    )
    models = save_models(
        get_model_folder(spark, output_dir, EQUITY, "least_squares"), fitted, names
    )
    return predict_linear(examples, models, MARKET_KEYS).selectExpr(
        *FORECAST_COLUMNS, "predicted"
    )


def ridge_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge regression of the equity index for each market, and score its full history.

    Regularisation makes the solution unique, so even a market with a single training row gets a model.
    """
    examples, names = read_examples(spark, data_dir, EQUITY)
    models = save_models(
        get_model_folder(spark, output_dir, EQUITY, "ridge"),
        fit_ridge(examples, MARKET_KEYS),
        names,
    )
    return predict_linear(examples, models, MARKET_KEYS).selectExpr(
        *FORECAST_COLUMNS, "predicted"
    )


def random_forest_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each market's equity index with a random forest (50 trees, max depth 10, min 4 rows per leaf)."""
    examples, names = read_examples(spark, data_dir, EQUITY)
    folder = get_model_folder(spark, output_dir, EQUITY, "random_forest")
    models = save_models(folder, fit_forest(examples, MARKET_KEYS), names)
    scored = predict_ensembles(examples, models, MARKET_KEYS, {"forest": "predicted"})
    return scored.selectExpr(*FORECAST_COLUMNS, "predicted")


def lasso_fixed_penalty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each market's equity lasso with a penalty of 0.1, and return its weights.

    Each market has an 'intercept' row and one row per feature. Unselected features have a weight of exactly 0.
    """
    examples, names = read_examples(spark, data_dir, EQUITY, stored=False)
    folder = get_model_folder(spark, output_dir, EQUITY, "fixed_lasso")
    return model_terms(
        save_models(folder, fit_lasso(examples, MARKET_KEYS), names), MARKET_KEYS
    )


def linear_svr_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear support-vector regression of each market's exchange rate, and return its weights.

    The weights apply to standardised features; the scalers are saved alongside the models.
    """
    examples, names = read_examples(spark, data_dir, FX)
    folder = get_model_folder(spark, output_dir, FX, "svr")
    scaled = save_scalers_and_scale(folder, examples, names)
    return model_terms(
        save_models(folder, fit_svr(scaled, MARKET_KEYS), names), MARKET_KEYS
    )


def stack_out_of_fold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the out-of-fold predictions of the equity ensemble's base models, and the blend learned from them.

    These show each base model's errors on unseen months, which explains its weight in the blend.
    """
    examples, _ = read_examples(spark, data_dir, EQUITY, stored=False)
    folder = get_model_folder(spark, output_dir, EQUITY, "out_of_fold")
    blends = save_fitted(
        folder, "blends", fit_stacks(examples, MARKET_KEYS, refit=False)
    )
    return (
        blends.select("market_id", inline("out_of_fold"))
        .drop("split")
        .withColumnRenamed("predicted", "blended")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of each market's equity ridge model against a naive previous-month baseline.

    A positive ``skill`` means the model outperforms the baseline on that fold.
    """
    examples, names = read_examples(spark, data_dir, EQUITY)
    keys = [*MARKET_KEYS, "fold"]
    folds = expand_folds(examples, BACKTEST_FOLDS)
    scored = predict_linear(held_out_rows(folds), fit_ridge(folds, keys), keys)
    naive_error = col("actual") - col("features")[names.index(f"{EQUITY.name}_lag1")]
    metrics = error_metrics(
        scored.withColumnRenamed("label", "actual"),
        keys,
        (F.min("row_no") - 1).cast("bigint").alias("n_fit"),
        F.min("month_start").alias("held_start"),
        avg(naive_error * naive_error).alias("naive_mse"),
        avg(F.abs(naive_error)).alias("naive_mae"),
    )
    return metrics.selectExpr(
        *keys,
        "n_fit",
        "n_scored AS n_held",
        "held_start",
        "mse AS ridge_mse",
        "mae AS ridge_mae",
        "naive_mse",
        "naive_mae",
        "1 - try_divide(mse, naive_mse) AS skill",
    )


def run_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    target: Target,
    model_name: str,
) -> DataFrame:
    """Read a target's examples from the input series, then train and publish a model from ``TRAINERS``."""
    examples, names = read_examples(spark, data_dir, target)
    return publish_forecast(
        get_output_folder(spark, output_dir) / target.name, model_name, examples, names
    )


def publish_forecast(
    target_folder: Folder, model_name: str, examples: DataFrame, names: list[str]
) -> DataFrame:
    """Train a model, save its full-history ``predictions``, and export the predictions and test metrics as CSV."""
    folder = target_folder / model_name.lower()
    predictions = folder.save(
        "predictions", TRAINERS[model_name](folder, examples, names)
    )
    history = select_with_report_headers(
        predictions, MARKET_KEYS, ["month_start", "actual", "predicted"]
    )
    metrics = select_with_report_headers(
        compute_holdout_metrics(predictions, model_name),
        MARKET_KEYS,
        ["model_name", "r2", "mse", "mae"],
    )
    run_concurrently(
        folder.spark,
        partial(export_csv, folder, "full_predictions_csv", history),
        partial(export_csv, folder, "metrics_csv", metrics),
    )
    return predictions
