"""Equity models trained on data pooled across all markets, each standardised using its own training rows."""

from collections.abc import Callable

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from monthwise.models.linear import model_terms
from monthwise.models.pooled import (
    POOLED_SCHEMA,
    PooledFit,
    fit_pooled_boosting,
    fit_pooled_lasso,
    fit_pooled_svr,
    prepare_pooled_rows,
    predict_pooled_boosting,
)
from monthwise.plans.modelling import (
    FORECAST_COLUMNS,
    get_model_folder,
    feature_names_column,
    read_examples,
    save_scalers_and_scale,
)
from monthwise.plans.panel import EQUITY
from monthwise.session import create_small_dataframe
from monthwise.storage.folder import Folder, materialize


def pooled_lasso_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a single lasso across all markets to identify globally important features.

    Features and labels are standardised per market, so the weights are directly comparable.
    """
    return _fit_pooled_weights(
        data_dir,
        get_model_folder(spark, output_dir, EQUITY, "pooled_lasso"),
        fit_pooled_lasso,
    )


def pooled_svr_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a single linear support-vector regression across all markets; more robust to outliers than the lasso."""
    folder = get_model_folder(spark, output_dir, EQUITY, "pooled_svr")
    return _fit_pooled_weights(
        data_dir, folder, lambda df: fit_pooled_svr(materialize(df))
    )


def boosted_trees_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one gradient-boosted model on all markets, save it, and score every market with the saved model.

    Pooling lets markets with short histories benefit from those with more data. Predictions are on each
    market's original scale.
    """
    folder = get_model_folder(spark, output_dir, EQUITY, "pooled_boosting")
    examples, names = read_examples(spark, data_dir, EQUITY)
    scaled = materialize(save_scalers_and_scale(folder, examples, names))
    model = fit_pooled_boosting(prepare_pooled_rows(scaled))
    if model is None:
        return examples.selectExpr(*FORECAST_COLUMNS, "double(NULL) AS predicted")
    model_path = folder.claim("model")
    model.write().overwrite().save(model_path)
    scored = predict_pooled_boosting(scaled, GBTRegressionModel.load(model_path))
    return scored.selectExpr(*FORECAST_COLUMNS, "predicted")


def _fit_pooled_weights(
    data_dir: str, folder: Folder, fit_fn: Callable[[DataFrame], PooledFit | None]
) -> DataFrame:
    examples, names = read_examples(folder.spark, data_dir, EQUITY)
    fitted = fit_fn(
        prepare_pooled_rows(save_scalers_and_scale(folder, examples, names))
    )
    model = create_small_dataframe(
        folder.spark, [fitted._asdict()] if fitted else [], POOLED_SCHEMA
    )
    terms = model_terms(
        folder.save("models", model.select("*", feature_names_column(names))),
        ["n_train", "objective"],
    )
    return terms.select("term_name", "weight", "n_train", "objective")
