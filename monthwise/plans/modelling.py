"""Shared helpers for model jobs: reading examples, saving models and scalers, and evaluating forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count_if, forall, lit, when

from monthwise.functions.arrays import string_array_literal
from monthwise.functions.numeric import is_finite
from monthwise.models.groups import drop_failed_models
from monthwise.operators.metrics import error_metrics
from monthwise.operators.scaling import fit_scalers, standardize
from monthwise.operators.splits import TRAIN_SHARE
from monthwise.plans.panel import (
    MARKET_KEYS,
    Target,
    assemble_features,
    build_features,
    get_feature_names,
    merge_indicators,
    build_training_set,
)
from monthwise.sources.tables import read_table
from monthwise.storage.exports import export_csv
from monthwise.storage.folder import Folder, materialize, get_output_folder

FORECAST_COLUMNS = ("market_id", "month_start", "split", "label AS actual")


def read_features(spark: SparkSession, data_dir: str, target: Target) -> DataFrame:
    """Build a target's features from the input series as a single lazy plan."""
    return build_features(
        merge_indicators(read_table(spark, data_dir, "indicator_values"), target.merge)
    )


def read_training_set(
    spark: SparkSession, data_dir: str, target: Target, share: float = TRAIN_SHARE
) -> DataFrame:
    """Build a target's training set from the input series as a single lazy plan."""
    return build_training_set(read_features(spark, data_dir, target), target, share)


def read_examples(
    spark: SparkSession,
    data_dir: str,
    target: Target,
    share: float = TRAIN_SHARE,
    stored: bool = True,
) -> tuple[DataFrame, list[str]]:
    """Return a target's assembled examples and feature names.

    If ``stored`` is true, the examples are materialised so that fitting and scoring share one scan of the
    raw data. Jobs that read them only once can disable this.
    """
    training_set = read_training_set(spark, data_dir, target, share)
    examples = assemble_features(training_set)
    return materialize(examples) if stored else examples, get_feature_names(
        training_set
    )


def get_model_folder(
    spark: SparkSession, output_dir: str | None, target: Target, model_name: str
) -> Folder:
    """Return the output folder for a target and model type."""
    return get_output_folder(spark, output_dir) / target.name / model_name


def feature_names_column(names: list[str]) -> Column:
    """Return a ``feature_names`` column, so a saved model can be interpreted without its training code."""
    return string_array_literal(names).alias("feature_names")


def save_fitted(
    folder: Folder, table: str, models: DataFrame, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Save models, report failed fits by key in ``failed_<table>``, and return the saved models that succeeded."""
    saved_models = folder.save(table, models, large_rows=True)
    export_csv(
        folder,
        f"failed_{table}",
        saved_models.filter("failure IS NOT NULL").select(*keys, "failure"),
    )
    return drop_failed_models(saved_models)


def save_models(
    folder: Folder, models: DataFrame, names: list[str], table: str = "models"
) -> DataFrame:
    """Save one model per market, with its feature names, using :func:`save_fitted`."""
    return save_fitted(folder, table, models.select("*", feature_names_column(names)))


def save_scalers_and_scale(
    folder: Folder, examples: DataFrame, names: list[str]
) -> DataFrame:
    """Fit and save each market's ``scalers``, and return the standardised examples.

    Markets whose scaler statistics overflow are reported and excluded, so they can't corrupt a pooled model.
    """
    statistics = concat(array("label_center", "label_spread"), "centers", "spreads")
    failure = when(
        ~forall(statistics, lambda value: is_finite(value)),
        "a mean or spread is not finite",
    )
    scalers = fit_scalers(examples, MARKET_KEYS).withColumn("failure", failure)
    return standardize(
        examples, save_models(folder, scalers, names, "scalers"), MARKET_KEYS
    )


def compute_holdout_metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    """Compute each market's row counts and test metrics from full-history predictions."""
    is_test = col("split") == "test"
    metrics = error_metrics(
        predictions.withColumn("predicted", when(is_test, col("predicted"))),
        MARKET_KEYS,
        count_if(~is_test).alias("n_train"),
        F.min(when(is_test, col("month_start"))).alias("first_test_month"),
    )
    return metrics.withColumn("model_name", lit(model_name)).selectExpr(
        "market_id",
        "model_name",
        "n_train",
        "n_scored AS n_test",
        "first_test_month",
        "actual_mean AS test_mean",
        "actual_variance AS test_variance",
        "r2",
        "mse",
        "mae",
    )
