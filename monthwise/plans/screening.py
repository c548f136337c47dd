"""Identify which series in a data folder a lasso model can predict, and which features it selects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, isnull, lit, size, when

from monthwise.models.linear import predict_linear, tune_lasso
from monthwise.models.selection import rank_features
from monthwise.models.validation import select_best_models
from monthwise.operators.metrics import error_metrics
from monthwise.operators.skew import spread
from monthwise.operators.splits import held_out_rows
from monthwise.plans.data_folders import (
    TARGET_KEYS,
    folder_examples,
    folder_feature_names,
    transform_folders,
)
from monthwise.plans.modelling import save_fitted
from monthwise.plans.panel import MARKET_KEYS
from monthwise.plans.studies import HOLDOUT_SHARE, INFLATION_SERIES, TUNED_DESIGN
from monthwise.sources.series_folder import OUTPUT_PREFIX, read_series_files
from monthwise.storage.exports import export_csv
from monthwise.storage.folder import Folder, get_output_folder

BROAD_SHARE = 0.25
BROAD_ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0)


def screen_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] | None = (INFLATION_SERIES,),
    holdout_share: float = HOLDOUT_SHARE,
    alphas: Sequence[float] = TUNED_DESIGN.alphas,
) -> DataFrame:
    """Tune a lasso model per target series in each market's data folder, and return its holdout metrics.

    ``targets=None`` screens every series. Each target is predicted from all other features of the transformed
    table, using the best of ``alphas`` from five-fold expanding-window cross-validation. Targets with fewer than six
    training months get no model. Also exports ``selected_features``, ranked by weight, and ``skipped_targets``.
    """
    folder = get_output_folder(spark, output_dir) / "target_screening"
    table = transform_folders(data_dir, folder, OUTPUT_PREFIX, "inner")
    # Each target duplicates its market's whole table, so replicate after the shuffle and never persist the copies.
    examples = folder_examples(
        spread(table, MARKET_KEYS, n_rows=table.count()), targets, holdout_share
    )
    tuned = select_best_models(
        tune_lasso(examples, TARGET_KEYS, TUNED_DESIGN.folds, alphas, partitioned=True)
    )
    models = save_fitted(
        folder,
        "models",
        tuned.join(folder_feature_names(table, targets), TARGET_KEYS),
        TARGET_KEYS,
    )

    selected = rank_features(models, TARGET_KEYS).filter("selected")
    export_csv(
        folder,
        "selected_features",
        selected.select(*TARGET_KEYS, "feature_rank", "feature_name", "weight"),
    )

    models = models.withColumn(
        "n_selected", size(F.filter("weights", lambda weight: weight != 0))
    )
    holdout = held_out_rows(examples).withColumnRenamed("label", "actual")
    predictions = predict_linear(
        holdout, models, TARGET_KEYS, keep=["alpha", "n_selected"], how="left"
    )
    group_keys = [*TARGET_KEYS, "n_train", "alpha", "n_selected"]
    metrics = error_metrics(
        predictions,
        group_keys,
        count("*").alias("n_test"),
        avg("actual").alias("test_mean"),
    )
    columns = ["n_train", "n_test", "test_mean", "alpha", "n_selected", "rmse", "mae"]
    result = folder.save("metrics", metrics.select(*TARGET_KEYS, *columns))
    _export_skipped_targets(folder, read_series_files(spark, data_dir), targets, result)
    return result


def screen_folder_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen every series in every data folder with five alpha values, holding out the last 25% of months."""
    return screen_targets(spark, data_dir, output_dir, None, BROAD_SHARE, BROAD_ALPHAS)


def _export_skipped_targets(
    folder: Folder, files: DataFrame, targets: Sequence[str] | None, metrics: DataFrame
) -> None:
    requested = files.select("market_id").distinct()
    if targets is not None:
        requested = requested.withColumn(
            "target_name", explode(lit(sorted(set(targets))).cast("array<string>"))
        )
    skip_reason = (
        when(isnull("n_train"), "no_complete_month_with_target")
        .when(col("n_train") <= TUNED_DESIGN.folds.count, "too_few_train_rows")
        .when(isnull("alpha"), "fit_failed")
    )
    outcomes = requested.join(metrics, requested.columns, "left").select(
        *TARGET_KEYS, skip_reason.alias("reason")
    )
    export_csv(folder, "skipped_targets", outcomes.filter("reason IS NOT NULL"))
