"""Score and evaluate the linear models in the ``saved_models`` table without refitting them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from monthwise.models.saved import (
    MODEL_KEYS,
    validate_models,
    get_latest_models,
    predict_saved,
)
from monthwise.operators.metrics import error_metrics
from monthwise.operators.splits import held_out_rows
from monthwise.plans.modelling import read_features
from monthwise.plans.panel import (
    TARGETS,
    assemble_features,
    get_feature_names,
    split_features,
)
from monthwise.sources.tables import read_table
from monthwise.storage.exports import export_csv
from monthwise.storage.folder import Folder, materialize, get_output_folder

MODEL_COLUMNS = ("model_id", *MODEL_KEYS)
PREDICTION_COLUMNS = (*MODEL_COLUMNS, "month_start", "actual", "predicted")


def score_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each market's full feature history with its latest saved models, and report invalid models.

    A model with a missing parameter or an unknown feature produces no rows and does not affect the others.
    """
    folder = get_output_folder(spark, output_dir) / "saved_model_scores"
    return folder.save(
        "predictions", _score(data_dir, folder).select(*PREDICTION_COLUMNS)
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the latest saved models on the current test split.

    Both the test predictions and the metrics are saved, to show which supplied models have degraded over time.
    """
    folder = get_output_folder(spark, output_dir) / "saved_model_evaluation"
    holdout = held_out_rows(_score(data_dir, folder)).filter("n_train > 0")
    predictions = folder.save("test_predictions", holdout.select(*PREDICTION_COLUMNS))
    metrics = error_metrics(predictions, MODEL_COLUMNS)
    return folder.save(
        "metrics",
        metrics.selectExpr(*MODEL_COLUMNS, "n_scored AS n_test", "rmse", "mae", "r2"),
    )


def _score(data_dir: str, folder: Folder) -> DataFrame:
    spark = folder.spark
    feature_tables = {
        target.name: split_features(read_features(spark, data_dir, target), target)
        for target in TARGETS
    }
    feature_names = {
        target: get_feature_names(table) for target, table in feature_tables.items()
    }
    models = materialize(
        validate_models(
            get_latest_models(read_table(spark, data_dir, "saved_models")),
            feature_names,
        )
    )
    export_csv(
        folder,
        "unusable_models",
        models.filter("problem IS NOT NULL").select(*MODEL_COLUMNS, "problem"),
    )
    predictions = [
        predict_saved(
            assemble_features(table), models.filter(col("target_name") == target)
        )
        for target, table in feature_tables.items()
    ]
    return reduce(DataFrame.unionByName, predictions).withColumnRenamed(
        "label", "actual"
    )
