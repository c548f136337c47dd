"""Batch scoring for externally trained linear models, supplied with their scaler parameters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    forall,
    isnotnull,
    lit,
    max_by,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from monthwise.functions.arrays import string_array_literal
from monthwise.functions.numeric import is_finite
from monthwise.operators.skew import salted_join

MODEL_KEYS = ("market_id", "target_name", "model_name")
MODELS_PER_SALT_BUCKET = 500


def get_latest_models(models: DataFrame) -> DataFrame:
    """Return the latest version of each model, with no fallback to an older version if it is invalid."""
    version = max_by(
        struct("model_id", "intercept", "terms"), struct("trained_at", "model_id")
    )
    return (
        models.groupBy(*MODEL_KEYS)
        .agg(version.alias("version"))
        .select(*MODEL_KEYS, "version.*")
    )


def validate_models(
    models: DataFrame, features_by_target: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add each term's feature index as ``position``, and a ``problem`` column that is null for valid models."""
    known_features = lit(None).cast("array<string>")
    for target, names in features_by_target.items():
        known_features = when(
            col("target_name") == target, string_array_literal(names)
        ).otherwise(known_features)

    def with_position(term: Column) -> Column:
        return term.withField(
            "position",
            array_position(known_features, term.feature_name).cast("int") - 1,
        )

    def has_finite_values(term: Column) -> Column:
        scaler_checks = [
            is_finite(zeroifnull(value)) for value in (term.center, term.spread)
        ]
        return is_finite(term.weight) & scaler_checks[0] & scaler_checks[1]

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    failure_reason = (
        when(known_features.isNull(), "unknown_target")
        .when(is_not_true(forall("terms", isnotnull)), "missing_terms")
        .when(
            is_not_true(is_finite("intercept") & forall("terms", has_finite_values)),
            "bad_number",
        )
        .when(
            is_not_true(forall("terms", lambda term: term.position >= 0)),
            "unknown_feature",
        )
    )
    return models.withColumn("terms", transform("terms", with_position)).withColumn(
        "problem", failure_reason
    )


def predict_saved(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Score one target's valid models on their markets' examples, returning ``predicted`` per model and example."""

    def add_term(acc: Column, term: Column) -> Column:
        centered = col("features")[term.position] - zeroifnull(term.center)
        return acc + term.weight * centered / when(
            term.spread != 0, term.spread
        ).otherwise(1.0)

    joined = salted_join(
        models.filter("problem IS NULL"),
        examples,
        "market_id",
        xxhash64("model_id"),
        MODELS_PER_SALT_BUCKET,
    )
    return joined.withColumn("predicted", aggregate("terms", "intercept", add_term))
