"""Forecast accuracy and descriptive statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from monthwise.functions.aggregates import mean, population_variance, sample_stddev
from monthwise.functions.numeric import is_finite

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def error_metrics(
    predictions_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute error metrics per key over the rows where both ``actual`` and ``predicted`` are non-null.

    Returns ``n_scored``, ``mean_error``, ``mse``, ``rmse``, ``mae``, ``mape_pct``, ``r2``, ``actual_mean``,
    ``actual_variance`` and any ``extra_aggs``; Spark prunes those that the caller doesn't use. R2 is null for
    fewer than two rows. For constant actuals it is 1 if the predictions match exactly and 0 otherwise.
    """
    error = col("actual") - col("predicted")
    scored_actual = when(isnotnull("predicted"), col("actual"))
    metrics_df = predictions_df.groupBy(*keys).agg(
        count(error).alias("n_scored"),
        avg(error).alias("mean_error"),
        avg(error * error).alias("mse"),
        avg(F.abs(error)).alias("mae"),
        (100 * avg(F.abs(try_divide(error, "actual")))).alias("mape_pct"),
        mean(scored_actual).alias("actual_mean"),
        population_variance(scored_actual).alias("actual_variance"),
        *extra_aggs,
    )
    mse = col("mse")
    variance = col("actual_variance")
    r2 = when(variance > 0, 1 - mse / variance).when(mse == 0, 1.0).otherwise(0.0)
    return metrics_df.withColumns(
        {"rmse": sqrt(mse), "r2": when(col("n_scored") >= 2, r2)}
    )


def describe(
    df: DataFrame, keys: Sequence[str], value_col: str, approximate: bool = False
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each key's non-null values.

    Exact quartiles are interpolated and hold a key's distinct values in memory, which suits date-level series.
    ``approximate`` uses a mergeable sketch instead, which scales to any number of rows per key.
    """
    probabilities = [0.25, 0.5, 0.75]
    quartiles = (
        percentile_approx(value_col, probabilities, SKETCH_ACCURACY)
        if approximate
        else percentile(value_col, probabilities)
    )
    return df.groupBy(*keys).agg(
        count(value_col).alias("n_values"),
        mean(value_col).alias("mean_value"),
        sample_stddev(value_col).alias("std_value"),
        F.min(value_col).alias("min_value"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median_value"),
        quartiles[2].alias("q3"),
        F.max(value_col).alias("max_value"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``n_not_finite`` in a single pass, with one row per ``column_name``."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_null"),
            count_if(~is_finite(name) if dtype == "double" else lit(False)).alias(
                "n_not_finite"
            ),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def pivot_predictions(
    predictions_df: DataFrame, keys: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with ``actual`` and a prediction column for each ``model_name`` in ``models``.

    ``actual`` is the first non-null value, in the order of ``models``.
    """

    def get_model_value(column: str, model: str) -> Column:
        return F.max(when(col("model_name") == model, col(column)))

    actual = coalesce(*[get_model_value("actual", model) for model in models])
    return (
        predictions_df.filter(col("model_name").isin(*models))
        .groupBy(*keys)
        .agg(
            actual.alias("actual"),
            *[get_model_value("predicted", model).alias(model) for model in models],
        )
    )
