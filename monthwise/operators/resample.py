"""Resample observations of any frequency to one value per period.

This step removes most of the data volume. It uses plain aggregates, which Spark partially aggregates before
the shuffle regardless of series size. The output is bounded by the calendar to a few hundred months per
series, which is what makes the downstream windows and per-market tasks safe.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    isnotnull,
    last_day,
    lead,
    lit,
    sequence,
    when,
)

from monthwise.functions.aggregates import finite_observation_struct
from monthwise.functions.dates import month_number, truncate_to_month


class ObservationColumns(NamedTuple):
    """Column names for an observation's event time, arrival order and value."""

    time: str
    arrival: str
    value: str


INDICATOR = ObservationColumns("obs_date", "loaded_at", "obs_value")
CLOSE = ObservationColumns("bar_ts", "fetched_at", "close_price")


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    obs_cols: ObservationColumns,
    *extra_aggs: Column
) -> DataFrame:
    """Return each key's latest finite observation, breaking ties by latest arrival, then largest value.

    The observation columns are null if the key has no finite value. The result has the same shape as the input,
    so it can be stored and re-aggregated with later rows. ``extra_aggs`` are additional aggregate expressions.
    """
    order_cols = [
        name for name in (obs_cols.time, obs_cols.arrival) if name not in keys
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(finite_observation_struct(obs_cols.value, order_cols)).alias("_last"),
        *extra_aggs,
    )
    return latest_df.select("*", "_last.*").drop("_last")


def get_latest_per_month(
    df: DataFrame,
    keys: Sequence[str],
    obs_cols: ObservationColumns,
    *extra_aggs: Column
) -> DataFrame:
    """Return the latest finite observation per key and ``month_start``, ignoring rows with a null event time."""
    dated_df = df.filter(isnotnull(obs_cols.time)).withColumn(
        "month_start", truncate_to_month(obs_cols.time)
    )
    return get_latest_per_key(dated_df, [*keys, "month_start"], obs_cols, *extra_aggs)


def add_missing_months(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for every month that is missing between a series' first and last ``month_start``.

    Each row is exploded to cover the gap that follows it. This avoids a join to a calendar table and keeps
    the rows partitioned by series for the windows that usually follow.
    """
    month = month_number("month_start")
    next_month = lead(month).over(Window.partitionBy(*keys).orderBy("month_start"))
    gaps_df = monthly_df.withColumn("_gap", coalesce(next_month - month - 1, lit(0)))
    exploded_df = gaps_df.withColumn("_step", explode(sequence(lit(0), "_gap")))
    is_original_row = col("_step") == 0
    value_cols = [
        name for name in monthly_df.columns if name not in (*keys, "month_start")
    ]
    return exploded_df.select(
        *keys,
        add_months("month_start", "_step").alias("month_start"),
        *[when(is_original_row, col(name)).alias(name) for name in value_cols],
    )


def resample_monthly(
    df: DataFrame, keys: Sequence[str], obs_cols: ObservationColumns
) -> DataFrame:
    """Resample to one row per month in each series' date range, holding the last finite value or null."""
    monthly_df = get_latest_per_month(df, keys, obs_cols).select(
        *keys, "month_start", obs_cols.value
    )
    return add_missing_months(monthly_df, keys)


def to_month_end(monthly_df: DataFrame) -> DataFrame:
    """Replace ``month_start`` with ``month_end``, the date convention used by published series."""
    month_end_df = monthly_df.withColumn("month_start", last_day("month_start"))
    return month_end_df.withColumnRenamed("month_start", "month_end")
