"""Align each key's series, identified by ``series_name``, to a common monthly calendar.

``how='inner'`` keeps the months present in every series, even if their values are null. ``how='outer'``
keeps the months present in any series.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
)

from monthwise.functions.aggregates import finite_observation_struct
from monthwise.functions.dates import truncate_to_month
from monthwise.operators.resample import ObservationColumns
from monthwise.operators.skew import spread

JoinKind = Literal["inner", "outer"]


def align_wide(
    df: DataFrame,
    keys: Sequence[str],
    series_names: Sequence[str],
    obs_cols: ObservationColumns,
    how: JoinKind,
) -> DataFrame:
    """Pivot to one row per key and ``month_start``, with a column for each named series' last finite value.

    A month is present in a series if the series has a row in it. A single aggregation resamples and pivots,
    which avoids one join per series and the fan-out that duplicate rows would cause in a join.
    """
    _validate_join_kind(how)
    series_name = col("series_name")
    observations_df = df.filter(
        series_name.isin(*series_names) & isnotnull(obs_cols.time)
    ).select(
        *keys,
        truncate_to_month(obs_cols.time).alias("month_start"),
        (array_position(lit(list(series_names)), series_name) - 1).alias("_series"),
        finite_observation_struct(
            obs_cols.value, [obs_cols.time, obs_cols.arrival]
        ).alias("_reading"),
    )
    pivot_exprs = [
        expr(f"max(_reading) FILTER (WHERE _series = {position})")[
            obs_cols.value
        ].alias(column)
        for position, column in enumerate(series_names)
    ]
    n_present = expr("bit_count(bit_or(shiftleft(1L, _series)))").alias("_present")
    wide_df = observations_df.groupBy(*keys, "month_start").agg(n_present, *pivot_exprs)
    if how == "inner":
        if len(series_names) > 64:
            raise ValueError(
                "an inner alignment takes at most 64 series; use align_long for more"
            )
        wide_df = wide_df.filter(col("_present") == len(series_names))
    return wide_df.drop("_present")


def align_long(
    monthly_df: DataFrame,
    keys: Sequence[str],
    how: JoinKind,
    value_col: str = "obs_value",
    n_rows: int = 0,
) -> DataFrame:
    """Return one row per key, series and aligned ``month_start``. Each key may have its own set of series.

    A series covers every month from its first row to its last, with null values for missing months. The result
    is partitioned by ``keys``, and a large ``n_rows`` increases the partition count.
    """
    _validate_join_kind(how)
    series_keys = [*keys, "series_name"]
    date_ranges_df = monthly_df.groupBy(*series_keys).agg(
        F.min("month_start").alias("_first"), F.max("month_start").alias("_last")
    )
    months = expr("sequence(_first, _last, INTERVAL 1 MONTH)")
    if how == "inner":
        overlap_df = date_ranges_df.groupBy(*keys).agg(
            F.max("_first").alias("_first"), F.min("_last").alias("_last")
        )
        calendars_df = overlap_df.filter("_first <= _last").select(
            *keys, months.alias("_calendar")
        )
    else:
        months_df = date_ranges_df.select(*keys, explode(months).alias("month_start"))
        calendars_df = months_df.groupBy(*keys).agg(
            collect_set("month_start").alias("_calendar")
        )

    # Combine observations and the date spine in one shuffle by key, which windows over series or months can reuse.
    spine_df = date_ranges_df.join(calendars_df, list(keys)).select(
        *series_keys, "_calendar", lit(True).alias("_wanted")
    )
    observations_df = monthly_df.select(
        *series_keys, array("month_start").alias("_calendar"), value_col
    )
    return (
        spread(
            spine_df.unionByName(observations_df, allowMissingColumns=True),
            keys,
            n_rows=n_rows,
        )
        .withColumn("month_start", explode("_calendar"))
        .groupBy(*series_keys, "month_start")
        .agg(F.max(value_col).alias(value_col), F.max("_wanted").alias("_wanted"))
        .filter("_wanted")
        .drop("_wanted")
    )


def _validate_join_kind(how: str) -> None:
    if how not in ("inner", "outer"):
        raise ValueError(f"how must be 'inner' or 'outer', not {how!r}")
