"""Lags, rolling statistics and recent percent change.

Offsets are row-based, so they match calendar months only for series without gaps. Rolling statistics are
computed from lag columns: these expressions use code generation, whereas Spark re-aggregates a sliding
frame for every row. Nulls also propagate to the result without needing a separate count.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from monthwise.functions.numeric import ZERO_TOLERANCE, percent_change

LAGS = (1, 3, 6, 12)
ROLLING_SIZES = (3, 6, 12)
CHANGE_LOOKBACK_ROWS = 30


def lag_columns(
    value_col: str, window: WindowSpec, lags: Iterable[int], prefix: str = "lag_"
) -> dict[str, Column]:
    """Return lag expressions keyed by ``<prefix><lag>``, for use with ``withColumns``."""
    return {f"{prefix}{lag}": F.lag(value_col, lag).over(window) for lag in lags}


def mean_and_stddev(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return the row-wise mean and sample standard deviation of two or more columns, or null if any is null.

    Values are shifted by the first column to avoid precision loss at large magnitudes. Identical values
    give exactly that value as the mean and zero as the standard deviation.
    """
    first, *others = (f"`{name}`" for name in columns)
    offsets = [f"({other} - {first})" for other in others]
    total = " + ".join(offsets)
    sum_squares = " + ".join(f"{offset} * {offset}" for offset in offsets)
    n = len(columns)
    return expr(f"{first} + ({total}) / {n}"), expr(
        f"sqrt(({sum_squares} - pow({total}, 2) / {n}) / {n - 1})"
    )


def lag_and_rolling_column_names(
    lags: Sequence[int] = LAGS, sizes: Sequence[int] = ROLLING_SIZES
) -> list[str]:
    """Return the names of the columns added by :func:`add_lag_and_rolling_features`."""
    rolling_names = [
        f"rolling_{statistic}_{size}" for size in sizes for statistic in ("mean", "std")
    ]
    return [f"lag_{lag}" for lag in lags] + rolling_names


def add_lag_and_rolling_features(
    monthly: DataFrame,
    keys: Sequence[str],
    value_col: str = "obs_value",
    lags: Sequence[int] = LAGS,
    sizes: Sequence[int] = ROLLING_SIZES,
) -> DataFrame:
    """Add ``lag_K`` per lag, and ``rolling_mean_W`` and ``rolling_std_W`` over W rows ending at the current row."""
    window = Window.partitionBy(*keys).orderBy("month_start")
    lag_cols = lag_columns(
        value_col, window, sorted({*lags, *range(1, max(sizes, default=1))})
    )
    rolling_cols = {}
    for size in sizes:
        mean, stddev = mean_and_stddev([value_col, *lag_cols][:size])
        rolling_cols |= {f"rolling_mean_{size}": mean, f"rolling_std_{size}": stddev}
    features = monthly.withColumns(lag_cols).withColumns(rolling_cols)
    cleaned = zero_out_float_noise(features, [f"rolling_std_{size}" for size in sizes])
    return cleaned.select(*monthly.columns, *lag_and_rolling_column_names(lags, sizes))


def zero_out_float_noise(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set values within ``ZERO_TOLERANCE`` of zero to exactly zero in the given columns."""
    return df.withColumns(
        {
            name: expr(f"if(abs(`{name}`) < {ZERO_TOLERANCE}, 0, `{name}`)")
            for name in columns
        }
    )


def recent_percent_change(
    latest: Column, base: Column, n_rows: Column, lookback: int = CHANGE_LOOKBACK_ROWS
) -> Column:
    """Return the percent change from the ``lookback``-th last row to the last, or 0 unless ``n_rows > lookback``."""
    return when(n_rows > lookback, percent_change(latest, base)).otherwise(0.0)
