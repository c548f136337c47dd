"""Indicator and target definitions and feature engineering shared by the forecasting jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr

from monthwise.functions.dates import calendar_parts
from monthwise.functions.numeric import encode_cyclical
from monthwise.operators.align import JoinKind, align_wide
from monthwise.operators.clean import drop_null_rows, fill_zero_with_flags
from monthwise.operators.resample import INDICATOR
from monthwise.operators.skew import spread
from monthwise.operators.splits import TRAIN_SHARE, split_by_time
from monthwise.operators.windows import (
    lag_columns,
    mean_and_stddev,
    zero_out_float_noise,
)

MARKET_KEYS = ("market_id",)
INDICATORS = (
    "gold",
    "fx_reserves",
    "inflation",
    "oil",
    "interest_rate",
    "equity_index",
    "fx_rate",
    "money_supply",
)
OUTER_MERGE_START = date(2005, 1, 1)
FEATURE_LAGS = (1, 3, 12)
ROLLING_INDICATORS = ("equity_index", "oil", "gold")
ROLLING_WINDOW_SIZE = 3
DERIVED_FEATURES = {
    "real_interest": "interest_rate - inflation",
    "oil_local": "oil * fx_rate",
}
SAME_MONTH_FEATURES = (
    *INDICATORS,
    *DERIVED_FEATURES,
    *(f"{name}_naflag" for name in INDICATORS),
)

# Non-feature columns of a training set.
EXAMPLE_COLUMNS = ("market_id", "month_start", "row_no", "n_train", "split", "label")


@dataclass(frozen=True)
class Target:
    """A forecast target: the indicator name, the join type for merging indicators, and the features to exclude."""

    name: str
    merge: JoinKind
    excluded: Sequence[str] = ()


EQUITY = Target("equity_index", merge="inner")
FX = Target("fx_rate", merge="outer")
TARGETS = (EQUITY, FX)


def align_indicators(observations: DataFrame, how: JoinKind) -> DataFrame:
    """Pivot to one row per market and month, with each indicator's last finite value of the month or null."""
    return align_wide(observations, MARKET_KEYS, INDICATORS, INDICATOR, how)


def filter_from_outer_merge_start(observations: DataFrame) -> DataFrame:
    """Keep observations on or after ``OUTER_MERGE_START``. Filtering before the merge enables predicate pushdown."""
    return observations.filter(col("obs_date") >= OUTER_MERGE_START)


def merge_indicators(observations: DataFrame, how: JoinKind) -> DataFrame:
    """Merge indicators into a wide table with calendar columns. An outer merge zero-fills and flags missing values."""
    if how == "inner":
        return align_indicators(observations, how).withColumns(
            calendar_parts("month_start")
        )
    panel = align_indicators(
        filter_from_outer_merge_start(observations), how
    ).withColumns(calendar_parts("month_start"))
    return fill_zero_with_flags(spread(panel, MARKET_KEYS), MARKET_KEYS, INDICATORS)


def build_features(
    merged: DataFrame, derived: Mapping[str, str] = DERIVED_FEATURES
) -> DataFrame:
    """Add seasonal, ``derived`` (name to SQL expression), lag and rolling features, then drop rows with nulls.

    Lags are row offsets within a market, so they span more calendar months where the merge has dropped a month.
    """
    window = Window.partitionBy(*MARKET_KEYS).orderBy("month_start")
    lag_cols, rolling_lags, rolling_cols = {}, {}, {}
    for name in INDICATORS:
        lag_cols |= lag_columns(name, window, FEATURE_LAGS, f"{name}_lag")
    for name in ROLLING_INDICATORS:
        indicator_lags = lag_columns(
            name, window, range(1, ROLLING_WINDOW_SIZE + 1), f"{name}_lag"
        )
        mean, stddev = mean_and_stddev(list(indicator_lags))
        rolling_cols |= {
            f"{name}_roll_mean{ROLLING_WINDOW_SIZE}": mean,
            f"{name}_roll_std{ROLLING_WINDOW_SIZE}": stddev,
        }
        rolling_lags |= indicator_lags
    month_sin, month_cos = encode_cyclical("cal_month", 12)
    derived_cols = {
        "month_sin": month_sin,
        "month_cos": month_cos,
        "fx_rate_diff": expr("fx_rate_lag1 - fx_rate_lag2"),
    }
    derived_cols |= {name: expr(expression) for name, expression in derived.items()}

    lagged = spread(merged, MARKET_KEYS).withColumns(
        lag_cols | rolling_lags | lag_columns("fx_rate", window, [2], "fx_rate_lag")
    )
    features = zero_out_float_noise(
        lagged.withColumns(derived_cols | rolling_cols), [*derived_cols, *rolling_cols]
    )
    return drop_null_rows(
        features.selectExpr(*merged.columns, *derived_cols, *lag_cols, *rolling_cols)
    )


def split_features(
    features: DataFrame, target: Target, share: float = TRAIN_SHARE
) -> DataFrame:
    """Split by time and return ``EXAMPLE_COLUMNS`` plus features as doubles, keeping markets with no training rows."""
    names = [
        name
        for name in features.columns
        if name not in (*EXAMPLE_COLUMNS, target.name, *target.excluded)
    ]
    labelled = split_by_time(features, MARKET_KEYS, share=share).withColumnRenamed(
        target.name, "label"
    )
    return labelled.selectExpr(
        *EXAMPLE_COLUMNS, *[f"double({name}) AS {name}" for name in names]
    )


def build_training_set(
    features: DataFrame, target: Target, share: float = TRAIN_SHARE
) -> DataFrame:
    """Apply :func:`split_features` and drop markets with no training rows."""
    return split_features(features, target, share).filter("n_train > 0")


def get_feature_names(df: DataFrame) -> list[str]:
    """Return a training set's feature names in the order used by :func:`assemble_features`."""
    return [name for name in df.columns if name not in EXAMPLE_COLUMNS]


def assemble_features(df: DataFrame) -> DataFrame:
    """Convert a training set to the model input format: ``EXAMPLE_COLUMNS`` and a single ``features`` array."""
    return df.selectExpr(
        *EXAMPLE_COLUMNS, f"array({', '.join(get_feature_names(df))}) AS features"
    )
