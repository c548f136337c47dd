"""Build price bars and daily closes from raw downloads that contain duplicates and corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from monthwise.functions.numeric import is_finite
from monthwise.operators.resample import CLOSE, get_latest_per_key


def deduplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Return one row per ticker and ``bar_ts``, with the latest finite close, or null if there is none."""
    return get_latest_per_key(
        raw_bars.filter("bar_ts IS NOT NULL"), ["ticker", "bar_ts"], CLOSE
    )


def get_daily_closes(raw_bars: DataFrame, *extra_exprs: Column) -> DataFrame:
    """Return the last finite close per ticker and ``trade_date``, omitting days without one.

    An existing ``trade_date`` column is reused, which preserves the input's partitioning.
    """
    valid_bars = raw_bars.filter(isnotnull("bar_ts") & is_finite("close_price"))
    if "trade_date" not in valid_bars.columns:
        valid_bars = valid_bars.withColumn("trade_date", col("bar_ts").cast("date"))
    return get_latest_per_key(valid_bars, ["ticker", "trade_date"], CLOSE, *extra_exprs)
