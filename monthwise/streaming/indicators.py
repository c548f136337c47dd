"""Incremental merge-readiness and feature tables from the stream of indicator observations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_join,
    col,
    greatest,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from monthwise.functions.dates import truncate_to_month
from monthwise.functions.numeric import is_finite
from monthwise.operators.clean import forward_fill
from monthwise.operators.resample import (
    INDICATOR,
    add_missing_months,
    get_latest_per_key,
    get_latest_per_month,
    to_month_end,
)
from monthwise.operators.skew import spread
from monthwise.operators.windows import (
    LAGS,
    ROLLING_SIZES,
    add_lag_and_rolling_features,
)
from monthwise.plans.panel import INDICATORS
from monthwise.plans.series import MONTH_KEYS, SERIES_KEYS
from monthwise.storage.folder import Folder, materialized, get_output_folder
from monthwise.storage.keyed_table import KeyedTable
from monthwise.streaming.runner import (
    BATCH_BYTES,
    read_backfill_stream,
    process_available_batches,
)

# Number of subsequent months whose lag or rolling features can depend on a given month's value.
MAX_LOOKBACK_MONTHS = max(*LAGS, max(ROLLING_SIZES) - 1)


def stream_complete_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track, per market and month, whether all eight indicators are ready to merge and which are still missing.

    ``ready_at`` is when the last missing indicator first arrived, so later revisions don't change it.
    """
    folder = get_output_folder(spark, output_dir) / "complete_months"
    stream_df = read_backfill_stream(
        data_dir, "indicator_values", "loaded_at", folder, batch_bytes
    )
    return maintain_readiness(stream_df, folder)


def stream_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update the lag and rolling features of each series as new months, late data and revisions arrive."""
    folder = get_output_folder(spark, output_dir) / "feature_refresh"
    stream_df = read_backfill_stream(
        data_dir, "indicator_values", "loaded_at", folder, batch_bytes
    )
    return maintain_features(stream_df, folder)


def maintain_readiness(observations: DataFrame, folder: Folder) -> DataFrame:
    """Merge each batch into a table of the earliest load time of a valid value per indicator, market and month."""
    table = KeyedTable(
        folder / "readiness", ["market_id", "month_start"], period="month_start"
    )
    missing_indicators = array_compact(
        array(*[when(isnull(series), series) for series in sorted(INDICATORS)])
    )

    def aggregate_readiness(df: DataFrame) -> DataFrame:
        monthly_df = df.groupBy(*table.keys).agg(
            *[F.min(series).alias(series) for series in INDICATORS]
        )
        return monthly_df.select(
            "*",
            (len(INDICATORS) - size(missing_indicators)).alias("n_series"),
            array_join(missing_indicators, ",").alias("waiting_for"),
            when(size(missing_indicators) == 0, greatest(*INDICATORS)).alias(
                "ready_at"
            ),
        )

    series_name = col("series_name")
    valid_df = observations.filter(
        isnotnull("obs_date") & is_finite("obs_value") & series_name.isin(*INDICATORS)
    )
    load_time_cols = [
        when(series_name == series, col("loaded_at")).alias(series)
        for series in INDICATORS
    ]
    load_times_df = valid_df.select(
        "market_id", truncate_to_month("obs_date").alias("month_start"), *load_time_cols
    )
    process_available_batches(
        load_times_df,
        folder,
        lambda batch_df, _: table.merge(
            aggregate_readiness(batch_df), aggregate_readiness
        ),
    )
    return table.read().drop(*INDICATORS)


def maintain_features(observations: DataFrame, folder: Folder) -> DataFrame:
    """Recompute features for the series in each batch using their stored history, and upsert the affected rows.

    Each row stores its observation date and load time, so values and features are updated in a single write.
    Change detection uses only the observations, so feature columns are never read back or shuffled.
    """
    table = KeyedTable(folder / "features", MONTH_KEYS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(
            get_latest_per_month(batch_df, SERIES_KEYS, INDICATOR)
        ) as updates_df:
            stored_df = (
                table.matching(updates_df.select(*SERIES_KEYS))
                if table.exists()
                else updates_df.limit(0)
            )
            stored_df = stored_df.select(
                *updates_df.columns, struct(*INDICATOR).alias("stored")
            )
            combined_df = spread(
                updates_df.unionByName(stored_df, allowMissingColumns=True),
                SERIES_KEYS,
                n_rows=updates_df.count(),
            )
            monthly_df = get_latest_per_key(
                combined_df, MONTH_KEYS, INDICATOR, F.max("stored").alias("stored")
            )
            flagged_df = _flag_affected_months(
                add_missing_months(monthly_df, SERIES_KEYS)
            )
            table.upsert(
                add_lag_and_rolling_features(flagged_df, SERIES_KEYS)
                .filter("affected")
                .drop("affected")
            )

    process_available_batches(observations, folder, process_batch)
    return to_month_end(table.read().drop("obs_date", "loaded_at"))


def _flag_affected_months(monthly_df: DataFrame) -> DataFrame:
    """Flag months whose observation differs from ``stored`` or whose lookback window contains a changed value."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month_start")
    changed_month = when(
        ~col("stored.obs_value").eqNullSafe(col("obs_value")), col("month_start")
    )
    has_recent_change = col("month_start") <= add_months(
        forward_fill(changed_month, series_window), MAX_LOOKBACK_MONTHS
    )
    is_new_or_updated = ~col("stored").eqNullSafe(struct(*INDICATOR))
    return monthly_df.withColumn(
        "affected", is_new_or_updated | has_recent_change
    ).drop("stored")
