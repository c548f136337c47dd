"""Month-end closes, daily closes and recent percent change from the price stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    get,
    inline,
    lit,
    make_dt_interval,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from monthwise.functions.numeric import is_finite
from monthwise.operators.resample import (
    CLOSE,
    get_latest_per_key,
    get_latest_per_month,
    to_month_end,
)
from monthwise.operators.windows import CHANGE_LOOKBACK_ROWS, recent_percent_change
from monthwise.sources.prices import get_daily_closes
from monthwise.storage.folder import Folder, get_output_folder
from monthwise.storage.keyed_table import KeyedTable
from monthwise.streaming.runner import (
    BATCH_BYTES,
    read_backfill_stream,
    process_available_batches,
)

MAX_DELAY_DAYS = 45


def stream_month_end_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update each ticker's month-end closes as price files arrive, including late bars and corrections."""
    folder = get_output_folder(spark, output_dir) / "month_end_close"
    stream_df = read_backfill_stream(
        data_dir, "price_bars", "fetched_at", folder, batch_bytes
    )
    return maintain_month_end_closes(stream_df, folder)


def stream_daily_last_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Aggregate the price stream to one close per ticker and day, dropping late-arriving bars.

    A bar is late if it was fetched more than 45 days after its event time. ``late_rows`` holds the count per batch.
    """
    folder = get_output_folder(spark, output_dir) / "daily_last_close"
    stream_df = read_backfill_stream(
        data_dir, "price_bars", "fetched_at", folder, batch_bytes
    )
    return maintain_daily_closes(stream_df, folder)


def stream_latest_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update each ticker's latest close and its percent change over the last 30 trading days."""
    folder = get_output_folder(spark, output_dir) / "latest_change"
    stream_df = read_backfill_stream(
        data_dir, "price_bars", "fetched_at", folder, batch_bytes
    )
    return maintain_latest_changes(stream_df, folder)


def maintain_month_end_closes(bars: DataFrame, folder: Folder) -> DataFrame:
    """Resample each batch to monthly closes and merge them into the stored table.

    Corrections can arrive arbitrarily late, so there is no watermark, and the table itself is the only state.
    """
    table = KeyedTable(
        folder / "closes", ["ticker", "month_start"], period="month_start"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(
            get_latest_per_month(batch_df, ["ticker"], CLOSE),
            lambda df: get_latest_per_key(df, table.keys, CLOSE),
        )

    process_available_batches(bars.select("ticker", *CLOSE), folder, process_batch)
    return to_month_end(
        table.read().selectExpr(*table.keys, "bar_ts AS close_ts", "close_price")
    )


def maintain_daily_closes(
    bars: DataFrame, folder: Folder, max_delay_days: int = MAX_DELAY_DAYS
) -> DataFrame:
    """Count each batch's late bars and merge the on-time bars into the daily closes.

    Lateness compares a row's fetch time with its own event time. A watermark would depend on other rows, drop
    on-time bars read out of order, and delay output for the latest days. The distinct bar count needs previous
    bars, which are stored by date and read only for the affected days. The same scan also computes the close.
    """
    closes_table = KeyedTable(
        folder / "closes", ["ticker", "trade_date"], period="trade_date"
    )
    bars_table = KeyedTable(
        folder / "bar_times", [*closes_table.keys, *CLOSE], period="trade_date"
    )
    is_late = col("fetched_at") > col("bar_ts") + make_dt_interval(lit(max_delay_days))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder.write_note(
            f"late_rows/batch={batch_id}.json",
            {"n_late": batch_df.filter(is_late).count()},
        )
        on_time_df = batch_df.filter(~is_late & is_finite("close_price"))
        affected_keys_df = bars_table.upsert(
            on_time_df.select(*bars_table.keys).distinct()
        ).select(*closes_table.keys)
        closes_table.upsert(
            get_daily_closes(
                bars_table.matching(affected_keys_df),
                count_distinct("bar_ts").alias("n_bars"),
            )
        )

    process_available_batches(
        bars.select("ticker", *CLOSE, col("bar_ts").cast("date").alias("trade_date")),
        folder,
        process_batch,
    )
    return closes_table.read().selectExpr(
        *closes_table.keys, "bar_ts AS close_ts", "close_price", "n_bars"
    )


def maintain_latest_changes(bars: DataFrame, folder: Folder) -> DataFrame:
    """Merge each batch into the latest 31 daily closes per ticker. Older closes cannot affect the result."""
    table = KeyedTable(folder / "changes", ["ticker"])

    def merge_recent_closes(df: DataFrame) -> DataFrame:
        daily_df = df.select("ticker", inline("recent"))
        return _compute_latest_changes(
            get_latest_per_key(daily_df, ["ticker", "trade_date"], CLOSE)
        )

    closes_df = bars.select("ticker", *CLOSE)
    process_available_batches(
        closes_df,
        folder,
        lambda batch_df, _: table.merge(
            _compute_latest_changes(get_daily_closes(batch_df)), merge_recent_closes
        ),
    )
    return table.read().drop("recent")


def _compute_latest_changes(daily_df: DataFrame) -> DataFrame:
    """Collect each ticker's ``recent`` daily closes, newest first, and compute its percent change from them."""
    recency_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("trade_date"))
    )
    recent_df = daily_df.withColumn("age", recency_rank).filter(
        col("age") <= CHANGE_LOOKBACK_ROWS + 1
    )
    recent_closes = sort_array(collect_list(struct("trade_date", *CLOSE)), asc=False)
    n_days = size("recent")
    latest = col("recent")[0]
    base = when(n_days > CHANGE_LOOKBACK_ROWS, get("recent", CHANGE_LOOKBACK_ROWS - 1))
    return (
        recent_df.groupBy("ticker")
        .agg(recent_closes.alias("recent"))
        .select(
            "ticker",
            "recent",
            latest.trade_date.alias("latest_date"),
            latest.close_price.alias("latest_close"),
            base.trade_date.alias("base_date"),
            base.close_price.alias("base_close"),
            recent_percent_change(latest.close_price, base.close_price, n_days).alias(
                "change_pct"
            ),
        )
    )
