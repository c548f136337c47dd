"""Incremental forecast accuracy metrics from the stream of prediction lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from monthwise.operators.metrics import error_metrics
from monthwise.operators.windows import zero_out_float_noise
from monthwise.sources.forecast_files import FILE_KEYS, clean_lines, last_lines
from monthwise.storage.folder import Folder, get_output_folder
from monthwise.storage.keyed_table import KeyedTable
from monthwise.streaming.runner import (
    BATCH_BYTES,
    read_backfill_stream,
    process_available_batches,
)

ERROR_METRICS = ("mean_error", "mse", "mae", "mape_pct")


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update each published model's error metrics as prediction lines and corrections arrive.

    A correction supersedes the previous line for the same date, even if its own values are missing.
    """
    folder = get_output_folder(spark, output_dir) / "forecast_accuracy"
    stream_df = read_backfill_stream(
        data_dir, "forecast_lines", "line_no", folder, batch_bytes
    )
    return maintain_accuracy(stream_df, folder)


def maintain_accuracy(lines: DataFrame, folder: Folder) -> DataFrame:
    """Upsert the latest line per forecast file and date, and recompute the metrics of the files in each batch.

    Recomputing avoids the floating-point drift caused by subtracting superseded lines from running sums.
    """
    lines_table = KeyedTable(folder / "lines", [*FILE_KEYS, "forecast_date"])
    metrics_table = KeyedTable(folder / "measures", FILE_KEYS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_keys_df = lines_table.merge(clean_lines(batch_df), last_lines).select(
            *FILE_KEYS
        )
        affected_lines_df = lines_table.matching(affected_keys_df)
        scored_date = when(
            isnotnull("actual") & isnotnull("predicted"), col("forecast_date")
        )
        metrics_df = error_metrics(
            affected_lines_df, FILE_KEYS, F.max(scored_date).alias("last_date")
        )
        metrics_table.upsert(
            zero_out_float_noise(
                metrics_df.select(*FILE_KEYS, "n_scored", "last_date", *ERROR_METRICS),
                ERROR_METRICS,
            )
        )

    process_available_batches(lines, folder, process_batch)
    return metrics_table.read().filter("n_scored > 0")
