"""Statistical series from the stream of API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from monthwise.sources.statistical import best_responses, validate_responses
from monthwise.storage.exports import export_csv
from monthwise.storage.folder import Folder, materialized, get_output_folder
from monthwise.storage.keyed_table import KeyedTable
from monthwise.streaming.runner import (
    BATCH_BYTES,
    read_backfill_stream,
    process_available_batches,
)


def stream_statistical_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Refresh statistical series as responses arrive. Invalid or stale responses never overwrite a valid history."""
    folder = get_output_folder(spark, output_dir) / "statistical_refresh"
    stream_df = read_backfill_stream(
        data_dir, "stat_responses", "fetched_at", folder, batch_bytes
    )
    return maintain_statistical_series(stream_df, folder)


def maintain_statistical_series(responses: DataFrame, folder: Folder) -> DataFrame:
    """Export each batch's rejected responses and upsert the latest accepted response per ``source_code``.

    Each series' full history is stored in a single row, so it is replaced atomically.
    """
    table = KeyedTable(folder / "histories", ["source_code"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as validated_df:
            rejected_df = validated_df.filter("verdict != 'accepted'").drop(
                "observations"
            )
            export_csv(folder / "refused_responses", f"batch={batch_id}", rejected_df)
            table.merge(
                best_responses(validated_df.filter("verdict = 'accepted'")),
                best_responses,
            )

    process_available_batches(validate_responses(responses), folder, process_batch)
    return table.read().select("source_code", "response_id", inline("observations"))
