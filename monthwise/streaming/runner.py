"""Read incoming files as a stream and process them in micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from monthwise.sources.tables import SCHEMAS, read_table, table_path
from monthwise.storage.folder import Folder

BATCH_BYTES = 64 << 30
MIN_BATCHES = 3
# By default Spark skips files over a week older than the newest it has seen, which can miss moved or restored files.
MAX_FILE_AGE = "365000d"
SOURCE_METADATA_FILE = "_source.json"


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files in a directory, regardless of age, using the input table's declared schema.

    Each micro-batch reads as many files as fit in ``batch_bytes``, and at least one.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    ).parquet(path)


def read_backfill_stream(
    data_dir: str,
    table_name: str,
    arrival_col: str,
    folder: Folder,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a stream that delivers each row once, in micro-batches of at most ``batch_bytes``.

    A directory is streamed in place. Spark can't stream a single file, so its rows are copied to small landing files,
    range-partitioned by ``arrival_col``. If that file is later replaced, only new rows are copied. The first run
    records which source the checkpoint belongs to, and running against another source raises ``ValueError``.
    """
    source = Folder(folder.spark, table_path(data_dir, table_name))
    landing = folder / "landing"
    saved_metadata = folder.read_note(SOURCE_METADATA_FILE)
    metadata = {
        "table": source.uri(),
        "copied": source.is_file() or bool(saved_metadata and saved_metadata["copied"]),
    }
    if saved_metadata is None:
        folder.write_note(SOURCE_METADATA_FILE, metadata)
    elif saved_metadata != metadata:
        raise ValueError(
            f"the checkpoint in {folder.path} belongs to the files of {saved_metadata['table']}"
        )

    n_bytes = source.size()
    n_batches = max(MIN_BATCHES, math.ceil(n_bytes / batch_bytes))
    if not metadata["copied"]:
        return read_file_stream(
            folder.spark,
            source.path,
            table_name,
            max(1, math.ceil(n_bytes / n_batches)),
        )
    source_version = [source.modified_at(), n_bytes]
    if landing.read_note("_version.json") != source_version:
        _land_new_rows(
            read_table(folder.spark, data_dir, table_name),
            arrival_col,
            landing,
            n_batches,
        )
        landing.write_note("_version.json", source_version)
    return read_file_stream(
        folder.spark, f"{landing.path}/[0-9]*", table_name, batch_bytes=1
    )


def process_available_batches(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each available micro-batch and its ID, blocking until all are processed."""
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.option(
        "checkpointLocation", (folder / "checkpoint").path
    ).start().awaitTermination()


def _land_new_rows(
    df: DataFrame, arrival_col: str, landing: Folder, n_files: int
) -> None:
    previous_loads = [name for name in landing.names() if landing.has(name)]
    for name in previous_loads:
        df = df.exceptAll(landing.load(name))
    landing.save(
        f"{len(previous_loads):06d}",
        df.repartitionByRange(n_files, arrival_col, *df.columns[:2]),
    )
