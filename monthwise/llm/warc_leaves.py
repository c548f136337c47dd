"""Hash the records of a WARC collection, splitting large files across tasks.

WARC has no sync markers, so each task starts at the first intact record in its part. This is wrong only when the
part begins inside a record that contains a nested archive. In that case the correct start offset is derived from
the preceding parts and the part is rehashed, so the result matches a sequential scan of each file.
"""

import io
import math
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_replace,
    replace,
    sequence,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from monthwise.llm.warc_records import split_records
from monthwise.storage.files import resolve_filesystem
from monthwise.storage.folder import Folder, materialize

PART_KEYS = ["file", "part"]
LEAF_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "part": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)
PART_BYTES = 128 << 20
READ_BUFFER_BYTES = 4 << 20
LEAVES_PER_BATCH = 10_000


def hash_records(
    spark: SparkSession, archive_dir: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return one row per record or unreadable byte range under ``archive_dir``, with its location and SHA-256."""
    if part_bytes < 1:
        raise ValueError("a part needs at least one byte")
    parts = materialize(_plan_parts(spark, archive_dir, part_bytes))
    leaves = materialize(_compute_leaves(parts, part_bytes))
    while True:
        parts = materialize(_validate_part_starts(parts, leaves))
        misread = parts.where("misread")
        if misread.isEmpty():
            return leaves.drop("part")
        leaves = materialize(
            leaves.join(misread, PART_KEYS, "left_anti").unionByName(
                _compute_leaves(misread, part_bytes)
            )
        )


def _plan_parts(spark: SparkSession, archive_dir: str, part_bytes: int) -> DataFrame:
    """Split files into parts keyed by first byte offset. Spark doesn't read them, as ``content`` isn't selected."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    uri = col("_metadata.file_path")
    root = Folder(spark, archive_dir).uri_path()
    relative_uri = regexp_replace(uri, f"^[^/]*(//[^/]*)?{re.escape(root)}/", "")
    relative_path = url_decode(replace(relative_uri, lit("+"), lit("%2B")))
    files = reader.load(archive_dir).select(
        relative_path.alias("file"), uri.alias("uri"), col("length").alias("size")
    )
    part_offsets = sequence(lit(0), col("size") - 1, lit(part_bytes))
    parts = files.where("size > 0").withColumn("part", explode(part_offsets))
    return parts.withColumns(
        {"start": col("part"), "stop": least(col("part") + part_bytes, "size")}
    )


def _compute_leaves(parts: DataFrame, part_bytes: int) -> DataFrame:
    n_bytes = parts.agg(F.sum(col("stop") - col("part"))).first()[0] or 0
    n_tasks = max(
        parts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / part_bytes),
    )
    return parts.repartition(n_tasks).mapInArrow(
        _hash_parts, from_arrow_schema(LEAF_SCHEMA)
    )


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = resolve_filesystem(part["uri"])
        with file_system.open_input_file(path) as raw, io.BufferedReader(
            raw, READ_BUFFER_BYTES
        ) as file:
            records = split_records(file, part["size"], part["start"], part["stop"])
            leaves = (
                {"file": part["file"], "part": part["part"], **record._asdict()}
                for record in records
            )
            while leaf_batch := list(islice(leaves, LEAVES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(leaf_batch, LEAF_SCHEMA)


def _validate_part_starts(parts: DataFrame, leaves: DataFrame) -> DataFrame:
    """Flag parts that don't start where the preceding parts end as ``misread``, and correct their start offsets.

    All parts before a file's first misread part are correct, so each pass fixes at least that one.
    """
    end = F.max(col("offset") + col("length"))
    hashed_ranges = leaves.groupBy(*PART_KEYS).agg(
        F.min("offset").alias("first"), end.alias("end")
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_start = greatest("part", F.max("end").over(preceding_window))
    is_misread = (expected_start < col("start")) | (
        expected_start > coalesce("first", expected_start)
    )
    updated_cols = {
        "start": when(is_misread, expected_start).otherwise(col("start")),
        "misread": is_misread,
    }
    return (
        parts.join(hashed_ranges, PART_KEYS, "left")
        .withColumns(updated_cols)
        .drop("first", "end")
    )
