"""Assign records to weighted shards with rendezvous hashing, using only Spark SQL.

Each shard is scored from a hash of the record's key and the shard id, and the highest-scoring shard is chosen.
Scores are independent across shards, so adding, removing or reweighting a shard only moves records into or out of
that shard, and only as many as its share requires.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    expr,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from monthwise.storage.folder import Folder

MAX_BLOCKS = 1 << 20


def equal_weights(n_shards: int) -> dict[int, float]:
    """Return uniform weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column | str, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key. Keys are distributed in proportion to weight, and ties go to the higher shard id.

    Set a shard's weight to 0 to drain it. Null is treated like any other key.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and at least one must be positive"
        )
    entries = (
        f"named_struct('shard', {shard:d}, 'weight', {float(w)!r}D)"
        for shard, w in weights.items()
        if w
    )

    def score_shard(entry: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key, entry["shard"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (log(uniform) / entry["weight"]).alias("score"),
            entry["shard"].alias("shard"),
        )

    return array_max(transform(expr(f"array({', '.join(entries)})"), score_shard))[
        "shard"
    ]


def assign_shards(
    records: DataFrame,
    weights: Mapping[int, float],
    key_col: str = "doc_id",
    unique_keys: bool = False,
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard in pseudorandom order.

    Records with the same key, including null, share a shard. Slots are ordered by a hash of the whole row, which
    spreads a hot key across tasks. With ``unique_keys``, only the key is hashed, which is cheaper. All rows are
    kept regardless of their other columns, and duplicate rows get consecutive slots. Existing ``shard`` and
    ``slot`` columns are overwritten. Empty input returns an empty result.

    To avoid sorting a whole shard in one task, each shard is split into blocks by hash prefix. Blocks are numbered
    in parallel and offset by the cumulative block sizes. Only the offsets, at most ``MAX_BLOCKS``, are broadcast.
    """
    if len(weights) > MAX_BLOCKS:
        raise ValueError(f"at most {MAX_BLOCKS} shards are supported")
    slot_hash = xxhash64(
        lit("slot"), key_col if unique_keys else struct("*").cast("string")
    )
    n_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = (
        max(1, min(16 * n_partitions, MAX_BLOCKS) // len(weights)).bit_length() - 1
    )
    sharded = records.select(
        rendezvous_shard(key_col, weights).alias("shard"),
        (shiftright(slot_hash, 64 - block_bits) if block_bits else lit(0)).alias(
            "block"
        ),
        struct(slot_hash.alias("draw"), col(key_col).alias("key")).alias("order"),
        struct("*").alias("row"),
    )
    shard_window = Window.partitionBy("shard").orderBy("block")
    sizes = sharded.groupBy("shard", "block").count()
    offsets = sizes.select(
        "shard",
        "block",
        (F.sum("count").over(shard_window) - col("count")).alias("first_slot"),
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("shard", "block").orderBy("order"))
        - 1
    )
    numbered = sharded.join(broadcast(offsets), ["shard", "block"], "left").withColumn(
        "slot", slot
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(
    records: DataFrame, path: str, weights: Mapping[int, float], key_col: str = "doc_id"
) -> DataFrame:
    """Write the result of :func:`assign_shards` as Parquet under ``shards/shard=N``, and return the written rows.

    The records are shuffled once. Each shard is written by multiple tasks, and each file is sorted by slot.
    Raises ``FileExistsError`` if shards already exist.
    """
    folder = Folder(records.sparkSession, path)
    if folder.names("shards"):
        raise FileExistsError(f"{path} already holds shards")
    sharded = assign_shards(records, weights, key_col).sortWithinPartitions(
        "shard", "slot"
    )
    return folder.save("shards", sharded, partition_by=["shard"], large_rows=True)


def find_records_to_move(
    sharded: DataFrame, weights: Mapping[int, float], key_col: str = "doc_id"
) -> DataFrame:
    """Return the records whose ``shard`` changes under new weights, with their ``new_shard``. Requires no shuffle.

    Records with a null shard always move, and duplicates move together. Other columns pass through, except that an
    existing ``new_shard`` column is overwritten.
    """
    reassigned = sharded.withColumn("new_shard", rendezvous_shard(key_col, weights))
    return reassigned.filter("shard IS DISTINCT FROM new_shard")
