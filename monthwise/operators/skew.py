"""Handle skew and balance partitions where input size, Spark's own measure, is a poor estimate of cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

MAX_HOT_KEYS = 10_000
FILTER_SLOTS = 1 << 22
# Number of monthly rows that a task can still sort in memory after feature columns are added.
ROWS_PER_TASK = 200_000


def spread(
    df: DataFrame, keys: Sequence[str], tasks_per_core: int = 1, n_rows: int = 0
) -> DataFrame:
    """Repartition by ``keys`` across all cores for a compute-bound stage.

    Adaptive query execution would coalesce such a stage into a few tasks. Each key must have few rows. Stages that
    add many columns should pass their row count as ``n_rows`` to get enough partitions to sort without spilling.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        shuffle_partitions,
        tasks_per_core * spark.sparkContext.defaultParallelism,
        n_rows // ROWS_PER_TASK,
    )
    return df.repartition(n_tasks, *keys)


def prefilter_by_key_hash(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` occurs in ``keys_df``, plus a few hash collisions, without shuffling ``df``.

    Only hash buckets are broadcast, at most ``FILTER_SLOTS`` integers regardless of key cardinality. Use this to
    reduce raw rows before an aggregation; an exact join must follow. The key must have the same type on both sides.
    """
    bucket = pmod(F.hash(key), lit(FILTER_SLOTS))
    buckets_df = broadcast(keys_df.select(bucket.alias("_slot")).distinct())
    return df.join(buckets_df, bucket == col("_slot"), "left_semi")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: Column,
    rows_per_lane: int,
    how: str = "inner",
    sizes: DataFrame | None = None,
    multiplies: bool = True,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (inner or left), salting hot keys to distribute their rows across buckets.

    Each key gets one salt bucket per ``rows_per_lane`` rows, its lookup rows are replicated to every bucket, and
    the integer ``salt`` selects a row's bucket. Only the bucket counts of the ``MAX_HOT_KEYS`` largest keys are
    broadcast. Any other key holds less than ``1 / MAX_HOT_KEYS`` of the rows and uses a single bucket, so the
    result is identical to an unsalted join.

    Pass ``sizes`` to skip a scan when each key's ``count`` is already known. Set ``multiplies`` when the join fans
    a small input out into a large output, to repartition across all cores regardless of Spark's join strategy.
    """
    sizes = df.groupBy(key).count() if sizes is None else sizes
    hot_keys_df = broadcast(
        sizes.select(key, ceil(col("count") / rows_per_lane).alias("_lanes"))
        .filter("_lanes > 1")
        .orderBy(desc("_lanes"), key)
        .limit(MAX_HOT_KEYS)
    )
    n_buckets = coalesce("_lanes", lit(1))
    join_keys = [key, "_lane"]
    salted_df = df.withColumn("_salt", salt).join(hot_keys_df, key, "left")
    salted_df = salted_df.withColumn("_lane", pmod("_salt", n_buckets)).drop(
        "_salt", "_lanes"
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left")
    replicated_df = replicated_df.withColumn(
        "_lane", explode(sequence(lit(0), n_buckets - 1))
    ).drop("_lanes")
    return (
        (spread(salted_df, join_keys) if multiplies else salted_df)
        .join(replicated_df, join_keys, how)
        .drop("_lane")
    )
