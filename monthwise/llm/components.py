"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    when,
    xxhash64,
)

from monthwise.llm.corpus import ROWS_PER_SALT_BUCKET, join_group_summary
from monthwise.operators.skew import salted_join
from monthwise.storage.folder import materialize, materialized


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a ``left``/``right`` edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Edges point from larger to smaller nodes. Each iteration links a node's other
    parents to its smallest parent and then applies pointer jumping, so a chain of n nodes converges in about log n
    iterations. The edge count never grows, and high-degree nodes are salted across several tasks.
    """
    directed = pairs.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("parent")
    )
    edges = materialize(directed.filter("node != parent").distinct())
    while True:
        parent_summary = edges.groupBy("node").agg(
            F.min("parent").alias("best"), count("*").alias("count")
        )
        with materialized(parent_summary) as min_parents:
            compressed = materialize(_compress_paths(edges, min_parents))
        edges = compressed.select("node", "parent")
        if compressed.filter("changed").isEmpty():
            return edges.withColumnRenamed("parent", "root")


def _compress_paths(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    is_min_parent = col("parent") == col("best")
    relinked = join_group_summary(edges, min_parents, "node").select(
        when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
        col("best").alias("parent"),
        (~is_min_parent).alias("changed"),
    )
    grandparents = min_parents.select(
        col("node").alias("parent"), col("best").alias("grandparent")
    )
    sizes = min_parents.groupBy(col("best").alias("parent")).agg(
        F.sum("count").alias("count")
    )
    return (
        salted_join(
            relinked,
            grandparents,
            "parent",
            xxhash64("node"),
            ROWS_PER_SALT_BUCKET,
            "left",
            sizes,
            multiplies=False,
        )
        .groupBy("node", coalesce("grandparent", "parent").alias("parent"))
        .agg(bool_or(col("changed") | isnotnull("grandparent")).alias("changed"))
    )
