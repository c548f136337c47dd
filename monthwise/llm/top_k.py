"""Exact top-k vector search for any number of queries and candidates.

Both sides are hash-partitioned into blocks of bounded size, each pair of blocks (a tile) is searched by one task (see
``segment_bounds``), and the partial top-k results are merged. Neither side is broadcast or collected.

Candidate blocks are searched in waves of increasing size, using each query's current k-th best score as a pruning
threshold. The more candidates there are, the larger the fraction that is pruned, and most tasks return very few rows.
Wave size is capped at a fixed number of tiles per core, and each wave is materialized. This limits both the block
replicas in a single shuffle and the recomputation after an executor is lost.
"""

import math
from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from monthwise.llm.segment_bounds import BlockSearch, VectorSummary
from monthwise.operators.skew import spread
from monthwise.session import create_small_dataframe
from monthwise.storage.folder import materialize

TILE_KEYS = ["query_block", "candidate_block"]
WAVE_GROWTH, MAX_WAVE_FACTOR = 4, 32


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Literal["inner_product", "squared_distance"] = "inner_product",
    exclude_self: bool = True,
    segment_lengths: Sequence[int] = (32, 8, 2),
    block_components: int = 1 << 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` best candidates per query, with columns query_id, rank (1-based), vec_id and score.

    Candidates are ranked by largest inner product or smallest squared distance, with ties broken by the smaller id.
    ``exclude_self`` skips the candidate with the query's own id. If both sides hold integers, scores are exact 64-bit
    integers, clamped on overflow. ``segment_lengths`` lists the resolutions from coarse to fine, and
    ``block_components`` limits the size of a task's input from each side. Both affect only performance, not results.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short and empty vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored, and the result
    is empty if either side is empty.
    """
    if k < 1 or metric not in ("inner_product", "squared_distance"):
        raise ValueError(
            "k must be positive, and the metric 'inner_product' or 'squared_distance'"
        )
    by_distance = metric == "squared_distance"
    input_dfs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in input_dfs
    )
    value_type = "bigint" if is_integral else "double"
    id_type = candidates.schema[id_col].dataType.simpleString()
    queries, candidates = (
        materialize(
            _select_valid_vectors(
                df,
                col(id_col).cast(id_type),
                col(vector_col).cast(f"array<{value_type}>"),
            )
        )
        for df in input_dfs
    )
    queries, n_query_blocks = _assign_blocks(queries, "query_block", block_components)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_components
    )
    spark = queries.sparkSession
    hit_schema = f"query_id {id_type}, vec_id {id_type}, score {value_type}"
    rank_window = Window.partitionBy("query_id").orderBy(
        asc("score") if by_distance else desc("score"), "vec_id"
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(
            query_table,
            candidate_table.sort_by("id"),
            k,
            by_distance,
            exclude_self,
            segment_lengths,
        )

    top_k = create_small_dataframe(spark, [], f"{hit_schema}, rank int")
    for wave in _schedule_waves(
        n_candidate_blocks,
        math.ceil(spark.sparkContext.defaultParallelism / n_query_blocks),
    ):
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS known"
        )
        wave_candidates = candidates.filter(
            col("candidate_block").between(wave[0], wave[-1])
        )
        tile_hits = (
            _replicate_to_tiles(
                queries.join(thresholds, "id", "left"), "candidate_block", wave
            )
            .cogroup(
                _replicate_to_tiles(
                    wave_candidates, "query_block", range(n_query_blocks)
                )
            )
            .applyInArrow(search_tile, hit_schema)
        )
        ranked = (
            top_k.drop("rank")
            .unionByName(tile_hits)
            .withColumn("rank", row_number().over(rank_window))
        )
        top_k = materialize(ranked.filter(col("rank") <= k))
    return top_k.select("query_id", "rank", "vec_id", "score")


def all_finite(vector: Column | str) -> Column:
    """Check that no component is null, NaN or infinite. Evaluates to null for a null vector."""
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _select_valid_vectors(df: DataFrame, row_id: Column, vector: Column) -> DataFrame:
    vectors = df.select(row_id.alias("id"), vector.alias("vector"))
    return (
        vectors.filter(isnotnull("id") & all_finite("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _assign_blocks(
    df: DataFrame, block_col: str, block_components: int
) -> tuple[DataFrame, int]:
    """Add a hash-based block id as ``block_col``, and return the DataFrame and the number of blocks."""
    n_rows, n_dims = df.agg(count("*"), F.max(size("vector"))).first()
    n_blocks = max(1, min(n_rows, math.ceil(n_rows * (n_dims or 1) / block_components)))
    return (
        df.withColumn(block_col, pmod(xxhash64("id"), lit(n_blocks)).cast("int")),
        n_blocks,
    )


def _schedule_waves(n_blocks: int, first_size: int) -> Iterator[range]:
    """Split the blocks into geometrically growing ranges of at most ``MAX_WAVE_FACTOR * first_size`` blocks."""
    start, stop = 0, first_size
    while start < n_blocks:
        yield range(start, min(stop, n_blocks))
        start = stop
        stop = min(stop * WAVE_GROWTH, stop + first_size * MAX_WAVE_FACTOR)


def _replicate_to_tiles(
    df: DataFrame, other_block_col: str, blocks: range
) -> GroupedData:
    """Replicate each row to the given blocks of the other side, and group by tile."""
    replicated = df.withColumn(
        other_block_col, explode(sequence(lit(blocks[0]), lit(blocks[-1])))
    )
    return spread(replicated, TILE_KEYS).groupBy(*TILE_KEYS)


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    by_distance: bool,
    exclude_self: bool,
    segment_lengths: Sequence[int],
) -> pa.Table:
    if not (len(queries) and len(candidates)):
        empty_scores = pa.array([], queries["vector"].type.value_type)
        return pa.table(
            {
                "query_id": queries["id"][:0],
                "vec_id": candidates["id"][:0],
                "score": empty_scores,
            }
        )
    n_dims = max(
        1,
        *[
            pc.max(pc.list_value_length(side["vector"])).as_py()
            for side in (queries, candidates)
        ],
    )
    summaries = [
        VectorSummary.of(_to_matrix(side["vector"], n_dims), segment_lengths)
        for side in (queries, candidates)
    ]
    self_indices = pc.index_in(queries["id"], candidates["id"]).fill_null(-1).to_numpy()
    excluded = self_indices if exclude_self else np.full(len(queries), -1)
    thresholds = queries["known"].to_numpy()
    hits = BlockSearch(*summaries, by_distance).best(
        k, excluded, -thresholds if by_distance else thresholds
    )
    return pa.table(
        {
            "query_id": queries["id"].take(hits.query),
            "vec_id": candidates["id"].take(hits.candidate),
            "score": abs(hits.score) if by_distance else hits.score,
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), n_dims), components.dtype)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix
