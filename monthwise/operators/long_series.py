"""Ordered operations on series that are too long for one task, such as intraday prices.

``Window.partitionBy(ticker)`` would send a ticker's entire history to a single task. Instead, a distributed sort
splits each series into consecutive blocks of bounded size, however skewed its rows are over time. Windows run
within each block, and cross-block state (the preceding row count, the last value, the trailing rows) is
propagated through a summary with one row per block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    when,
)

from monthwise.operators.clean import forward_fill, first_non_null
from monthwise.operators.windows import lag_columns
from monthwise.storage.folder import materialize

ROWS_PER_BLOCK = 1 << 18


@dataclass(frozen=True)
class LongSeries:
    """Series split into ordered blocks, with rows unique by ``keys`` and ``order``.

    ``_block`` increases with ``order``, and ``_position`` is consecutive within each block.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: str

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        block_size: int = ROWS_PER_BLOCK,
    ) -> Self:
        """Sort the DataFrame and split it into blocks of at most ``block_size`` rows.

        Range partition boundaries are sampled, so the blocks are materialized to keep later passes consistent.
        """
        sorted_df = df.orderBy(*keys, order_col).withColumn(
            "_position", monotonically_increasing_id()
        )
        return cls(
            materialize(
                sorted_df.withColumn("_block", expr(f"_position div {block_size}"))
            ),
            keys,
            order_col,
        )

    def numbered(self) -> DataFrame:
        """Return the rows with a 1-based ``row_no`` and the series' row count, ``n_rows``."""
        with_offsets_df = self.rows.join(self._offsets(lit(1)), self._block_keys)
        return with_offsets_df.select(
            *self._columns, expr("_before + _position - _start + 1 AS row_no"), "n_rows"
        )

    def filled(
        self, value_col: str, output_col: str, per_series: DataFrame | None = None
    ) -> DataFrame:
        """Add ``output_col``, containing ``value_col`` forward-filled and then backward-filled.

        The columns of ``per_series``, a table with one row per series, are added in the same block-level join.
        """
        non_null_position = when(isnotnull(value_col), col("_position"))
        boundaries_df = self.rows.groupBy(*self._block_keys).agg(
            min_by(value_col, non_null_position).alias("_first"),
            max_by(value_col, non_null_position).alias("_last"),
        )
        preceding_blocks = self._across_blocks.rowsBetween(
            Window.unboundedPreceding, -1
        )
        seed_value = coalesce(
            last("_last", ignorenulls=True).over(preceding_blocks),
            first_non_null("_first", self._across_blocks),
        )
        seeds_df = boundaries_df.select(*self._block_keys, seed_value.alias("_seed"))
        if per_series is not None:
            seeds_df = seeds_df.join(per_series, list(self.keys), "left")
        filled = coalesce(forward_fill(value_col, self._within_block), "_seed")
        return (
            self.rows.join(seeds_df, self._block_keys)
            .withColumn(output_col, filled)
            .drop("_block", "_position", "_seed")
        )

    def lagged(self, value_col: str, max_lag: int) -> DataFrame:
        """Add ``lag_1`` to ``lag_<max_lag>`` of ``value_col``, computed across block boundaries.

        Each block is padded with the last ``max_lag`` rows of the preceding blocks. A block may contain only
        one row, so the padding is taken from up to ``max_lag`` blocks.
        """
        next_blocks = collect_list("_block").over(
            self._across_blocks.rowsBetween(1, max_lag)
        )
        block_ends_df = self.rows.groupBy(*self._block_keys).agg(
            F.max("_position").alias("_end")
        )
        source_blocks_df = block_ends_df.withColumn("_borrowers", next_blocks).filter(
            size("_borrowers") > 0
        )
        tails_df = self.rows.join(source_blocks_df, self._block_keys).filter(
            col("_end") - col("_position") < max_lag
        )
        overlap_df = tails_df.select(
            *self._columns,
            explode("_borrowers").alias("_block"),
            lit(True).alias("_lent"),
        )
        padded_df = self.rows.unionByName(overlap_df, allowMissingColumns=True)
        lags = lag_columns(value_col, self._within_block, range(1, max_lag + 1))
        return (
            padded_df.withColumns(lags)
            .filter("_lent IS NULL")
            .select(*self._columns, *lags)
        )

    def quantiles(
        self, weight_col: str, probabilities: Mapping[str, float]
    ) -> DataFrame:
        """Compute interpolated quantiles of ``order`` per series, using ``weight_col`` as frequency weights.

        Only the blocks that contain a target rank are processed.
        """
        positions = {
            name: probability * (col("n_rows") - 1)
            for name, probability in probabilities.items()
        }

        def contains_rank(rank: Column, size_col: str) -> Column:
            return rank.between(col("_before"), col("_before") + col(size_col) - 1)

        def interpolate(position: Column) -> Column:
            lower = F.max(
                when(contains_rank(floor(position), weight_col), col(self.order))
            )
            upper = F.max(
                when(contains_rank(ceil(position), weight_col), col(self.order))
            )
            return lower + F.max(position - floor(position)) * (upper - lower)

        ranks = array(
            *[
                round_fn(position)
                for position in positions.values()
                for round_fn in (floor, ceil)
            ]
        )
        target_blocks_df = self._offsets(col(weight_col)).filter(
            exists(ranks, lambda rank: contains_rank(rank, "_size"))
        )
        preceding_weight = (
            col("_before")
            + F.sum(weight_col).over(self._within_block)
            - col(weight_col)
        )
        ranked_df = self.rows.join(target_blocks_df, self._block_keys).withColumn(
            "_before", preceding_weight
        )
        return ranked_df.groupBy(*self.keys).agg(
            *[interpolate(pos).alias(name) for name, pos in positions.items()]
        )

    def _offsets(self, weight: Column) -> DataFrame:
        """Return each block's start position, weighted ``_size``, cumulative offset ``_before`` and series total."""
        sizes_df = self.rows.groupBy(*self._block_keys).agg(
            F.min("_position").alias("_start"), F.sum(weight).alias("_size")
        )
        offset = F.sum("_size").over(self._across_blocks) - col("_size")
        return sizes_df.withColumns(
            {
                "_before": offset,
                "n_rows": F.sum("_size").over(Window.partitionBy(*self.keys)),
            }
        )

    @property
    def _columns(self) -> list[str]:
        return [
            name for name in self.rows.columns if name not in ("_position", "_block")
        ]

    @property
    def _block_keys(self) -> list[str]:
        return [*self.keys, "_block"]

    @property
    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block_keys).orderBy(self.order)

    @property
    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_block")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    block_size: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Compute exact, interpolated quantiles of each key's non-null values, named as in ``probabilities``.

    Unlike Spark's ``percentile``, this never collects all of a key's values into one task's memory.
    """
    value_counts_df = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    return LongSeries.cut(value_counts_df, keys, value_col, block_size).quantiles(
        "_copies", probabilities
    )
