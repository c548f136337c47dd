"""Pairwise Pearson correlations between a group's monthly series, over each pair's overlapping months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from monthwise.functions.aggregates import correlation
from monthwise.functions.dates import month_number
from monthwise.operators.skew import spread

TILE_SIZE = 32


def pack_series(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each gap-free monthly series into one row with its ``first_month`` number and ordered ``values``."""
    observations = sort_array(collect_list(struct("month_start", "obs_value")))
    return monthly_df.groupBy(*keys).agg(
        month_number(F.min("month_start")).alias("first_month"),
        observations.obs_value.alias("values"),
    )


def correlate_within(
    packed_df: DataFrame,
    group_keys: Sequence[str],
    member_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute ``n_months`` and ``correlation`` for each pair ``member_a < member_b`` in a group.

    Pairs with no month in which both values are non-null are omitted. The output is a correlation matrix, so it
    is quadratic in the group size. The matrix is split into tiles of about ``tile_size`` members per side to
    distribute a large group across the cluster. Whole series are shuffled once per tile, and each pair's months
    are exploded and aggregated within that partition.
    """
    tile_counts_df = packed_df.groupBy(*group_keys).agg(
        ceil(count("*") / tile_size).alias("_tiles")
    )
    tiled_df = packed_df.join(tile_counts_df, list(group_keys))
    tile_id = pmod(xxhash64(member_col), "_tiles")
    # The matrix is symmetric, so only the tiles on and above its diagonal are built.
    column_ids = sequence(tile_id, col("_tiles") - 1)
    row_ids = sequence(lit(0), tile_id)
    series = struct(col(member_col).alias("member"), "first_month", "values")
    tile_keys = [*group_keys, "_row", "_column"]
    left_df = tiled_df.select(
        *group_keys,
        tile_id.alias("_row"),
        explode(column_ids).alias("_column"),
        series.alias("a"),
    )
    right_df = tiled_df.select(
        *group_keys,
        explode(row_ids).alias("_row"),
        tile_id.alias("_column"),
        series.alias("b"),
    )
    pairs_df = spread(left_df, tile_keys).join(spread(right_df, tile_keys), tile_keys)

    def slice_from_overlap_start(side: str) -> Column:
        offset = greatest("a.first_month", "b.first_month") - col(f"{side}.first_month")
        return F.slice(f"{side}.values", offset + 1, size(f"{side}.values"))

    paired_values_df = pairs_df.filter("_row < _column OR a.member < b.member").select(
        *group_keys,
        least("a.member", "b.member").alias("member_a"),
        greatest("a.member", "b.member").alias("member_b"),
        inline(
            arrays_zip(slice_from_overlap_start("a"), slice_from_overlap_start("b"))
        ).alias("x", "y"),
    )
    return (
        paired_values_df.filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy(*group_keys, "member_a", "member_b")
        .agg(count("*").alias("n_months"), correlation("x", "y").alias("correlation"))
    )
