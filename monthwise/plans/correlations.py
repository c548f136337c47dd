"""Series correlations within a market, between peer markets and across all markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from monthwise.models.neighbours import BUCKET_SIZE, MIN_COVERAGE, find_nearest_markets
from monthwise.operators.correlation import correlate_within, pack_series
from monthwise.plans.panel import EQUITY, MARKET_KEYS, TARGETS
from monthwise.plans.series import SERIES_KEYS, read_monthly_series
from monthwise.sources.tables import read_table
from monthwise.storage.folder import materialize

MIN_COMMON_MONTHS = 12


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of each market's series.

    Each pair uses its overlapping months. The correlation is null if either series is constant over them.
    """
    packed = materialize(pack_series(read_monthly_series(spark, data_dir), SERIES_KEYS))
    matrix = correlate_within(packed, MARKET_KEYS, "series_name")
    return matrix.withColumnsRenamed({"member_a": "series_a", "member_b": "series_b"})


def peer_market_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-market correlation matrices of equity indices and of exchange rates for each peer group.

    Each pair uses its overlapping months. The correlation is null for a currency that was pegged throughout them.
    """
    series = read_monthly_series(spark, data_dir).filter(
        col("series_name").isin(*[target.name for target in TARGETS])
    )
    peers = (
        read_table(spark, data_dir, "markets")
        .select("market_id", "peer_group_id")
        .dropna()
    )
    packed = materialize(pack_series(series, SERIES_KEYS).join(peers, "market_id"))
    matrix = correlate_within(packed, ["peer_group_id", "series_name"], "market_id")
    return matrix.withColumnsRenamed({"member_a": "market_a", "member_b": "market_b"})


def approx_top_correlated_markets(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    bucket_size: int = BUCKET_SIZE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """For each market, find the top ``count`` other markets by equity index correlation.

    The correlations are exact; only the nearest-neighbour search is approximate. A larger ``bucket_size``
    or a smaller ``min_coverage`` improves recall at the cost of runtime.
    """
    indices = read_monthly_series(spark, data_dir).filter(
        col("series_name") == EQUITY.name
    )
    return find_nearest_markets(
        pack_series(indices, SERIES_KEYS),
        count,
        MIN_COMMON_MONTHS,
        bucket_size,
        min_coverage,
    )
