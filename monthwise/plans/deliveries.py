"""Incrementally update stored monthly values and features from new batches, without rereading raw history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, when

from monthwise.operators.resample import (
    INDICATOR,
    get_latest_per_key,
    get_latest_per_month,
)
from monthwise.plans.panel import EQUITY, Target, build_features, merge_indicators
from monthwise.plans.series import MONTH_KEYS, SERIES_KEYS
from monthwise.sources.tables import read_table
from monthwise.storage.folder import Folder, get_output_folder
from monthwise.storage.keyed_table import KeyedTable

FEATURE_KEYS = ("market_id", "month_start")


class MonthlyStore:
    """Stores the latest observation per series and month.

    Each value is stored with its date and load time, which is enough to rank incoming rows against it.
    Upserts are therefore idempotent and order-independent. The table is partitioned by month, since a batch
    usually covers one or two months for every market. Set ``by_market`` to optimise for full-history reads.
    """

    def __init__(self, folder: Folder, by_market: bool = False):
        table_name, period_col = (
            ("monthly_values_by_market", None)
            if by_market
            else ("monthly_values", "month_start")
        )
        self.table = KeyedTable(folder / table_name, MONTH_KEYS, period_col)

    def rebuild(self, observations: DataFrame) -> None:
        """Run a full refresh from the given raw observations."""
        self.table.replace(get_latest_per_month(observations, SERIES_KEYS, INDICATOR))

    def apply(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch of raw observations and return the affected months."""
        updates = get_latest_per_month(batch, SERIES_KEYS, INDICATOR)
        return self.table.merge(
            updates, lambda df: get_latest_per_key(df, MONTH_KEYS, INDICATOR)
        )


class FeatureStore:
    """Stores a target's feature table and the monthly values it is derived from."""

    def __init__(self, folder: Folder, target: Target):
        self.target = target
        self.values = MonthlyStore(folder, by_market=True)
        self.table = KeyedTable(folder / "feature_table", FEATURE_KEYS)

    def rebuild(self, observations: DataFrame) -> None:
        """Run a full refresh from the given raw observations."""
        self.values.rebuild(observations)
        self.table.replace(self._features(self.values.table.read()))

    def apply(self, batch: DataFrame) -> None:
        """Recompute features for the markets in a batch, then insert, update and delete the changed rows.

        A late-arriving month shifts all subsequent lags, so each affected market is recomputed in full. If the
        job fails between the two writes, reapplying the batch completes the update.
        """
        affected_markets = self.values.apply(batch).select("market_id")
        self.table.sync(
            self._features(self.values.table.matching(affected_markets)),
            scope=affected_markets,
        )

    def _features(self, monthly_values: DataFrame) -> DataFrame:
        # A month without a finite value has a null obs_date, but must still count as present in the merge.
        observations = monthly_values.withColumn(
            "obs_date", coalesce("obs_date", "month_start")
        )
        return build_features(merge_indicators(observations, self.target.merge))


def upsert_monthly_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Store the monthly values loaded before a cutoff, upsert the remaining rows, and report the changes.

    Each month is marked 'inserted', 'updated' or 'unchanged'. To process batches as they arrive, use
    :class:`MonthlyStore`.
    """
    history, batch = _split_observations_at_cutoff(spark, data_dir, cutoff)
    store = MonthlyStore(get_output_folder(spark, output_dir))
    store.rebuild(history)
    before = store.table.read().selectExpr(
        *MONTH_KEYS, "obs_value AS previous_value", "true AS was_stored"
    )
    store.apply(batch)

    change_kind = (
        when(isnull("was_stored"), "inserted")
        .when(equal_null("obs_value", "previous_value"), "unchanged")
        .otherwise("updated")
    )
    joined = store.table.read().join(before, list(MONTH_KEYS), "left")
    return joined.select(
        *MONTH_KEYS, "obs_value", "previous_value", change_kind.alias("change_kind")
    )


def upsert_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 2, 1),
) -> DataFrame:
    """Store the equity features as of a cutoff, apply the remaining observations, and flag the new rows.

    The result matches a full refresh. To process batches as they arrive, use :class:`FeatureStore`.
    """
    history, batch = _split_observations_at_cutoff(spark, data_dir, cutoff)
    store = FeatureStore(get_output_folder(spark, output_dir) / EQUITY.name, EQUITY)
    store.rebuild(history)
    before = store.table.read().selectExpr(*FEATURE_KEYS, "false AS is_new")
    store.apply(batch)
    return (
        store.table.read()
        .join(before, list(FEATURE_KEYS), "left")
        .fillna({"is_new": True})
    )


def _split_observations_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    observations = read_table(spark, data_dir, "indicator_values")
    is_history = col("loaded_at") < lit(cutoff).cast("timestamp_ntz")
    return observations.filter(is_history), observations.filter(~is_history)
