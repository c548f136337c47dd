"""Upserts on plain Parquet."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    unix_date,
)

from monthwise.storage.folder import Folder, materialized

SNAPSHOT, CHANGES = "snapshot", "changes"
KEY_BUCKETS, SLOTS_PER_PARTITION = 4096, 512
METADATA_COLUMNS = ("_version", "_deleted", "_slot", "_partition")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent change sets.

    Each commit writes only its own rows to a new version directory, which becomes visible once complete.
    Versions are immutable, so an interrupted write loses no data and a DataFrame from :meth:`read` has
    snapshot isolation. Concurrent writers are not supported, and keys must not be null.

    Rows are clustered by *slot*: the date in the ``period`` key column, or else a hash bucket of the first key.
    Adjacent slots share a partition whose files are sorted by slot, so an update scans only the affected data.
    """

    folder: Folder
    keys: Sequence[str]
    period: str | None = None
    compact_after: int = 16

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions())

    def read(self) -> DataFrame:
        """Return the latest version of each row, excluding deleted rows."""
        return self._newest(lit(True))

    def matching(self, scope: DataFrame) -> DataFrame:
        """Return the stored rows that match ``scope``, whose columns must be keys and determine the slot.

        The slot list pushed down to the scan is bounded by the number of dates or by ``KEY_BUCKETS``.
        """
        slots = scope.select(self._slot()).distinct().toArrow()[0].to_pylist()
        partitions = {slot // SLOTS_PER_PARTITION for slot in slots}
        if set(scope.columns) != set(self.keys):
            scope = scope.distinct()
        return self._newest(
            _isin_numbers("_partition", partitions) & _isin_numbers("_slot", slots),
            scope,
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents by committing ``df`` as a new snapshot."""
        self._commit(df.withColumn("_deleted", lit(False)), SNAPSHOT)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert rows with new keys and update those with existing keys. Return the upserted rows as stored."""
        return self._commit(df.withColumn("_deleted", lit(False)), CHANGES)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``merge_fn`` to the union of ``df`` and stored rows with its keys. Upsert and return the result."""
        if not self.exists():
            return self.upsert(df)
        with materialized(df) as updates_df:
            return self.upsert(
                merge_fn(
                    updates_df.unionByName(self.matching(updates_df.select(*self.keys)))
                )
            )

    def sync(self, df: DataFrame, scope: DataFrame) -> None:
        """Sync the stored rows within ``scope`` to ``df``, writing only the inserts, updates and deletes."""
        if not self.exists():
            self.upsert(df)
            return
        value_struct = struct(*[name for name in df.columns if name not in self.keys])
        stored_df = self.matching(scope).select(
            *self.keys, value_struct.alias("stored")
        )
        joined_df = df.select(*self.keys, value_struct.alias("wanted")).join(
            stored_df, list(self.keys), "full"
        )
        changed_df = joined_df.filter("wanted IS DISTINCT FROM stored")
        self._commit(
            changed_df.select(
                *self.keys, "wanted.*", isnull("wanted").alias("_deleted")
            ),
            CHANGES,
        )

    def _commit(self, df: DataFrame, commit_type: str) -> DataFrame:
        versions = self._versions()
        next_version = int(versions[-1].split("-")[0]) + 1 if versions else 1
        partition = floor(self._slot() / SLOTS_PER_PARTITION).cast("int")
        versioned_df = df.withColumns(
            {
                "_version": lit(next_version),
                "_slot": self._slot(),
                "_partition": partition,
            }
        )
        sorted_df = versioned_df.sortWithinPartitions("_partition", "_slot", *self.keys)
        stored_df = self.folder.save(
            f"{next_version:09d}-{commit_type}", sorted_df, partition_by=["_partition"]
        )
        if commit_type == CHANGES and len(versions) >= self.compact_after:
            self.replace(self.read())
        return stored_df.drop(*METADATA_COLUMNS)

    def _newest(self, predicate: Column, scope: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. Deduplication follows the join with ``scope``, so both share one shuffle."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"nothing was written to {self.folder.path} yet")
        df = reduce(DataFrame.unionByName, map(self.folder.load, versions)).filter(
            predicate
        )
        if scope is not None:
            df = df.join(scope, scope.columns, "left_semi")
        if len(versions) > 1:
            version_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
            df = df.withColumn("_age", row_number().over(version_window)).filter(
                "_age = 1"
            )
        return df.filter("NOT _deleted").drop("_age", *METADATA_COLUMNS)

    def _slot(self) -> Column:
        """Return the slot expression. Keys are hashed as strings so that all integer types map to the same bucket."""
        if self.period:
            return unix_date(self.period)
        return pmod(F.hash(col(self.keys[0]).cast("string")), lit(KEY_BUCKETS))

    def _versions(self) -> list[str]:
        """List the committed version directories from the latest snapshot onward, oldest first."""
        versions = []
        for name in reversed(self.folder.names()):
            if self.folder.has(name):
                versions.insert(0, name)
                if name.endswith(SNAPSHOT):
                    break
        return versions


def _isin_numbers(column: str, values: Collection[int]) -> Column:
    """Like ``isin``, but build a single SQL expression to avoid thousands of Py4J calls for long lists."""
    return (
        expr(f"{column} IN ({', '.join(map(str, values))})") if values else lit(False)
    )
