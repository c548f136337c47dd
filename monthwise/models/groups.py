"""Apply a numerical function to each key's examples, distributing the keys across the cluster."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.operators.skew import spread

# Slow functions use several tasks per core, so a task with many long time series doesn't become a straggler.
SLOW_TASKS_PER_CORE = 4
# Maximum number of feature values (rows times features) in a batch of groups.
BATCH_CELLS = 60_000
NUMERICAL_ERRORS = (ArithmeticError, np.linalg.LinAlgError)

Record = dict[str, Any]


class Group:
    """One key's examples in time order: the feature matrix ``x``, the labels ``y`` and other columns by name."""

    def __init__(self, table: pa.Table, order: Sequence[str]):
        self.table = table.sort_by([(name, "ascending") for name in order])
        self.x, self.y = as_matrix(self.table["features"]), self["label"]

    def __getitem__(self, name: str) -> np.ndarray:
        return self.table[name].to_numpy()

    def setting(self, name: str) -> Any:
        """Return the value of a column that is constant within the group."""
        return self.table[name][0].as_py()


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def apply_per_group(
    examples: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Iterable[Record]],
    schema: str,
    columns: Sequence[str] = (),
    order: Sequence[str] = ("month_start",),
    slow: bool = False,
    partitioned: bool = False,
    batch_func: Callable[[list[Group]], list] | None = None,
) -> DataFrame:
    """Apply ``func`` to each key's examples, and return the keys with its output records, which follow ``schema``.

    A key has one example per month, so group size is bounded by the number of months. Only the label, the features
    and the given ``columns`` are shuffled, and the shuffle is skipped if the examples are already ``partitioned`` by
    a subset of the keys. Functions are deterministic, so a retried task produces the same records.

    Failures are isolated per key. A numerical error or non-finite value produces a single row for that key with
    the reason in the ``failure`` column, which is null in all other rows.

    ``batch_func`` precomputes work that is cheaper to run on several groups at once, and ``func`` receives its
    group's result as a second argument. That result must not depend on the other groups.
    """
    output_schema = StructType(
        [
            *(examples.schema[key] for key in keys),
            *StructType.fromDDL(f"{schema}, failure string"),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def to_table(group: Group, records: list[Record]) -> pa.Table:
        key = {name: group.setting(name) for name in keys}
        return pa.Table.from_pylist([key | record for record in records], arrow_schema)

    def process_group(table: pa.Table) -> pa.Table:
        group = Group(table, order)
        return to_table(group, _try_apply(func, group))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _batch_groups(
            Group(table, order) for table in _iter_key_groups(batches, keys)
        ):
            for group, records in zip(
                groups, _try_apply_batch(batch_func, func, groups), strict=True
            ):
                yield from to_table(group, records).to_batches()

    selected_df = examples.select(*keys, *order, "label", "features", *columns)
    partitioned_df = (
        selected_df
        if partitioned
        else spread(selected_df, keys, SLOW_TASKS_PER_CORE if slow else 1)
    )
    if batch_func:
        return partitioned_df.sortWithinPartitions(*keys).mapInArrow(
            process_partition, output_schema
        )
    return partitioned_df.groupBy(*keys).applyInArrow(process_group, output_schema)


def drop_failed_models(models: DataFrame) -> DataFrame:
    """Filter out failed models and drop the ``failure`` column, if present."""
    return (
        models.where("failure IS NULL").drop("failure")
        if "failure" in models.columns
        else models
    )


def _iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per key from batches sorted by key. A key's rows may span several batches."""

    def iter_chunks() -> Iterator[tuple[Record, pa.RecordBatch]]:
        for batch in batches:
            offset = 0
            for key, key_rows in groupby(batch.select(list(keys)).to_pylist()):
                yield key, batch.slice(offset, n_rows := len(list(key_rows)))
                offset += n_rows

    for _, key_chunks in groupby(iter_chunks(), itemgetter(0)):
        yield pa.Table.from_batches([chunk for _, chunk in key_chunks])


def _batch_groups(groups: Iterable[Group]) -> Iterator[list[Group]]:
    """Batch consecutive groups with equal feature counts, up to ``BATCH_CELLS``. A larger group gets its own batch."""
    batch, n_rows = [], 0
    for group in groups:
        n_rows = n_rows + len(group.x)
        n_features = group.x.shape[1]
        if batch and (
            n_rows * max(n_features, 1) > BATCH_CELLS
            or n_features != batch[0].x.shape[1]
        ):
            yield batch
            batch, n_rows = [], len(group.x)
        batch.append(group)
    if batch:
        yield batch


def _try_apply_batch(
    batch_func: Callable[[list[Group]], list],
    func: Callable[..., Iterable[Record]],
    groups: list[Group],
) -> Iterator[list[Record]]:
    """Yield each group's records. On a numerical error in the batch, retry each group alone to isolate the failure."""
    valid_groups = [group for group in groups if _is_finite([group.x, group.y])]
    try:
        with np.errstate(all="ignore", over="raise"):
            batch_results = (
                dict(zip(valid_groups, batch_func(valid_groups), strict=True))
                if valid_groups
                else {}
            )
    except NUMERICAL_ERRORS:
        batch_results = {}
    for group in groups:
        yield _try_apply(
            lambda g: func(
                g, batch_results[g] if batch_results else batch_func([g])[0]
            ),
            group,
        )


def _try_apply(func: Callable[[Group], Iterable[Record]], group: Group) -> list[Record]:
    if not _is_finite([group.x, group.y]):
        return [{"failure": "an input is not finite"}]
    try:
        with np.errstate(all="ignore", over="raise"):
            records = list(func(group))
    except NUMERICAL_ERRORS as error:
        return [{"failure": str(error)}]
    return records if _is_finite(records) else [{"failure": "a result is not finite"}]


def _is_finite(value: Any) -> bool:
    if isinstance(value, float):
        return math.isfinite(value)
    if isinstance(value, dict | list):
        return all(
            map(_is_finite, value.values() if isinstance(value, dict) else value)
        )
    return not isinstance(value, np.ndarray) or bool(np.isfinite(value).all())
