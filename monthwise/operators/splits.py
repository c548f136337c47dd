"""Chronological train/test splits and cross-validation fold assignment for time series."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

TRAIN_SHARE = 0.8


def train_size(n_rows: Column, share: float = TRAIN_SHARE) -> Column:
    """Return ``floor(n_rows * share)``. Uses decimal arithmetic because floats would give 62 for 70% of 90."""
    return floor(n_rows * lit(Decimal(str(share)))).cast("bigint")


def split_name() -> Column:
    """Return 'train' or 'test' based on the ``row_no`` and ``n_train`` columns."""
    return when(col("row_no") <= col("n_train"), "train").otherwise("test")


def split_by_time(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "month_start",
    share: float = TRAIN_SHARE,
) -> DataFrame:
    """Add a 1-based ``row_no``, ``n_train`` and ``split`` per key, assigning the earliest rows to the training set."""
    window = Window.partitionBy(*keys).orderBy(order)
    n_rows = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = df.withColumns(
        {"row_no": row_number().over(window), "n_train": train_size(n_rows, share)}
    )
    return numbered.withColumn("split", split_name())


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter("split = 'train'")


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter("split = 'test'")


def contiguous_fold_id(n_folds: int) -> Column:
    """Assign each training row to one of ``n_folds`` contiguous folds using ``row_no`` and ``n_train``.

    Earlier folds get one extra row when the rows don't divide evenly. The fold is null for test rows
    and when there are fewer rows than folds. Unlike ``ntile``, this needs no window, so it also works
    for series that span many partitions.
    """
    row_index = col("row_no") - 1
    n_train = col("n_train")
    fold_size = floor(n_train / n_folds)
    remainder = n_train % n_folds
    fold = greatest(
        floor(row_index / (fold_size + 1)),
        floor(try_divide(row_index - remainder, fold_size)),
    )
    return when((row_index < n_train) & (fold_size > 0), fold + 1).cast("int")


def expanding_fold_id(n_folds: Column | int) -> Column:
    """Return the expanding-window fold in which a training row is held out, using ``row_no`` and ``n_train``.

    The last ``n_folds`` blocks of ``n_train // (n_folds + 1)`` rows are numbered from 1, and each is
    predicted from all preceding rows. Rows before the first block get fold 0. The fold is null for test
    rows and when the blocks would be empty.
    """
    rows_after = col("n_train") - col("row_no")
    fold_size = floor(col("n_train") / (n_folds + 1))
    fold = greatest(n_folds - floor(try_divide(rows_after, fold_size)), lit(0))
    return when((rows_after >= 0) & (fold_size > 0), fold).cast("int")


def expand_folds(df: DataFrame, n_folds: Column | int) -> DataFrame:
    """Explode each training row into one row per expanding-window ``fold`` it belongs to, with that fold's split."""
    with_fold_id = df.withColumn("_own_fold", expanding_fold_id(n_folds)).filter(
        "_own_fold IS NOT NULL"
    )
    folds = sequence(greatest("_own_fold", lit(1)), lit(n_folds))
    fold_split = when(col("fold") == col("_own_fold"), "test").otherwise("train")
    return (
        with_fold_id.withColumn("fold", explode(folds))
        .withColumn("split", fold_split)
        .drop("_own_fold")
    )
