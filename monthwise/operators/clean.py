"""Fill missing values and clip outliers in monthly series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    last,
    lit,
    percentile,
    when,
)

from monthwise.functions.numeric import iqr_bounds


def forward_fill(value_col: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null value at or before each row of an ordered window."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last(value_col, ignorenulls=True).over(running_window)


def first_non_null(value_col: Column | str, window: WindowSpec) -> Column:
    """Return the first non-null value in the entire partition of an ordered window."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return first(value_col, ignorenulls=True).over(unbounded_window)


def fill_forward_backward(
    monthly_df: DataFrame, keys: Sequence[str], value_col: str = "obs_value"
) -> DataFrame:
    """Add ``filled_value``, forward-filled then backward-filled, and ``fill_kind``, the fill method used.

    Only leading nulls remain after the forward fill, so they all take the series' first non-null value. This
    avoids the quadratic cost of a window frame from the current row to the end of the partition.
    """
    window = Window.partitionBy(*keys).orderBy("month_start")
    fill_values_df = monthly_df.withColumns(
        {
            "_earlier": forward_fill(value_col, window),
            "_first": first_non_null(value_col, window),
        }
    )
    fill_kind = (
        when(isnotnull(value_col), "observed")
        .when(isnotnull("_earlier"), "forward")
        .when(isnotnull("_first"), "backward")
        .otherwise("none")
    )
    filled_df = fill_values_df.withColumns(
        {"filled_value": coalesce("_earlier", "_first"), "fill_kind": fill_kind}
    )
    return filled_df.drop("_earlier", "_first")


def fill_forward_with_flags(
    panel_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill each column and flag the originally null months in ``<column>_was_null``."""
    window = Window.partitionBy(*keys).orderBy("month_start")
    flagged_df = panel_df.withColumns(
        {f"{name}_was_null": isnull(name) for name in columns}
    )
    return flagged_df.withColumns(
        {name: forward_fill(name, window) for name in columns}
    )


def fill_zero_with_flags(
    panel_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with zero. ``<column>_naflag`` flags every zero, filled or not, if the key's column had a null."""
    window = Window.partitionBy(*keys)
    zero = lit(0.0)
    filled = {name: coalesce(name, zero) for name in columns}
    flags = {
        f"{name}_naflag": (filled[name] == 0) & F.max(isnull(name)).over(window)
        for name in columns
    }
    return panel_df.withColumns(flags).withColumns(filled)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null in any column.

    ``dropna`` builds a single predicate over all columns, which the optimizer then copies for every
    combination of columns cast downstream. That takes seconds on a wide table.
    """
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in df.columns))


def with_iqr_bounds(
    monthly_df: DataFrame, keys: Sequence[str], value_col: Column | str
) -> DataFrame:
    """Add each series' ``lower_bound`` and ``upper_bound``, computed from the exact quartiles of ``value_col``."""
    quartiles = percentile(value_col, [0.25, 0.75]).over(Window.partitionBy(*keys))
    lower, upper = iqr_bounds(col("_quartiles")[0], col("_quartiles")[1])
    quartiles_df = monthly_df.withColumn("_quartiles", quartiles)
    return quartiles_df.withColumns({"lower_bound": lower, "upper_bound": upper}).drop(
        "_quartiles"
    )
