"""Aggregates with fixed-size state, so Spark can partially aggregate them before each shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    isnotnull,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from monthwise.functions.numeric import as_column, is_finite


def finite_observation_struct(value_col: str, order_cols: Sequence[str]) -> Column:
    """Build a struct of ``order_cols`` and the value, or null if the value is not finite.

    The maximum of this struct is the latest finite observation. Ties on ``order_cols`` resolve to the largest
    value, so the result is independent of duplicates and row order.
    """
    return when(is_finite(value_col), struct(*order_cols, value_col))


def is_constant(value: Column | str) -> Column:
    """Check whether all values are equal, without the floating-point error of a zero-variance test."""
    return F.min(value) == F.max(value)


def mean(value: Column | str) -> Column:
    """Compute the mean, returning the exact value if all values are equal."""
    return when(is_constant(value), F.min(value)).otherwise(avg(value))


def population_variance(value: Column | str) -> Column:
    """Compute the population variance, returning exactly zero if all values are equal."""
    return when(is_constant(value), 0.0).otherwise(var_pop(value))


def sample_stddev(value: Column | str) -> Column:
    """Compute the sample standard deviation; null for a single value and exactly zero for several equal values."""
    return when((count(value) > 1) & is_constant(value), 0.0).otherwise(
        stddev_samp(value)
    )


def correlation(left: Column | str, right: Column | str) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant over those pairs."""
    both_present = isnotnull(left) & isnotnull(right)
    x = when(both_present, as_column(left))
    y = when(both_present, as_column(right))
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(~is_constant(x) & ~is_constant(y), corr)
