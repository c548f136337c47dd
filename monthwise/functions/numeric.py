"""Row-level arithmetic that is safe for nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    cos,
    format_number,
    format_string,
    isnotnull,
    lit,
    replace,
    sin,
    try_divide,
    when,
)

ZERO_TOLERANCE = 1e-9
IQR_MULTIPLIER = 1.5


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def snap_to_zero(value: Column | str) -> Column:
    """Replace near-zero floating-point noise, such as ``sin(pi)``, with exactly zero."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(as_column(value))


def format_or_null(value: Column | str, pattern: str) -> Column:
    """Format a value with a ``printf`` pattern, preserving nulls instead of rendering them as "null"."""
    return when(isnotnull(value), format_string(pattern, value))


def format_fixed_point(
    value: Column | str, decimals: int, grouped: bool = False
) -> Column:
    """Format a value to ``decimals`` places with half-even rounding, adding thousands separators if ``grouped``.

    The value is rounded to nine decimal places first, so floating-point error never affects tie-breaking.
    """
    rounded = bround(value, 9).try_cast("decimal(38, 9)")
    text = coalesce(
        format_number(bround(rounded, decimals), decimals),
        format_number(value, decimals),
    )
    return text if grouped else replace(text, lit(","))


def round_significant(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` significant digits to mask differences caused by summation order."""
    return format_or_null(value, f"%.{digits - 1}e").cast("double")


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Compute the percent change from ``base`` to ``value``; null if the base is zero."""
    return try_divide(100 * (as_column(value) - as_column(base)), base)


def iqr_bounds(q1: Column | str, q3: Column | str) -> tuple[Column, Column]:
    """Return Tukey's lower and upper outlier fences for the given quartiles."""
    q1, q3 = as_column(q1), as_column(q3)
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def clip_to_bounds(
    value: Column | str, lower: Column | str, upper: Column | str
) -> Column:
    """Clip a value to ``[lower, upper]``. Null bounds are ignored."""
    value = as_column(value)
    lower = as_column(lower)
    upper = as_column(upper)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def encode_cyclical(position: Column | str, period: int) -> tuple[Column, Column]:
    """Encode a cyclical feature as sine and cosine, so that e.g. December is adjacent to January."""
    angle = 2 * math.pi * as_column(position) / period
    return sin(angle), cos(angle)
