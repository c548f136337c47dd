"""Strict parsers for dates and numbers. Malformed input returns null and never fails a job.

Spark's casts are lenient: they accept ``2020-1`` as a date and ``1d`` as a number. Each parser therefore
validates the format with a regex first and uses the cast only for calendar validation and value conversion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, regexp_replace, when

from monthwise.functions.numeric import finite_or_null

YEAR = r"(?!0000)\d{4}"
ISO_DATE = rf"\A{YEAR}-\d\d-\d\d\z"
MONTH_OR_YEAR = rf"\A{YEAR}(-\d\d)?\z"
SPREADSHEET_DATE = rf"\A(\d\d?)/(\d\d?)/({YEAR})\z"
DECIMAL = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_period(text: Column) -> Column:
    """Parse ``yyyy-MM`` or ``yyyy`` as the first day of the period."""
    return when(text.rlike(MONTH_OR_YEAR), text.try_cast("date"))


def parse_mixed_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or spreadsheet-style ``M/d/yyyy`` date."""
    reordered = regexp_replace(text, SPREADSHEET_DATE, "$3-$1-$2")
    return (
        when(text.rlike(ISO_DATE), text)
        .when(text.rlike(SPREADSHEET_DATE), reordered)
        .try_cast("date")
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    return when(text.rlike(DECIMAL), finite_or_null(text.try_cast("double")))


def with_parsed_column(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column from an expensive parsing expression, evaluating it only once per row.

    Predicate pushdown inlines a regular column's expression into every filter on it. A generator prevents that.
    """
    return df.withColumn(name, explode_outer(array(parse_expr)))
