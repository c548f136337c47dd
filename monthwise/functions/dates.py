"""Calendar expressions. A month is identified by its first day throughout the library."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, lit, month, quarter, trunc, year

from monthwise.functions.numeric import as_column

# Minimum and maximum length of a calendar month, in days.
MONTHLY_GAP_DAYS = (28, 31)


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month, regardless of the session time zone."""
    return trunc(as_column(date_col).cast("date"), "month")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, so month differences can be computed by subtraction."""
    return 12 * year(date_col) + month(date_col)


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return year, month and quarter columns for use with ``withColumns``."""
    return {
        "cal_year": year(date_col),
        "cal_month": month(date_col),
        "cal_quarter": quarter(date_col),
    }


def is_month_apart(start: Column | str, end: Column | str) -> Column:
    """Check whether ``end`` is 28 to 31 days after ``start``; false if either is null."""
    return coalesce(datediff(end, start).between(*MONTHLY_GAP_DAYS), lit(False))


def is_in_date_range(
    date_col: Column | str, start: date | None, end: date | None
) -> Column:
    """Check whether a date is in an inclusive range; always true if either bound is ``None``."""
    if start is None or end is None:
        return lit(True)
    return as_column(date_col).between(start, end)
