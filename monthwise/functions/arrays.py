"""Array expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, split, zip_with


def dot(
    left: Column | str,
    right: Column | str,
    finish: Callable[[Column], Column] | None = None,
) -> Column:
    """Compute the dot product of two arrays of doubles. ``finish`` can reuse the result without recomputing it."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
        finish,
    )


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant array of single-line strings, sent to Spark as one literal instead of one per element."""
    return split(lit("\n".join(values)), "\n")
