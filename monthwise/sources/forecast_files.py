"""Parse, deduplicate and generate the lines of published prediction files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, row_number, trim

from monthwise.functions.numeric import finite_or_null
from monthwise.functions.parsing import parse_mixed_date, with_parsed_column

FILE_KEYS = ("market_id", "target_name", "model_name")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse dates and deduplicate to one row per file and ``forecast_date``.

    Lines without a parseable date are dropped and non-finite values become null. Corrections are
    appended to a file, so the last line for each date is kept, even if its values are null.
    """
    parsed = with_parsed_column(
        lines, "forecast_date", parse_mixed_date(trim("date_text"))
    )
    return last_lines(parsed.filter("forecast_date IS NOT NULL"))


def last_lines(dated: DataFrame) -> DataFrame:
    """Return the last line per file and ``forecast_date``. The result can be deduplicated again with later lines."""
    return dated.groupBy(*FILE_KEYS, "forecast_date").agg(
        F.max("line_no").alias("line_no"),
        max_by(finite_or_null("actual"), "line_no").alias("actual"),
        max_by(finite_or_null("predicted"), "line_no").alias("predicted"),
    )


def to_forecast_lines(predictions: DataFrame, model_name: str) -> DataFrame:
    """Convert one model's monthly predictions to forecast lines, numbered from 2 to account for a header row."""
    return predictions.select(
        "market_id",
        lit(model_name).alias("model_name"),
        (
            row_number().over(Window.partitionBy("market_id").orderBy("month_start"))
            + 1
        ).alias("line_no"),
        col("month_start").cast("string").alias("date_text"),
        "actual",
        "predicted",
    )
