"""Data quality profiling of the input tables, for use before running downstream jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthwise.operators.metrics import profile_columns
from monthwise.sources.tables import SCHEMAS, read_optional_table


def input_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and non-finite value counts for every column of every input table.

    Missing tables are reported with a row count of zero.
    """
    profiles = [
        profile_columns(read_optional_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in SCHEMAS
    ]
    return reduce(DataFrame.unionByName, profiles)
