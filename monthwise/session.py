"""Spark session setup and helpers."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column doubles the time it takes to build a wide feature table's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share their initial stages, but compile more classes between reuses than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Python workers retain freed memory instead of requesting it from the OS for every array.
    "spark.executorEnv.MALLOC_TOP_PAD_": str(32 << 20),
}


def get_session(
    local_cores: int | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``, or in local mode with ``local_cores`` cores."""
    builder = SparkSession.builder.appName("monthwise")
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    ).getOrCreate()


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records (e.g. a fitted model), using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
