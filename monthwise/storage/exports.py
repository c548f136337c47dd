"""CSV and JSON exports for spreadsheets and reporting tools. Each export overwrites its previous version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, pmod, sort_array, struct

from monthwise.storage.folder import Folder, create_overwrite_writer

CSV_OPTIONS = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
SERIES_SCHEMA = "source_id bigint, market_id bigint, series_name string, obs_date date, obs_value double"

# The column headers that reporting tools expect.
REPORT_HEADERS = {
    "model_name": "Model",
    "rmse": "RMSE",
    "mse": "MSE",
    "mae": "MAE",
    "r2": "R_squared",
    "month_start": "Date",
    "actual": "Actual",
    "predicted": "Predicted",
}


def export_csv(folder: Folder, name: str, rows: DataFrame) -> None:
    """Write rows as CSV with a header and ISO dates."""
    create_overwrite_writer(rows).options(**CSV_OPTIONS).csv(folder.claim(name))


def read_csv(folder: Folder, name: str, schema: str) -> DataFrame:
    """Read a CSV export with the given schema."""
    return folder.spark.read.options(**CSV_OPTIONS, multiLine=True).csv(
        (folder / name).path, schema
    )


def select_with_report_headers(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``keys``, followed by ``columns`` aliased to their report headers."""
    return rows.select(
        *keys, *[col(name).alias(REPORT_HEADERS[name]) for name in columns]
    )


def export_comparison(folder: Folder, metrics: DataFrame, keys: Sequence[str]) -> None:
    """Write a model comparison as CSV, and as JSON Lines with one array of records per key."""
    columns = ["model_name", "rmse", "mae", "r2"]
    comparison = select_with_report_headers(metrics, keys, columns)
    export_csv(folder, "model_comparison_csv", comparison)
    record = struct(*[REPORT_HEADERS[name] for name in columns])
    records = comparison.groupBy(*keys).agg(
        sort_array(collect_list(record)).alias("models")
    )
    create_overwrite_writer(records).json(
        folder.claim("model_comparison_json"), ignoreNullFields=False
    )


def export_series(folder: Folder, series: DataFrame) -> None:
    """Write time series as partitioned CSV so that :func:`read_series` can use partition pruning.

    Partitioning by series would create millions of small files, so markets are bucketed by ``market_id`` modulo
    the bucket count. That count equals the number of shuffle partitions, which clusters tune to their data volume.
    """
    n_buckets = int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        series.select("source_id", "market_id", "series_name", "obs_date", "obs_value")
        .withColumn("market_bucket", pmod("market_id", lit(n_buckets)))
        .hint("rebalance", "market_bucket")
        .sortWithinPartitions("market_bucket", "market_id", "series_name", "obs_date")
    )
    create_overwrite_writer(rows).partitionBy("market_bucket").options(
        **CSV_OPTIONS
    ).csv(folder.claim("series_csv"))
    (folder / "series_csv").write_note("_layout.json", {"n_buckets": n_buckets})


def read_series(folder: Folder, market_id: int, series_name: str) -> DataFrame:
    """Read one market's series from the files written by :func:`export_series`."""
    bucket = market_id % (folder / "series_csv").read_note("_layout.json")["n_buckets"]
    return (
        read_csv(folder, "series_csv", f"{SERIES_SCHEMA}, market_bucket bigint")
        .filter(col("market_bucket") == bucket)
        .filter((col("market_id") == market_id) & (col("series_name") == series_name))
        .drop("market_bucket")
    )
