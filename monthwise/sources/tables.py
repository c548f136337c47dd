"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from monthwise.session import create_small_dataframe
from monthwise.storage.folder import Folder

SCHEMAS = {
    "markets": "market_id bigint, market_name string, currency_code string, peer_group_id bigint",
    "source_catalog": (
        "source_id bigint, market_id bigint, series_name string, source_kind string, source_code string, "
        "start_date date"
    ),
    "price_bars": (
        "ticker string, bar_ts timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, traded_volume bigint, fetched_at timestamp_ntz"
    ),
    "stat_responses": (
        "response_id bigint, source_code string, fetched_at timestamp_ntz, http_status int, body_json string"
    ),
    "agency_observations": "source_code string, obs_date date, obs_value double, fetched_at timestamp_ntz",
    "indicator_values": (
        "market_id bigint, series_name string, obs_date date, obs_value double, loaded_at timestamp_ntz"
    ),
    "series_files": (
        "file_id bigint, market_id bigint, file_name string, modified_at timestamp_ntz, csv_text string"
    ),
    "forecast_lines": (
        "market_id bigint, target_name string, model_name string, line_no int, date_text string, "
        "actual double, predicted double"
    ),
    "saved_models": (
        "model_id bigint, market_id bigint, target_name string, model_name string, trained_at timestamp_ntz, "
        "intercept double, "
        "terms array<struct<feature_name: string, weight: double, center: double, spread: double>>"
    ),
}
# Optional table of user-supplied series for additional markets, read only by the month-ahead forecasts.
SCHEMAS["linked_indicator_values"] = SCHEMAS["indicator_values"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which also avoids schema inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return bool(Folder(spark, data_dir).names(f"{name}.parquet"))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame with its schema if it does not exist."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return create_small_dataframe(spark, [], SCHEMAS[name])


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of text documents, repartitioning if it has too few partitions to parse on all cores."""
    documents = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(parallelism)
        if documents.rdd.getNumPartitions() < parallelism
        else documents
    )
