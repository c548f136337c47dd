"""Tests that streams match batch results regardless of arrival order, restarts, crashes and replays."""

import os
import random
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from monthwise.storage.exports import read_csv
from monthwise.storage.folder import SCHEMA_METADATA_FILE
from monthwise.storage.keyed_table import KeyedTable
from monthwise.streaming import accuracy, indicators, prices, responses
from monthwise.streaming.runner import read_file_stream
from tests.awkward_tables import LATE, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    month,
    collect_sorted_rows,
    run_sql,
    write_rows,
)

STREAMS = {
    "stream_month_end_close": ("price_bars", prices.maintain_month_end_closes),
    "stream_daily_last_close": ("price_bars", prices.maintain_daily_closes),
    "stream_latest_change": ("price_bars", prices.maintain_latest_changes),
    "stream_complete_months": ("indicator_values", indicators.maintain_readiness),
    "stream_feature_refresh": ("indicator_values", indicators.maintain_features),
    "stream_statistical_series": (
        "stat_responses",
        responses.maintain_statistical_series,
    ),
    "stream_forecast_accuracy": ("forecast_lines", accuracy.maintain_accuracy),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crash_after_commit(
    spark, awkward_dir, folder, tmp_path, monkeypatch, name
):
    table, maintain = STREAMS[name]
    rows = make_edge_case_tables()[table]
    landing_dir = tmp_path / "landing"
    original_commit = KeyedTable._commit
    random.Random(1).shuffle(rows)

    def ingest_file(file_index):
        write_rows(
            landing_dir / f"{file_index}.parquet", table, rows[file_index::3] + rows[:5]
        )
        return maintain(read_file_stream(spark, str(landing_dir), table), folder)

    def commit_and_crash(*args):
        original_commit(*args)
        raise OSError("machine lost")

    ingest_file(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(KeyedTable, "_commit", commit_and_crash)
        ingest_file(1)
    assert_same_rows(ingest_file(2).toArrow(), run_sql(awkward_dir, name))


def test_revision_rewrites_only_revised_and_dependent_months(spark, folder, tmp_path):
    batches = [
        make_edge_case_tables()["indicator_values"],
        [(2, "gold", month(30, 28), 55.0, LATE)],
    ]
    for file_index, rows in enumerate(batches):
        write_rows(
            tmp_path / "landing" / f"{file_index}.parquet", "indicator_values", rows
        )
        indicators.maintain_features(
            read_file_stream(spark, str(tmp_path / "landing"), "indicator_values"),
            folder,
        )
    changes_df = (
        (folder / "features")
        .load("000000002-changes")
        .select("market_id", "series_name", "month_start")
    )
    assert collect_sorted_rows(changes_df) == [
        (2, "gold", month(offset)) for offset in range(30, 43)
    ]


def test_refresh_does_not_read_stored_features(spark, folder, tmp_path):
    def ingest_month(offset):
        rows = [(1, "gold", month(offset), 5.0 + offset, LATE)]
        write_rows(tmp_path / "landing" / f"{offset}.parquet", "indicator_values", rows)
        indicators.maintain_features(
            read_file_stream(spark, str(tmp_path / "landing"), "indicator_values"),
            folder,
        )

    ingest_month(0)
    # Simulate corruption: rewrite a stored feature as a string so that reading it would fail.
    table = folder / "features"
    schema = table.schema_of("000000001-changes")
    corrupted_df = (
        table.load("000000001-changes")
        .withColumn("lag_3", lit("text"))
        .localCheckpoint()
    )
    table.save("000000001-changes", corrupted_df, ["_partition"])
    (table / "000000001-changes").write_note(SCHEMA_METADATA_FILE, schema.jsonValue())
    ingest_month(2)
    changes_df = table.load("000000002-changes").select(
        "month_start", "obs_value", "lag_1"
    )
    assert collect_sorted_rows(changes_df) == [
        (month(1), None, 5.0),
        (month(2), 7.0, None),
    ]


def read_late_counts(folder):
    metrics_folder = folder / "daily_last_close" / "late_rows"
    return [metrics_folder.read_note(name)["n_late"] for name in metrics_folder.names()]


def count_late_bars():
    bars = make_edge_case_tables()["price_bars"]
    return sum(
        (fetched_at - bar_ts).total_seconds() > 45 * 86_400
        for _, bar_ts, *_, fetched_at in bars
        if bar_ts
    )


def refused_responses(folder):
    schema = "response_id bigint, source_code string, fetched_at timestamp_ntz, verdict string"
    rejected_df = read_csv(folder / "statistical_refresh", "refused_responses", schema)
    return collect_sorted_rows(rejected_df.select("response_id", "verdict"))


def run_incrementally_over_four_files(spark, job, table, data_dir, folder):
    """Run the job after each new file, backdating the last one by 30 days to simulate a restored file."""
    for file_index in range(4):
        path = data_dir / f"{table}.parquet" / f"{file_index}.parquet"
        write_rows(path, table, make_edge_case_tables()[table][file_index::4])
        if file_index == 3:
            os.utime(path, (time.time() - 30 * 86_400,) * 2)
        result = job(spark, str(data_dir), folder.path)
    return result.toArrow()


def test_stream_resumes_on_new_files_and_counts_each_late_bar_once(
    spark, awkward_dir, folder, tmp_path
):
    closes = run_incrementally_over_four_files(
        spark, prices.stream_daily_last_close, "price_bars", tmp_path, folder
    )
    assert_same_rows(closes, run_sql(awkward_dir, "stream_daily_last_close"))
    assert sum(read_late_counts(folder)) == count_late_bars()


def test_directory_source_streams_in_place_and_respects_batch_bytes(
    spark, awkward_dir, folder, tmp_path
):
    bars = make_edge_case_tables()["price_bars"]
    table_dir = tmp_path / "price_bars.parquet"
    for file_index in range(4):
        write_rows(
            table_dir / f"{file_index}.parquet", "price_bars", bars[file_index::4]
        )
    max_file_bytes = max(path.stat().st_size for path in table_dir.iterdir())
    for _ in range(2):
        closes_df = prices.stream_daily_last_close(
            spark, str(tmp_path), folder.path, batch_bytes=max_file_bytes
        )
    assert_same_rows(
        closes_df.toArrow(), run_sql(awkward_dir, "stream_daily_last_close")
    )
    assert "landing" not in (folder / "daily_last_close").names()
    assert (
        len(read_late_counts(folder)) == 4
        and sum(read_late_counts(folder)) == count_late_bars()
    )


def test_historical_correction_prunes_partitions_for_intervening_years(
    spark, folder, tmp_path
):
    def ingest_bars(hour, years):
        bars = [
            (
                "X",
                datetime(year, 6, 1, hour),
                None,
                None,
                None,
                1.0,
                0,
                datetime(year, 6, 2),
            )
            for year in years
        ]
        write_rows(tmp_path / "landing" / f"{hour}.parquet", "price_bars", bars)
        return prices.maintain_daily_closes(
            read_file_stream(spark, str(tmp_path / "landing"), "price_bars"), folder
        )

    ingest_bars(9, [2001, 2012, 2024])
    _, middle_partition_file, _ = sorted(
        Path(folder.path).glob("bar_times/*/_partition=*/*.parquet")
    )
    middle_partition_file.write_text(
        "damaged on purpose, so that reading it would fail"
    )
    assert collect_sorted_rows(
        ingest_bars(10, [2001, 2024]).selectExpr("year(trade_date) AS year", "n_bars")
    ) == [
        (2001, 2),
        (2012, 1),
        (2024, 2),
    ]


def test_daily_close_is_recomputed_from_bars_without_reading_stored_closes(
    spark, folder, tmp_path
):
    def ingest_bar(hour):
        bars = [
            (
                "X",
                datetime(2020, 6, 1, hour),
                None,
                None,
                None,
                float(hour),
                0,
                datetime(2020, 6, 2),
            )
        ]
        write_rows(tmp_path / "landing" / f"{hour}.parquet", "price_bars", bars)
        prices.maintain_daily_closes(
            read_file_stream(spark, str(tmp_path / "landing"), "price_bars"), folder
        )

    ingest_bar(10)
    (closes_file,) = Path(folder.path).glob("closes/*/_partition=*/*.parquet")
    closes_file.write_text(
        "damage made up for the test, so that reading the file would fail"
    )
    ingest_bar(9)
    assert collect_sorted_rows(
        (folder / "closes").load("000000002-changes").select("close_price", "n_bars")
    ) == [(10.0, 2)]


def test_overwritten_single_file_source_streams_only_new_rows(
    spark, awkward_dir, folder, tmp_path
):
    bars = make_edge_case_tables()["price_bars"]
    for rows in (bars[::2], bars):
        write_rows(tmp_path / "price_bars.parquet", "price_bars", rows)
        closes_df = prices.stream_daily_last_close(spark, str(tmp_path), folder.path)
    assert_same_rows(
        closes_df.toArrow(), run_sql(awkward_dir, "stream_daily_last_close")
    )
    assert sum(read_late_counts(folder)) == count_late_bars()
