"""Tests for data directories of real CSV files and for the CLI."""

from pathlib import Path

import pytest

from monthwise import cli
from monthwise.jobs import JOBS
from tests.support import month, collect_sorted_rows


def test_cli_passes_date_range_and_saves_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda _: spark)
    date_args = ["--start", "2012-01-01", "--end", "2012-02-01"]
    cli.main(
        [
            "report_error_series",
            awkward_dir,
            *date_args,
            "--save-result",
            f"{tmp_path}/result",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_rows(saved_df.select("forecast_date").distinct()) == [
        (month(24),),
        (month(25),),
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
