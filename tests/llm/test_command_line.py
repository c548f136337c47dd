"""Tests for running corpus jobs from the command line with options."""

from monthwise import cli
from monthwise.llm.__main__ import main
from tests.support import collect_sorted_rows


def test_job_accepts_options_and_saves_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda cores: spark)
    main(
        [
            "shard_assignment",
            sample_dir,
            "--n-shards",
            "3",
            "--save-result",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result").select("shard").distinct()
    ) == [(0,), (1,), (2,)]
