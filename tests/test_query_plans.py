"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from unittest.mock import patch

import pytest

from monthwise.jobs import JOBS


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def capture_step_argument(
    step: str, arg_index: int, job_name: str, spark, data_dir: str
):
    """Run a job until its first call to ``step`` and return that call's positional argument at ``arg_index``."""
    with patch(
        f"monthwise.{step}", side_effect=InterruptedError
    ) as mock_step, pytest.raises(InterruptedError):
        JOBS[job_name](spark, data_dir)
    return mock_step.call_args.args[arg_index]


def count_shuffles_with_column(column: str, df, capsys) -> int:
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", get_query_plan(df, capsys), re.MULTILINE
    )
    assert exchanges
    return sum(bool(re.search(rf"\b{column}#", exchange)) for exchange in exchanges)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("read_forecast_files", 1),
        ("approx_close_summary", 1),
        ("monthly_last_value", 2),
        ("fill_gaps", 2),
        ("clip_outliers", 2),
        ("calendar_lags_and_rolling", 2),
        ("naive_baseline_metrics", 2),
    ],
)
def test_aggregates_before_first_shuffle_and_windows_reuse_partitioning(
    spark, awkward_dir, capsys, name, n_shuffles
):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(JOBS[name](spark, awkward_dir), capsys),
        re.MULTILINE,
    )
    assert operators.count("Exchange") == n_shuffles
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert not any("Python" in operator or "Join" in operator for operator in operators)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("inflation_rate_real_interest", "EqualTo(series_name,inflation)"),
        ("report_comparative", "EqualTo(model_name,stacked)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward_dir, capsys, name, pushed):
    assert pushed in get_query_plan(JOBS[name](spark, awkward_dir), capsys)


def test_unused_price_columns_are_pruned(spark, awkward_dir, capsys):
    assert "open_price" not in get_query_plan(
        JOBS["daily_oil_in_local_currency"](spark, awkward_dir), capsys
    )


def test_screening_does_not_shuffle_features_per_target(spark, awkward_dir, capsys):
    models = capture_step_argument(
        "plans.screening.save_fitted", 2, "screen_folder_targets", spark, awkward_dir
    )
    assert count_shuffles_with_column("features", models, capsys) == 0
