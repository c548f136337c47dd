"""Tests that a market with numeric overflow is reported as failed without affecting other markets."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_same_rows, month, write_tables

FAILING_MARKET = 50
JOBS = [
    "equity_lasso_forecast",
    "least_squares_forecast",
    "linear_svr_weights",
    "equity_stacked_forecast",
    "pooled_lasso_weights",
]


@pytest.fixture(scope="module")
def poisoned_dir(runs, awkward_dir, tmp_path_factory):
    """Write the edge-case indicator values plus a copy of the longest market with one synthetic extreme value."""
    rows = make_edge_case_tables()["indicator_values"]
    rows += [(FAILING_MARKET, *rest) for market, *rest in rows if market == 1]
    rows.append(
        (FAILING_MARKET, "money_supply", month(25, 28), 1e160, datetime(2025, 3, 1))
    )
    path = write_tables(tmp_path_factory.mktemp("poisoned"), indicator_values=rows)
    for data_dir in (path, awkward_dir):
        runs.start(data_dir, *JOBS)
    return path


@pytest.mark.parametrize("job", JOBS)
def test_failed_fit_is_reported_without_affecting_other_markets(
    runs, awkward_dir, poisoned_dir, job
):
    result = runs.result(job, poisoned_dir)
    assert_same_rows(result, runs.result(job, awkward_dir))
    assert np.isfinite(result.to_pandas().select_dtypes(float)).all(axis=None)
    failures_pdf = pd.concat(
        map(
            pd.read_csv,
            Path(runs.output(job, poisoned_dir).path).glob("**/failed_*/*.csv"),
        )
    )
    assert failures_pdf.market_id.tolist() == [FAILING_MARKET]
