"""End-to-end tests for jobs with multiple persisted stages: monthly runs and model studies."""

import json

import numpy as np
import pytest
from monthwise.storage.exports import read_csv


def test_holdout_rmse_is_below_20_percent_of_mean_for_at_least_half_of_rows(
    runs, sample_dir
):
    metrics_pdf = runs.result("holdout_model_comparison", sample_dir).to_pandas()
    assert metrics_pdf.market_id.nunique() >= 10 and np.isfinite(metrics_pdf.mse).all()
    assert np.mean(np.sqrt(metrics_pdf.mse) < 0.2 * metrics_pdf.test_mean) >= 0.5
