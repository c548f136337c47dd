"""Hashing and correlation for time series with gaps. Each series is a matrix row, with NaN for missing months."""

from collections.abc import Sequence

import numpy as np

HASH_BITS = 48
# A variance below this fraction of the sums it is computed from is treated as round-off error.
ROUNDOFF_TOLERANCE = 1e-13


def projection_hashes(values: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Hash each row to an integer with signed random projections. Correlated rows tend to share leading bits."""
    hyperplanes = np.random.default_rng(seed).normal(size=(values.shape[1], HASH_BITS))
    return (_center_rows(values) @ hyperplanes > 0) @ (1 << np.arange(HASH_BITS))


def find_most_correlated_rows(
    values: np.ndarray, allowed: np.ndarray, count: int, min_months: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, neighbour) indices for up to ``count`` of each row's most correlated ``allowed`` neighbours.

    A pair must share at least ``min_months`` observed months, over which neither row is constant. Ties are broken
    by lowest row index.
    """
    observed = np.isfinite(values).astype(float)
    centered = _center_rows(values)
    overlap = observed @ observed.T
    sums = centered @ observed.T
    sum_squares = centered**2 @ observed.T
    scaled_var = overlap * sum_squares - sums**2
    scaled_cov = overlap * (centered @ centered.T) - sums * sums.T
    is_varying = scaled_var > ROUNDOFF_TOLERANCE * overlap * sum_squares
    valid = allowed & (overlap >= min_months) & is_varying & is_varying.T

    correlations = np.full(overlap.shape, -np.inf)
    correlations[valid] = scaled_cov[valid] / np.sqrt(
        (scaled_var * scaled_var.T)[valid]
    )
    top_k = np.argsort(-correlations, axis=1, kind="stable")[:, :count]
    row_idx, rank = np.nonzero(np.take_along_axis(valid, top_k, axis=1))
    return row_idx, top_k[row_idx, rank]


def paired_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's overlapping month count and correlation, avoiding catastrophic cancellation."""
    both_observed = np.isfinite(left) & np.isfinite(right)
    x, y = (
        _center_rows(np.where(both_observed, side, np.nan)) for side in (left, right)
    )
    return both_observed.sum(axis=1), (x * y).sum(axis=1) / np.sqrt(
        (x * x).sum(axis=1) * (y * y).sum(axis=1)
    )


def _center_rows(values: np.ndarray) -> np.ndarray:
    """Subtract the mean of each row's observed values and fill missing values with zero."""
    n_observed = np.isfinite(values).sum(axis=1, keepdims=True)
    return np.nan_to_num(
        values - np.nansum(values, axis=1, keepdims=True) / n_observed.clip(1)
    )
