"""Reusable DataFrame transformations for time series panel data."""
