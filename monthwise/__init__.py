"""Monthly economic series, forecasts and reports for many markets, on Spark."""

__version__ = "0.1.0"
