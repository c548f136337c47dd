"""Numerical routines that run inside a Spark task on a single market's monthly data."""
