"""Regression models over assembled examples.

Examples are rows with a ``month_start``, a ``split``, a ``label`` and a ``features`` array. Fitting returns a
DataFrame with one model per key, which can be saved, loaded and joined like any other table.

Data volume scales with the number of markets, not months. Per-market models are therefore fitted in parallel, each
on a few hundred rows, and models pooled across all markets are fitted from per-partition sums.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow but don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
