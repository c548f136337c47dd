"""Operators that turn a raw text corpus into training data for language models.

Each operator is a DataFrame transformation in its own module, and ``queries`` applies them to the tables in
a data directory. Nothing outside this package depends on it.

All operators follow the same conventions. Null text is treated as empty, and invalid UTF-8 is read as U+FFFD. Texts
are never truncated. Empty input produces an empty result with the usual schema. Extra input columns never affect
an operator; an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its dependencies installed, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
