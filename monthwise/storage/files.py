"""File access from executor tasks, where Spark's Hadoop file system API is unavailable."""

import re
import sys
from string import punctuation
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=punctuation))
