"""Helpers for code that runs inside Arrow UDFs."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each no larger than ``limit`` plus the size of its first item."""
    starts = np.unique(np.cumsum(sizes) // limit, return_index=True)[1].tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to process in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to a text column in slices of bounded size, regardless of Spark's batch size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_size(byte_lengths(texts), slice_bytes):
                yield func(texts[batch_slice])
        # The worker is reused across tasks and would otherwise hold Arrow's freed memory through all later stages.
        pa.default_memory_pool().release_unused()

    # The UDF is pure. Marking it nondeterministic only stops the optimizer from re-evaluating it in a later filter.
    return arrow_udf(
        process_batches, from_arrow_type(result_type)
    ).asNondeterministic()(sanitize_utf8(text))
