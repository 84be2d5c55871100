"""Helpers for applying Arrow functions to a text column in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already sets a limit.

    With Spark's default, every running task holds several off-heap copies of a 64 MB batch. Jobs
    can call this to reduce memory usage. It does not affect results, and no operator depends on it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into contiguous slices that exceed ``max_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).to_numpy()
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = np.flatnonzero(np.diff(offsets // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``sanitize_text(column)`` in an Arrow UDF, one slice at a time."""

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[row_slice]) for row_slice in slice_by_bytes(texts))
            # Release unused memory, or Arrow's allocator would retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter that uses it.
    return map_slices.asNondeterministic()(sanitize_text(column))


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python str or bytes, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def as_utf8(texts: pa.Array) -> np.ndarray:
    """Convert ``texts`` to a NumPy array of UTF-8 encoded Python bytes."""
    return as_objects(texts.cast(pa.large_binary()))
