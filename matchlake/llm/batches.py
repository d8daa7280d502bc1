"""Run numpy and Arrow code over text columns in batches of a few megabytes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
BATCH_BYTES = 2**22
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: str | Column) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` bytes each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // size)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield slice(start, stop)


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text: str | Column,
    *extra_columns: str | Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the sanitized text and any extra columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        )
        return pa.concat_arrays(list(results))

    return F.arrow_udf(apply_in_slices, return_type)(
        sanitize_text(text), *extra_columns
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Each task holds several copies of its batch outside the executor's heap. Rows are never split.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def release_memory() -> None:
    """Release unused memory to the OS so that a worker does not hold it after its task ends."""
    pa.default_memory_pool().release_unused()
    # This pool is the C allocator, which numpy and other extensions use as well.
    pa.system_memory_pool().release_unused()


def to_python_strings(texts: pa.Array) -> np.ndarray:
    """Convert Arrow strings to Python strings, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
