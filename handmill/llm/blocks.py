"""Process text in Python in blocks of a few megabytes to limit per-task memory use."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from handmill.session import temporary_settings
from handmill.shipping import ship_package

BLOCK_BYTES = 2 << 20


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices with about `block_bytes` of text each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few blocks, as each batch has several off-heap copies."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    return temporary_settings(spark, {config_key: str(3 * BLOCK_BYTES)})


def block_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` block by block. The first column must be text.

    Null texts are passed to `func` as empty strings.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *other_columns = columns
        results = [
            func(
                texts[block].fill_null(""), *(column[block] for column in other_columns)
            )
            for block in block_slices(texts, block_bytes)
        ]
        return pa.concat_arrays(results)

    ship_package(spark)
    return arrow_udf(process_batch, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in `lists.flatten()`, followed by the final end offset."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting `data` at `offsets`. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
