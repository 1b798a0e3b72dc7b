"""Executor-side helpers for slicing Arrow batches and handling ragged columns as flat NumPy arrays with offsets."""

import ctypes
import pickle
import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

# Per-row overhead added when slicing batches. It bounds the rows per slice even if the values are empty.
_ROW_BYTES = 64


def slice_batches(
    batches: Batches, column: str = "text", size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `size` bytes in `column`, excluding each slice's last row."""
    for batch in batches:
        release_unused_memory()
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        )[:-1]
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(row_offsets // size)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def release_unused_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def group_batches(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with equal integer `keys`. The caller must bound the run size."""
    slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(*key_columns)), len(batch)]
        ):
            key = [column[start] for column in key_columns]
            if slices and key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, stop - start))
            current_key = key
    if slices:
        yield pa.concat_batches(slices)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return offsets.cumsum(out=offsets)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column as a flat `dtype` array plus row offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from flat values and row offsets. This is the inverse of `unpack`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def flatten(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its elements and row offsets. The column must not contain null rows."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten(), offsets - offsets[0]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of bytes. Nulls are treated as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class CachedBroadcast[Value]:
    """A size-bounded broadcast value that each Python worker unpickles once and reuses across tasks, caches included.

    The value is compressed because Spark stores a copy on every node's disk and models are mostly zeros.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": zlib.compress(cloudpickle.dumps(value), 1)}
        )

    def get(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(zlib.decompress(cache["pickled"]))
        return cache["value"]
