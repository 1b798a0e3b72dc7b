"""File I/O inside Spark tasks, on any filesystem that PyArrow can access from every executor.

This covers what Spark's readers and writers cannot do: list empty files, read byte ranges, take paths from
a DataFrame, or control output file names. Locations must be absolute.
"""

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import udf

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access. `read_at(length, offset)` fetches only that byte range."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


def read_file(location: str) -> bytes:
    with open_file(location) as file:
        return file.read()


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. If another task attempt has already created it, keep the existing file."""
    fs, path = _resolve_filesystem(location)
    fs.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    if fs.get_file_info(path).is_file:
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, path)


def exists(location: str) -> bool:
    fs, path = _resolve_filesystem(location)
    return fs.get_file_info(path).type != FileType.NotFound


def names_in(location: str, recursive: bool = False) -> list[str] | None:
    """Return the sorted relative paths under `location`, or None if it is a file. Directories end with a slash."""
    fs, path = _resolve_filesystem(location.rstrip("/"))
    if fs.get_file_info(path).is_file:
        return None
    entries = fs.get_file_info(FileSelector(path, recursive=recursive))
    return sorted(
        entry.path[len(path) + 1 :] + ("" if entry.is_file else "/")
        for entry in entries
    )


def apply_file_udf(
    func: Callable, return_type: str, location: Column, *arg_cols: Column | str
) -> Column:
    """Apply a file I/O function as a row-wise UDF, returning null for a null location.

    Each call blocks on storage I/O, so batching would not help. The UDF is marked nondeterministic so that the
    optimizer does not duplicate or reorder it.
    """
    file_udf = udf(
        lambda path, *args: None if path is None else func(path, *args),
        return_type,
        useArrow=False,
    )
    return file_udf.asNondeterministic()(location, *arg_cols)


def repartition_for_io(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but I/O-heavy rows. The explicit partition count prevents AQE from coalescing them."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if location.startswith("/"):
        return LocalFileSystem(), location
    scheme, _, path = location.partition(":/")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}:/{path}")
