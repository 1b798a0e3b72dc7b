"""File operations that DataFrame readers and writers lack, for any file system Spark supports."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class Size(NamedTuple):
    files: int
    bytes: int


class HadoopFileSystem:
    """Wraps the Hadoop FileSystem for `location`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def unused(self, path: str) -> str:
        """Return the fully qualified path, raising `FileExistsError` if it already exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")
        return self.qualified(path)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names in `directory` that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(directory, pattern)]

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last matching name in sort order without fetching the others, or None if nothing matches."""
        matches = self._glob(directory, pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def data_size(self, path: str) -> Size:
        """Return the file count and total bytes at or below `path`, excluding Spark's `_SUCCESS` marker."""
        summary = self._system.getContentSummary(self._path(path))
        return Size(
            summary.getFileCount() - self.exists(f"{path}/_SUCCESS"),
            summary.getLength(),
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Fails if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a fully written file or directory to its final path. Fails if the target already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def _glob(self, directory: str, pattern: str):
        return self._system.globStatus(self._path(f"{directory}/{pattern}")) or []
