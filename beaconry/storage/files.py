"""Basic file operations for any file system that Spark is configured to use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# By default a file stream ignores files over a week older than its newest file, which can skip backfilled archives.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}


class Folder:
    """A folder on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob, sorted by path."""
        statuses = self._glob(pattern)
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def last_name(self, pattern: str) -> str | None:
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if len(statuses) else None

    def files(self, name: str) -> dict[str, list[int]]:
        """Recursively list files as ``{relative path: [size, mtime]}``, skipping hidden entries as Spark does."""
        file_stats = {}
        stack = [(name, self._system.getFileStatus(self._child(name)))]
        while stack:
            path, status = stack.pop()
            if status.isFile():
                file_stats[path] = [status.getLen(), status.getModificationTime()]
                continue
            children = (
                (child.getPath().getName(), child)
                for child in self._system.listStatus(status.getPath())
            )
            stack += [
                (f"{path}/{child_name}", child)
                for child_name, child in children
                if child_name[0] not in "._"
            ]
        return file_stats

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"cannot create {self / new_name}")

    def make(self, name: str) -> str:
        self._system.mkdirs(self._child(name))
        return self / name

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        path = self.make(name)
        self._system.deleteOnExit(self._child(name))
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        path = self.make_temporary(prefix)
        try:
            yield path
        finally:
            self._system.delete(self._new_path(path), True)

    def _child(self, name: str):
        return self._new_path(self / name)

    def _glob(self, pattern: str):
        statuses = self._system.globStatus(self._child(pattern))
        return [] if statuses is None else statuses
