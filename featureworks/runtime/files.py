"""Utilities for small control files and directories on any file system Spark is configured for.

Only an :class:`OwnedPath` can be renamed or deleted, and one is only obtained by creating the file
or directory. This prevents deleting paths supplied by a caller, configuration or a previous run.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Maximum number of bytes sent to the JVM per call.
_TRANSFER_BUFFER_BYTES = 1 << 18


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across tasks, threads and runs."""
    return f"{prefix}-{uuid4().hex[:16]}"


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def has_matches(self) -> bool:
        """Return whether the path has any matches as a glob pattern."""
        return bool(self._file_system.globStatus(self._hadoop_path))

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_bytes(self) -> bytes:
        """Read the entire contents of a small file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes())

    def write_bytes(self, content: bytes) -> OwnedPath:
        """Write this file atomically, raising an error if it already exists."""
        temp_file = OwnedPath(self.spark, (self.parent / unique_name("_draft")).path)
        stream = self._file_system.create(temp_file._hadoop_path, False)
        with temp_file.removed_on_error():
            with closing(stream):
                for start in range(0, len(content), _TRANSFER_BUFFER_BYTES):
                    stream.write(content[start : start + _TRANSFER_BUFFER_BYTES])
            return temp_file.rename(self)

    def write_json(self, content: Any) -> OwnedPath:
        """Create this file with ``content`` serialized as a single line of JSON."""
        return self.write_bytes(json.dumps(content).encode() + b"\n")

    def new_folder(self, prefix: str) -> OwnedPath:
        """Create a uniquely named subdirectory."""
        folder = OwnedPath(self.spark, (self / unique_name(prefix)).path)
        self._file_system.mkdirs(folder._hadoop_path)
        return folder


class OwnedPath(Location):
    """A file or directory created by this run, and therefore safe to move or delete."""

    def part(self, name: str) -> OwnedPath:
        """Return a child path, which is also owned because this directory was created empty."""
        return OwnedPath(self.spark, (self / name).path)

    def rename(self, target: Location) -> OwnedPath:
        """Move to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")
        return OwnedPath(self.spark, target.path)

    def remove(self) -> None:
        """Delete this path recursively."""
        self._file_system.delete(self._hadoop_path, True)

    @contextmanager
    def removed_on_error(self) -> Iterator[OwnedPath]:
        """Delete this path if the ``with`` block raises an exception."""
        try:
            yield self
        except BaseException:
            self.remove()
            raise

    def remove_at_exit(self) -> None:
        """Mark this path for deletion when the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)
