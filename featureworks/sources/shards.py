"""Executor-side file I/O for formats and file extensions that Spark has no writer for."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from typing import NamedTuple, Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from featureworks.runtime.files import Location, unique_name

SHARD_BYTES = 128 << 20

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a scheme-qualified Hadoop URI to an Arrow file system and a path within it."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )


class ShardFormat(NamedTuple):
    """A file suffix and the function that serializes a record batch to bytes."""

    suffix: str
    encode: Callable[[pa.RecordBatch], np.ndarray]


def write_shards(
    df: DataFrame,
    staging_dirs: Mapping[ShardFormat, Location],
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write shards of about ``shard_bytes`` to each format's staging directory in a single pass."""
    attempt_dirs = {
        kind: staging_dir.new_folder("_attempts")
        for kind, staging_dir in staging_dirs.items()
    }
    uris = {kind: attempt_dir.uri for kind, attempt_dir in attempt_dirs.items()}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            writers = [
                stack.enter_context(_ShardWriter(*entry, shard_bytes))
                for entry in uris.items()
            ]
            for batch in filter(len, batches):
                for writer in writers:
                    writer.write(batch)
                yield pa.record_batch({"rows": [len(batch)]})

    df.mapInArrow(write_partition, "rows long").write.format("noop").mode(
        "append"
    ).save()
    for attempt_dir in attempt_dirs.values():
        attempt_dir.remove()


class _ShardWriter:
    """Writes one task's shards in a single format.

    Each shard is written to a unique temporary path and, once complete, moved to a deterministic
    name based on the partition ID. Task retries therefore cannot duplicate a shard, and failed
    tasks never commit a partial one.
    """

    def __init__(self, kind: ShardFormat, attempts_uri: str, shard_bytes: int):
        self._kind = kind
        self._shard_bytes = shard_bytes
        self._system, attempts_path = resolve_file_system(attempts_uri)
        self._attempt = f"{attempts_path}/{unique_name('shard')}"
        self._stem = f"{attempts_path.rpartition('/')[0]}/part-{TaskContext.get().partitionId():05d}"
        self._finished = 0
        self._stream: pa.NativeFile | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if self._stream is not None:
            self._stream.close()
            if exc_type is None:
                self._finish()

    def write(self, batch: pa.RecordBatch) -> None:
        if self._stream is None:
            self._stream = self._system.open_output_stream(
                self._attempt, compression=None
            )
        self._stream.write(self._kind.encode(batch))
        if self._stream.tell() >= self._shard_bytes:
            self._stream.close()
            self._finish()

    def _finish(self) -> None:
        self._system.move(
            self._attempt, f"{self._stem}-{self._finished:03d}{self._kind.suffix}"
        )
        self._finished += 1
        self._stream = None
