"""A Parquet-backed table with exactly-once merges, tracked by batch ID."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from featureworks.functions.columns import column
from featureworks.runtime.files import Location, OwnedPath

# Retain superseded directories for this many merges, since readers may still be using them.
GRACE_MERGES = 8

# Compact a directory once its size is at most this multiple of all newer directories combined.
_COMPACTION_SIZE_RATIO = 1.5

# Append-only tables are compacted only to reduce small files, so directories of at least this
# size do not trigger compaction.
_MAX_COMPACTION_BYTES = 1 << 30

CombineFn = Callable[[DataFrame], DataFrame]


def sum_by(*keys: str) -> CombineFn:
    """Return a combiner that groups by ``keys`` and sums each remaining column."""

    def combine(rows: DataFrame) -> DataFrame:
        sums = (
            F.sum(column(name)).alias(name) for name in rows.columns if name not in keys
        )
        return rows.groupBy(*map(column, keys)).agg(*sums)

    return combine


def keep_max_by(*keys: str) -> CombineFn:
    """Return a combiner that keeps the maximum row per key, comparing other columns in order."""

    def combine(rows: DataFrame) -> DataFrame:
        values = struct(*(column(name) for name in rows.columns if name not in keys))
        max_df = rows.groupBy(*map(column, keys)).agg(F.max(values).alias("_winner"))
        return max_df.select(*map(column, keys), "_winner.*")

    return combine


class StoredRows(NamedTuple):
    """A table's rows and whether they are already combined (stored in at most one directory)."""

    rows: DataFrame
    is_combined: bool


@dataclass(frozen=True)
class _Commit:
    """Table snapshot after a merge: directory sizes (oldest first) and merged batch ID ranges."""

    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    batches: list[tuple[int, int]] = field(default_factory=list)
    schema: dict[str, Any] | None = None


class MergeTable:
    """A single-writer table that supports upserts on plain Parquet.

    ``combine`` reduces rows with the same key to one, for example by summing counts or keeping the
    latest. Its result must not depend on how the input is grouped. If omitted, rows are appended.
    ``schema`` is only needed to read the table before its first merge. ``partition_by`` partitions
    each data directory by that column, enabling partition pruning on reads.

    A merge writes a new directory and then a small commit file that references it, so each batch
    becomes visible atomically. To avoid rewriting a large table for every small batch, a directory
    is compacted only once the newer ones add up to a similar size. Each row is therefore rewritten
    O(log n) times, and a read combines O(log n) directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        combine: CombineFn | None = None,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._data = Location(spark, f"{path}/data")
        self._commits = Location(spark, f"{path}/commits")
        self._schema = schema
        self._combine = combine
        self._partition_by = partition_by
        self._known = _Commit()
        self._written: dict[str, OwnedPath] = {}
        self._replaced: deque[list[OwnedPath]] = deque()

    def holds(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has already been merged."""
        return _ranges_contain(self._last_commit().batches, batch_id)

    def merge(self, batch_id: int, rows: DataFrame) -> bool:
        """Merge ``rows`` as ``batch_id``. If already merged, do nothing and return ``False``."""
        last_commit = self._last_commit()
        if _ranges_contain(last_commit.batches, batch_id):
            return False

        to_compact = self._due_for_merging(last_commit.folders)
        if to_compact:
            rows = self._scan(to_compact, last_commit).unionByName(rows)
        if self._combine:
            rows = self._combine(rows)
        if self._partition_by:
            rows = rows.hint("rebalance", self._partition_by)
        with self._data.new_folder(
            f"merge-{last_commit.version + 1}"
        ).removed_on_error() as folder:
            rows.write.parquet(folder.path, "append", self._partition_by)

        retained = {
            name: size
            for name, size in last_commit.folders.items()
            if name not in to_compact
        }
        commit = _Commit(
            version=last_commit.version + 1,
            folders={**retained, folder.name: folder.size()},
            batches=_add_to_ranges(last_commit.batches, batch_id),
            schema=rows.schema.jsonValue(),
        )
        self._commit_file(commit.version).write_json(asdict(commit))
        self._known = commit
        self._written[folder.name] = folder
        self._retire(to_compact)
        return True

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, applying ``key_filter`` before rows are combined."""
        commit = self._last_commit()
        rows = self._scan(list(commit.folders), commit)
        if key_filter is not None:
            rows = key_filter(rows)
        return (
            self._combine(rows) if self._combine and len(commit.folders) > 1 else rows
        )

    def scan(self) -> StoredRows:
        """Read the latest snapshot without combining rows across directories."""
        commit = self._last_commit()
        return StoredRows(
            self._scan(list(commit.folders), commit), len(commit.folders) <= 1
        )

    def _due_for_merging(self, folders: dict[str, int]) -> list[str]:
        """Return the oldest directory eligible for compaction and all newer directories."""
        names = list(folders)
        sizes = list(folders.values())
        for i, size in enumerate(sizes[:-1]):
            is_too_large = not self._combine and size >= _MAX_COMPACTION_BYTES
            if (
                size <= _COMPACTION_SIZE_RATIO * sum(sizes[i + 1 :])
                and not is_too_large
            ):
                return names[i:]
        return []

    def _last_commit(self) -> _Commit:
        """Return the latest commit, listing the commit log only if the cached commit is stale."""
        if self._commit_file(self._known.version + 1).exists():
            self._known = _Commit(
                **(self._commits / self._commits.names()[-1]).read_json()
            )
        return self._known

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:012d}.json"

    def _scan(self, names: list[str], commit: _Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema) if commit.schema else self._schema
        if schema is None:
            raise FileNotFoundError(
                f"nothing has been merged into {self._data.parent.path} yet"
            )
        read = self._spark.read.schema(schema).parquet
        paths = [(self._data / name).path for name in names]
        # Spark's partition discovery supports only one root directory per read.
        read_separately = self._partition_by and paths
        return (
            reduce(DataFrame.union, map(read, paths))
            if read_separately
            else read(*paths)
        )

    def _retire(self, names: list[str]) -> None:
        """Delete superseded directories written by this instance once their retention expires."""
        self._replaced.append(
            [self._written.pop(name) for name in names if name in self._written]
        )
        if len(self._replaced) > GRACE_MERGES:
            for folder in self._replaced.popleft():
                folder.remove()


def _ranges_contain(ranges: list[tuple[int, int]], value: int) -> bool:
    return any(start <= value <= end for start, end in ranges)


def _add_to_ranges(ranges: list[tuple[int, int]], value: int) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted([*map(tuple, ranges), (value, value)]):
        if merged and merged[-1][1] + 1 == start:
            merged[-1] = (merged[-1][0], end)
        else:
            merged.append((start, end))
    return merged
