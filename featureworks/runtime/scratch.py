"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from featureworks.runtime.files import Location, OwnedPath, unique_name

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str | None], str] = {}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors and deleted on application exit."""
    return f"{_get_application_folder(spark)}/{unique_name(prefix)}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to ``path`` (a scratch path by default) and read it back.

    This truncates lineage, freezes values that depend on partitioning, and enables column pruning
    in later passes. If an executor is lost, the data is reread instead of recomputed.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedPath:
    """Create a scratch directory accessible to all executors. The caller may delete it early."""
    return Location(spark, _get_application_folder(spark)).new_folder(prefix)


class ScratchTable(NamedTuple):
    """A materialized intermediate result whose storage can be freed after use."""

    rows: DataFrame
    folder: OwnedPath

    @classmethod
    def of(cls, rows: DataFrame) -> ScratchTable:
        """Write ``rows`` to scratch with :func:`materialize` and clean up its shuffle files."""
        folder = create_scratch_folder(rows.sparkSession, "table")
        with folder.removed_on_error(), releasing_shuffles(rows.sparkSession):
            return cls(materialize(rows, (folder / "rows").path), folder)

    def free(self) -> None:
        """Delete the table's files. The table must not be read afterwards."""
        self.folder.remove()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a :class:`ScratchTable` that is deleted when the block exits."""
    table = ScratchTable.of(rows)
    try:
        yield table.rows
    finally:
        table.free()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the ``with`` block.

    Otherwise, shuffle files remain until garbage collection and accumulate across chained steps.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_folders:
            root = Location(spark, checkpoint_dir or _get_local_temp_folder(sc.master))
            folder = root.new_folder("featureworks")
            folder.remove_at_exit()
            _application_folders[cache_key] = folder.uri
        return _application_folders[cache_key]


def _get_local_temp_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"
