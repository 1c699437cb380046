"""Read raw files archived in tables and restore them for jobs that read from paths.

A line archive has the columns ``file_name``, ``line_no`` (1-based) and ``line``. A file archive
has the columns ``file_name`` and ``file_bytes``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
    when,
)

from featureworks.runtime.arrays import flatten_binary
from featureworks.runtime.files import Location, unique_name
from featureworks.sources.publish import staged
from featureworks.sources.shards import resolve_file_system

LINES_PER_PART = 100_000


@dataclass(frozen=True)
class RestoredFiles:
    """The ``root`` directory of a restored archive and a glob matching its data ``folders``."""

    root: Location
    folders: Location

    def paths(self, pattern: str | None = None) -> list[str]:
        """Return input paths for files matching ``pattern`` (default: all), or an empty list."""
        location = self.folders / pattern if pattern else self.folders
        return [location.path] if location.has_matches() else []


def data_lines(lines: DataFrame, *, header: bool = True) -> DataFrame:
    """Filter out empty lines and, if ``header`` is set, the first line of each file."""
    non_empty_df = lines.where(col("line") != "")
    return non_empty_df.where(col("line_no") != 1) if header else non_empty_df


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``header`` of each file in a line archive."""
    return lines.where(col("line_no") == 1).select(
        "file_name", col("line").alias("header")
    )


def restore_lines(
    lines: DataFrame, path: str, *, header: bool, part_lines: int = LINES_PER_PART
) -> RestoredFiles:
    """Restore a line archive as text files in the new directory ``path``.

    Files are split into parts, ``<path>/<part>/<file name>``, so that large files can be written
    in parallel. If ``header`` is set, each part starts with the file's header line.
    """
    parts = lines.withColumn("part", expr(f"(line_no - 1) div {part_lines:d}"))
    if header:
        later_parts = (
            parts.where(col("part") > 0).select("file_name", "part").distinct()
        )
        parts = parts.unionByName(
            later_parts.join(lines.where(col("line_no") == 1), "file_name")
        )
    named_df = parts.withColumn(
        "name", concat_ws("/", "part", _escape_file_name(col("file_name")))
    )
    sorted_df = named_df.repartition("name").sortWithinPartitions("name", "line_no")
    files = sorted_df.select("name", concat("line", lit("\n")).alias("content"))
    root = _write_files(files, path)
    return RestoredFiles(root, root / "[0-9]*")


def restore_files(files: DataFrame, path: str) -> RestoredFiles:
    """Restore a file archive to the new directory ``path``."""
    name = _escape_file_name(col("file_name")).alias("name")
    root = _write_files(files.select(name, col("file_bytes").alias("content")), path)
    return RestoredFiles(root, root)


def archived_name(file_name: Column) -> Column:
    """Decode a restored file name to its original name in the archive."""
    return when(file_name.contains("%"), url_decode(file_name)).otherwise(file_name)


def _escape_file_name(file_name: Column) -> Column:
    """URL-encode an untrusted file name to prevent path traversal and hidden files."""
    escaped = replace(url_encode(file_name), lit("+"), lit("%20"))
    return regexp_replace(regexp_replace(escaped, r"^\.", "%2E"), "^_", "%5F")


def _write_files(files: DataFrame, path: str) -> Location:
    """Concatenate the ``content`` of consecutive rows with the same ``name`` into one file."""
    target = Location(files.sparkSession, path)
    with staged(target) as staging_dir:
        uri = staging_dir.uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_file_system(uri)
            for name, chunks in groupby(_iter_file_runs(batches), itemgetter(0)):
                parent_dir = f"{root}/{name}".rpartition("/")[0]
                temp_path = f"{parent_dir}/{unique_name('_attempt')}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    for _, content in chunks:
                        stream.write(flatten_binary(content)[0])
                fs.move(temp_path, f"{root}/{name}")
                yield pa.record_batch({"name": [name]})

        files.mapInArrow(write_partition, "name string").write.format("noop").mode(
            "append"
        ).save()
    return target


def _iter_file_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        name_runs = pc.run_end_encode(batch["name"])
        bounds = pairwise([0, *name_runs.run_ends.to_pylist()])
        for name, (start, end) in zip(name_runs.values.to_pylist(), bounds):
            yield name, batch["content"][start:end]
