"""Split TFRecord files into byte ranges that Spark tasks can read independently."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from featureworks.runtime.limits import RECORD_SPLIT_BYTES
from featureworks.runtime.scratch import materialize
from featureworks.sources.paths import Paths, as_list
from featureworks.sources.record_frames import OK, FrameReader, find_frame
from featureworks.sources.shards import resolve_file_system

SUFFIX = ".tfrecords"
SCAN_COLUMNS = (
    "path string, length long, start long, end long, records long, status string"
)


def _list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the ``path`` and ``length`` of each file.

    Spark would launch a separate task for each glob match. When the glob is over shard file names,
    it is much cheaper to list the parent directory once and filter.
    """
    reader = spark.read.format("binaryFile")
    paths = as_list(paths)
    if len(paths) == 1 and paths[0].endswith(f"*{SUFFIX}") and "/" in paths[0]:
        directory, _, file_glob = paths[0].rpartition("/")
        files_df = spark.read.format("binaryFile").load(
            directory, pathGlobFilter=file_glob
        )
        if not files_df.isEmpty():
            return files_df.select("path", "length")
    return reader.load(paths).select("path", "length")


def plan_spans(spark: SparkSession, paths: Paths) -> DataFrame:
    """Plan input splits as rows of ``path``, ``start``/``stop`` offsets and ``first_record``."""
    split_bytes = RECORD_SPLIT_BYTES.of(spark)
    files_df = _list_files(spark, paths)
    is_large = col("length") > split_bytes
    unsplit_df = files_df.where(~is_large).select(
        "path",
        lit(0).alias("start"),
        col("length").alias("stop"),
        lit(0).alias("first_record"),
    )
    num_splits = (
        files_df.where(is_large)
        .agg(F.sum(ceil(col("length") / split_bytes)))
        .first()[0]
    )
    if not num_splits:
        return unsplit_df
    return unsplit_df.unionByName(
        _split_large_files(files_df.where(is_large), split_bytes, num_splits)
    )


def _split_large_files(
    files_df: DataFrame, split_bytes: int, num_partitions: int
) -> DataFrame:
    """Split large files at frame boundaries.

    Each candidate split is scanned from its first frame header. A boundary is accepted only if
    contiguous, error-free scans reach it from the start of the file. The last accepted span extends
    to the end of the file, so corruption, or payload bytes that look like a header, have the same
    effect as in a sequential read.
    """
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    candidates_df = files_df.select("path", explode(starts).alias("start")).withColumn(
        "stop", col("start") + split_bytes
    )
    scans_df = candidates_df.repartition(num_partitions).mapInArrow(
        _scan_candidate_spans, SCAN_COLUMNS
    )

    file_window = Window.partitionBy("path").orderBy("start")
    prev_end = lag(when(col("status") == OK, col("end")).otherwise(-1), 1, 0).over(
        file_window
    )
    spans_df = (
        scans_df.withColumn("linked", col("start") == prev_end)
        .withColumn("linked", bool_and("linked").over(file_window))
        .where("linked")
        .select(
            "path",
            "start",
            coalesce(lead("start").over(file_window), "length").alias("stop"),
            (F.sum("records").over(file_window) - col("records")).alias("first_record"),
        )
    )
    return materialize(spans_df).repartition(num_partitions)


def open_span_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each span with its file handle, which stays open until the iterator advances."""
    for batch in batches:
        for span in batch.to_pylist():
            file_system, path = resolve_file_system(span["path"])
            with file_system.open_input_file(path) as file:
                yield span, file


def scan_frames(path: str, file: pa.NativeFile, start: int, stop: int) -> dict:
    """Scan the frames in a byte range and return a summary row matching ``SCAN_COLUMNS``."""
    reader = FrameReader(file, start, stop).finish()
    return {
        "path": path,
        "length": file.size(),
        "start": start,
        "end": reader.offset,
        "records": reader.records,
        "status": reader.status,
    }


def walk_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the :func:`scan_frames` summary for each span."""
    for span, file in open_span_files(batches):
        summary = scan_frames(span["path"], file, span["start"], span["stop"])
        yield pa.RecordBatch.from_pylist([summary])


def _scan_candidate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for span, file in open_span_files(batches):
        stop = min(span["stop"], file.size())
        start = span["start"] and find_frame(file, span["start"], stop)
        if start is not None:
            yield pa.RecordBatch.from_pylist(
                [scan_frames(span["path"], file, start, stop)]
            )
