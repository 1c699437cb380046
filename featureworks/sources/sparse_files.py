"""Read and write sparse rows as JSON Lines for inspection and TFRecord shards for training.

In both formats a row has the fields ``keys`` (a single-element list holding the key), ``indices``
and ``values``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, struct, to_json, transform

from featureworks.functions.numbers import finite_or_null
from featureworks.runtime.arrays import flatten_binary
from featureworks.runtime.files import Location
from featureworks.sources.publish import COMPLETE_MARKER, VersionedOutput, staged
from featureworks.sources.shards import ShardFormat, write_shards
from featureworks.sources.tfrecord import (
    read_records,
    record_format,
    write_records,
    write_schema,
)

TEXT, RECORDS = "text", "records"

_SPARSE_ROW_SCHEMA = "keys array<long>, indices array<long>, values array<float>"
_TEXT_FORMAT = ShardFormat(".txt", lambda batch: flatten_binary(batch["line"])[0])


def publish_sparse_text(df: DataFrame, output_path: str) -> Location:
    """Publish ``.txt`` shards, replacing earlier versions. Missing values are written as null."""
    values = transform("values", lambda value: finite_or_null(value, "float"))
    lines_df = _with_json_line(_fields(df.withColumn("values", values))).select("line")
    output = VersionedOutput(df.sparkSession, output_path)
    return output.publish(
        lambda staging_dir: write_shards(lines_df, {_TEXT_FORMAT: staging_dir})
    )


def write_sparse_records(df: DataFrame, path: str) -> None:
    """Write ``.tfrecords`` shards to a new directory at ``path``. Values must not be null."""
    write_records(_fields(df), path)


def write_both_formats(df: DataFrame, output_dir: Location) -> None:
    """Write the ``text`` and ``records`` subdirectories in one pass. All values must be finite."""
    storage_df = _fields(df)
    with staged(output_dir) as staging_dir:
        format_dirs = {
            _TEXT_FORMAT: staging_dir / TEXT,
            record_format(storage_df.columns): staging_dir / RECORDS,
        }
        write_shards(_with_json_line(storage_df), format_dirs)
        write_schema(df.sparkSession, (staging_dir / RECORDS).path, storage_df.schema)


def read_sparse_text(spark: SparkSession, path: str) -> DataFrame:
    """Read sparse rows from a directory of text shards, or the latest complete version under it.

    Raises ``FileNotFoundError`` if ``path`` contains neither.
    """
    directory = Location(spark, path)
    if not any(
        (candidate / COMPLETE_MARKER).exists()
        for candidate in (directory, directory.parent)
    ):
        directory = (
            directory
            if (directory / "*.txt").has_matches()
            else VersionedOutput(spark, path).newest()
        )
    return _rows(
        spark.read.schema(_SPARSE_ROW_SCHEMA).json(directory.path, mode="FAILFAST")
    )


def read_sparse_records(
    spark: SparkSession, path: str, *, origin: bool = False
) -> DataFrame:
    """Read sparse rows from a directory of TFRecord shards, failing on any corrupt shard."""
    return _rows(read_records(spark, path, strict=True, origin=origin))


def _fields(df: DataFrame) -> DataFrame:
    return df.select(array("key_id").alias("keys"), "indices", "values")


def _with_json_line(storage_df: DataFrame) -> DataFrame:
    return storage_df.withColumn("line", concat(to_json(struct("*")), lit("\n")))


def _rows(storage_df: DataFrame) -> DataFrame:
    return storage_df.withColumn("keys", col("keys")[0]).withColumnRenamed(
        "keys", "key_id"
    )
