"""Read and write TFRecord shards of ``Example`` records.

Spark lists the files and assigns byte ranges to tasks, which stream them in blocks, so no file has
to fit in memory. A file is *readable* up to the first frame that is truncated or fails checksum
validation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, substring_index
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from featureworks.functions.columns import column
from featureworks.functions.text import BOOLEAN_TEXT_KEY
from featureworks.runtime.files import Location
from featureworks.sources.paths import Paths, as_list
from featureworks.sources.publish import staged
from featureworks.sources.record_codec import decode_examples, encode_examples
from featureworks.sources.record_frames import (
    BLOCK_BYTES,
    OK,
    FrameReader,
    Spans,
    encode_frames,
)
from featureworks.sources.record_spans import (
    SUFFIX,
    SCAN_COLUMNS,
    open_span_files,
    plan_spans,
    walk_spans,
    scan_frames,
)
from featureworks.sources.shards import SHARD_BYTES, ShardFormat, write_shards

SCHEMA_FILE = "_schema.json"

_ORIGIN_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("record_no", LongType()),
        StructField("payload_bytes", LongType()),
    ]
)


def to_storage_type(data_type: DataType) -> DataType:
    """Map a Spark type to its storage type: long, float, string, binary or an array of those."""
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, ArrayType
    ):
        return ArrayType(to_storage_type(data_type.elementType))
    if isinstance(data_type, IntegralType):
        return LongType()
    if isinstance(data_type, FractionalType):
        return FloatType()
    if isinstance(data_type, (StringType, BooleanType)):
        return StringType()
    if isinstance(data_type, BinaryType):
        return data_type
    raise TypeError(f"an Example record cannot hold {data_type.simpleString()}")


def _to_storage_field(field: StructField) -> StructField:
    extra_metadata = {BOOLEAN_TEXT_KEY: True} if field.dataType == BooleanType() else {}
    return StructField(
        field.name,
        to_storage_type(field.dataType),
        True,
        field.metadata | extra_metadata,
    )


def write_schema(spark: SparkSession, dataset_dir: str, schema: StructType) -> None:
    """Write a schema, including column metadata, to a dataset directory."""
    (Location(spark, dataset_dir) / SCHEMA_FILE).write_json(schema.jsonValue())


def read_schema(spark: SparkSession, dataset_dir: str) -> StructType:
    """Read the schema stored in a dataset directory."""
    return StructType.fromJson((Location(spark, dataset_dir) / SCHEMA_FILE).read_json())


def record_format(column_names: Sequence[str]) -> ShardFormat:
    """Return a shard format that encodes the given columns as one ``Example`` record per row."""
    return ShardFormat(
        SUFFIX, lambda batch: encode_frames(encode_examples(batch.select(column_names)))
    )


def write_records(df: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write one record per row to shards in a new directory at ``path``, along with the schema."""
    fields = map(_to_storage_field, df.schema)
    storage_df = df.select(
        *(
            column(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in fields
        )
    )
    with staged(Location(df.sparkSession, path)) as staging_dir:
        write_shards(
            storage_df, {record_format(storage_df.columns): staging_dir}, shard_bytes
        )
        write_schema(df.sparkSession, staging_dir.path, storage_df.schema)


def read_records(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | None = None,
    *,
    strict: bool = False,
    origin: bool = False,
) -> DataFrame:
    """Load the readable records from all shards in a directory, path list or glob.

    Args:
        schema: The features to decode. Defaults to the schema stored in the ``paths`` directory.
        strict: Fail on a corrupt shard instead of reading up to its first invalid frame.
        origin: Prepend the ``file_name``, ``record_no`` (zero-based) and ``payload_bytes`` columns.
    """
    if schema is None:
        schema = read_schema(spark, as_list(paths)[0])
    feature_fields = [_to_storage_field(field) for field in schema]
    arrow_schema = to_arrow_schema(StructType(feature_fields))
    output_schema = StructType([*(_ORIGIN_SCHEMA if origin else []), *feature_fields])
    column_names = output_schema.names

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for origin_batch, payloads in _read_payload_blocks(batches, strict):
            columns = decode_examples(payloads, arrow_schema)
            yield pa.record_batch(
                [*(origin_batch.columns if origin else []), *columns], column_names
            )

    return plan_spans(spark, paths).mapInArrow(read_partition, output_schema)


def audit_shards(spark: SparkSession, paths: Paths) -> DataFrame:
    """Report how much of each non-empty shard in a directory, path list or glob is readable.

    ``status`` is 'ok', 'truncated', 'bad_length' or 'bad_payload'. ``records`` and ``good_bytes``
    cover the frames before the first error, and ``lost_bytes`` is the rest of the file.
    """
    scans_df = plan_spans(spark, paths).mapInArrow(walk_spans, SCAN_COLUMNS)
    per_file_df = scans_df.groupBy("path", "length").agg(
        max_by("status", "start").alias("status"),
        F.sum("records").alias("records"),
        F.max("end").alias("end"),
    )
    return _build_audit_report(
        per_file_df.withColumn("path", substring_index("path", "/", -1))
    )


def audit_archive(files_df: DataFrame) -> DataFrame:
    """Build the :func:`audit_shards` report for a DataFrame of ``file_name`` and ``file_bytes``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            readers = (
                pa.BufferReader(content.as_buffer()) for content in batch["file_bytes"]
            )
            yield pa.RecordBatch.from_pylist(
                [
                    scan_frames(file_name, file, 0, file.size())
                    for file_name, file in zip(batch["file_name"].to_pylist(), readers)
                ]
            )

    return _build_audit_report(
        files_df.select("file_name", "file_bytes").mapInArrow(
            scan_partition, SCAN_COLUMNS
        )
    )


def _build_audit_report(scans_df: DataFrame) -> DataFrame:
    return scans_df.select(
        col("path").alias("file_name"),
        "status",
        "records",
        col("end").alias("good_bytes"),
        (col("length") - col("end")).alias("lost_bytes"),
    )


def _read_payload_blocks(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[tuple[pa.RecordBatch, Spans]]:
    """Yield origin metadata and readable payloads, batching small files for faster decoding."""
    origin_batches, buffered_payloads = [], []
    for span, file in open_span_files(batches):
        reader = FrameReader(file, span["start"], span["stop"])
        for payloads in reader:
            num_records = len(payloads.starts)
            end_record = span["first_record"] + reader.records
            file_names = pa.repeat(span["path"].rpartition("/")[2], num_records)
            columns = [
                file_names,
                np.arange(end_record - num_records, end_record),
                payloads.ends - payloads.starts,
            ]
            origin_batches.append(pa.record_batch(columns, _ORIGIN_SCHEMA.names))
            buffered_payloads.append(payloads)
            if sum(len(part.data) for part in buffered_payloads) >= BLOCK_BYTES:
                yield pa.concat_batches(origin_batches), Spans.joined(buffered_payloads)
                origin_batches, buffered_payloads = [], []
        if strict and reader.status != OK:
            raise OSError(
                f"{span['path']} is damaged at byte {reader.offset}: {reader.status}"
            )
    if buffered_payloads:
        yield pa.concat_batches(origin_batches), Spans.joined(buffered_payloads)
