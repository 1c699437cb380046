"""Column expressions and helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)

from featureworks.llm.words import SLICE_BYTES, slice_by_bytes
from featureworks.runtime.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from featureworks.runtime.scratch import materialize
from featureworks.runtime.session import create_small_df

# Conservative size estimate for a row of a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 128

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few slices of text, unless the session already sets a limit.

    Spark's default is 64 MB, and the executor and its Python worker each hold several copies.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(4 * SLICE_BYTES))


def release_memory() -> None:
    """Release unused memory to the operating system from within a task.

    Spark reuses its Python workers. Arrow and NumPy allocate from different heaps, and each would
    otherwise retain its peak allocation from earlier steps.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with the empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a non-null key that distinguishes reused ids."""
    return xxhash64(col("doc_id").cast("long"), valid_utf8_text()).alias("row_key")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole texts, in slices of about ``slice_bytes``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            release_memory()
            yield from (
                func(texts[row_slice])
                for row_slice in slice_by_bytes(texts, slice_bytes)
            )
        release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        valid_utf8_text()
    )


def sliced(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``size`` bytes in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], size)
    )


def to_struct_array(fields: Mapping[str, object]) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(dict(fields)).to_struct_array()


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing columns with the same name."""
    first_field, *other_fields = df.select(struct_col).schema[0].dataType.names
    # Store the struct under its first field's name, since a temporary name could collide.
    struct_df = df.withColumn(first_field, struct_col)
    return struct_df.withColumns(
        {name: col(first_field)[name] for name in (first_field, *other_fields)}
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized narrow DataFrame and add a broadcast hint if it is within the limit."""
    return broadcast(df) if _is_broadcastable(df) else df


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join ``df`` to a materialized narrow lookup table in plain SQL, handling skew on ``key``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. A small lookup table is broadcast.
    Otherwise ``df`` is first counted by key, and hot keys are salted in proportion to row count.
    """
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    salt_col = _unique_column_name(*df.columns, *lookup_df.columns)
    num_tasks = ceil(count("*") / HOT_KEY_ROWS.of(df.sparkSession)).alias(salt_col)
    hot_keys_df = broadcast_if_small(
        materialize(df.groupBy(key).agg(num_tasks).where(col(salt_col) > 1))
    )
    num_salts = coalesce(salt_col, lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        salt_col, spark_partition_id() % num_salts + 1
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        salt_col, explode(sequence(lit(1), num_salts))
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def filter_by_keys(
    docs: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter ``docs`` by a ``semi`` or ``anti`` join on ``key`` to a materialized one-column table.

    No text is shuffled as long as ``keys_df`` is small enough to broadcast.
    """
    key_col = _unique_column_name(*docs.columns)
    return skew_safe_join(
        docs.withColumn(key_col, key), keys_df.toDF(key_col), key_col, how
    ).drop(key_col)


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() * NARROW_ROW_BYTES <= BROADCAST_BYTES.of(df.sparkSession)


def _unique_column_name(*names: str) -> str:
    return "_" * max(map(len, names)) + "key"


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text bytes for a classifier's training sample."""

    rows: int
    text_bytes: int

    def draw(self, docs: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Draw a deterministic random sample of distinct, whole ``text`` with integer ``label``.

        ``labels_df`` has ``doc_id`` and ``label``. Null labels are dropped, and conflicting labels
        for a document or text resolve to the maximum.
        """
        labelled_df = labels_df.dropna(subset=["doc_id", "label"]).join(
            docs, "doc_id", "semi"
        )
        doc_labels_df = labelled_df.groupBy("doc_id").agg(
            F.max("label").cast("int").alias("label")
        )
        doc_labels_df = doc_labels_df.orderBy(xxhash64("doc_id")).limit(self.rows)
        texts_df = docs.select("doc_id", valid_utf8_text(), row_key())
        candidates_df = (
            texts_df.join(broadcast(doc_labels_df), "doc_id")
            .groupBy(xxhash64("text"), octet_length("text").alias("size"))
            .agg(F.min("row_key").alias("row_key"), F.max("label").alias("label"))
        )
        selected, remaining_bytes = [], self.text_bytes
        for row in candidates_df.orderBy("row_key").limit(self.rows).collect():
            if row.size <= remaining_bytes:
                selected.append((row.row_key, row.label))
                remaining_bytes -= row.size
        keys_df = create_small_df(
            docs.sparkSession, selected, "row_key long, label int"
        )
        sample_df = (
            texts_df.join(broadcast(keys_df), "row_key")
            .select("text", "label")
            .distinct()
        )
        return sample_df.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "text"
        )
