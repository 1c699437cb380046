"""Sparse matrix rows: ``key_id`` with the parallel arrays ``indices`` and ``values``.

Entries are sorted ascending by index, then by value with nulls last. Duplicates are preserved.

Regular keys are grouped in one shuffle. The entries of a hot key are instead sorted across many
tasks into chunks of bounded length. When one complete row per key is required, a single task only
has to concatenate the sorted chunks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    inline,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from featureworks.functions.numbers import finite_or_null, is_finite
from featureworks.operators.positions import add_row_numbers, add_monotonic_id
from featureworks.operators.skew import broadcast_if_small, find_hot_keys
from featureworks.runtime.limits import HOT_KEY_ROWS
from featureworks.runtime.parallel import get_shuffle_partitions
from featureworks.runtime.scratch import materialize

SPARSE_ROW_SCHEMA = "key_id long, indices array<long>, values array<float>"

# A longer row would approach Spark's 2 GB limit once it is also serialized as text.
MOST_ROW_ENTRIES = 40_000_000

_ENTRY_SORT_COLUMNS = ("indices", "missing", "values")


def group_cells(cells: DataFrame) -> DataFrame:
    """Group cells into one complete sparse row per key.

    Raises ``ValueError`` before grouping if a key has more than ``MOST_ROW_ENTRIES`` entries.
    :func:`chunk_cells` has no such limit.
    """
    regular_df, hot_df = _split_hot_keys(cells, "keys")
    rows = _group_regular_cells(regular_df)
    return rows if hot_df is None else rows.unionByName(_group_hot_cells(hot_df))


def chunk_cells(cells: DataFrame, length: int) -> DataFrame:
    """Split each key's row into consecutive chunks of ``length`` entries; the last may be shorter.

    ``chunk_no`` is the zero-based chunk index within a key, and ``chunks`` is the key's chunk count.
    """
    if length < 1:
        raise ValueError(f"a chunk needs room for at least one entry, not {length}")
    regular_df, hot_df = _split_hot_keys(cells, "keys")
    chunk_entries = F.slice(
        "entries", (col("chunk_no") * length + 1).cast("int"), length
    )
    chunks = (
        _collect_sorted_entries(regular_df)
        .withColumn("chunks", ceil(size("entries") / length))
        .withColumn("chunk_no", explode(sequence(lit(0), col("chunks") - 1)))
        .select("key_id", "chunk_no", "chunks", *_lists(chunk_entries))
    )
    if hot_df is None:
        return chunks

    numbered_df = add_row_numbers(
        _to_flat_entries(hot_df),
        _ENTRY_SORT_COLUMNS,
        within=["key_id"],
        repetitive=True,
    )
    chunk_counts = numbered_df.groupBy("key_id").agg(
        ceil(count("*") / length).alias("chunks")
    )
    return chunks.unionByName(
        _chunk_by_position(numbered_df, length).join(
            broadcast_if_small(chunk_counts), "key_id"
        )
    )


def join_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate the chunks from :func:`chunk_cells` into one sparse row per key."""
    sorted_chunks = sort_array(collect_list(struct("chunk_no", "indices", "values")))
    return (
        chunks.groupBy("key_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "key_id",
            flatten("pieces.indices").alias("indices"),
            flatten("pieces.values").alias("values"),
        )
    )


def merge_rows(rows: DataFrame) -> DataFrame:
    """Merge valid sparse rows into one complete row per key, as :func:`group_cells` would.

    Missing values become null.
    """
    regular_df, hot_df = _split_hot_keys(rows, "key_id", weight=size("indices"))
    merged_df = _group_regular_cells(_explode_entries(regular_df, inline_outer))
    if hot_df is None:
        return merged_df
    # Repartition first: long rows compress so well that one file split can far exceed a task's capacity.
    cells = explode_rows(hot_df.repartition(get_shuffle_partitions(rows.sparkSession)))
    return merged_df.unionByName(_group_hot_cells(cells))


def merge_compacted_rows(rows: DataFrame) -> DataFrame:
    """Apply :func:`merge_rows` to the stored output of :func:`compact_rows`.

    Only keys with a long row or multiple rows are regrouped.
    """
    is_long = F.max(size("indices")) >= HOT_KEY_ROWS.of(rows.sparkSession) // 2
    key_flags = rows.groupBy("key_id").agg((is_long | (count("*") > 1)).alias("long"))
    keys_to_merge = broadcast_if_small(key_flags.where("long").select("key_id"))
    if keys_to_merge.isEmpty():
        return rows
    merged_df = merge_rows(rows.join(keys_to_merge, "key_id", "left_semi"))
    return rows.join(keys_to_merge, "key_id", "left_anti").unionByName(merged_df)


def compact_rows(rows: DataFrame) -> DataFrame:
    """Compact valid sparse rows for storage, keeping hot keys in several rows of bounded length.

    Rows already in the target size range pass through, so repeated compaction does not re-sort them.
    """
    max_entries = HOT_KEY_ROWS.of(rows.sparkSession)
    num_entries = size("indices")
    is_target_size = num_entries.between(max_entries // 2, max_entries)
    regular_df, hot_df = _split_hot_keys(
        rows.where(~is_target_size), "key_id", weight=num_entries
    )
    merged_df = _group_regular_cells(
        _explode_entries(regular_df, inline_outer)
    ).unionByName(rows.where(is_target_size))
    if hot_df is None:
        return merged_df
    return merged_df.unionByName(
        _chunk_hot_cells(explode_rows(hot_df)).drop("chunk_no")
    )


def explode_rows(rows: DataFrame) -> DataFrame:
    """Explode valid sparse rows into one cell per entry."""
    return _explode_entries(rows, inline)


def to_single_entry_rows(cells: DataFrame) -> DataFrame:
    """Convert each cell to a single-entry sparse row that can be merged with longer rows."""
    return cells.select(
        col("keys").alias("key_id"),
        array("indices").alias("indices"),
        array(col("values").cast("float")).alias("values"),
    )


def is_valid_sparse_row() -> Column:
    """Return a non-null predicate for rows with both arrays, equal lengths and no null index."""
    lengths_match = array_size("indices") == array_size("values")
    return coalesce(
        lengths_match & ~exists("indices", lambda index: index.isNull()), lit(False)
    )


def drop_missing_entries(rows: DataFrame) -> DataFrame:
    """Drop entries with missing values from valid sparse rows, and any rows left empty."""
    finite_entries = F.filter(
        arrays_zip("indices", "values"), lambda entry: is_finite(entry["values"])
    )
    return (
        rows.where(exists("values", is_finite))
        .select("key_id", finite_entries.alias("entries"))
        .select("key_id", *_lists(col("entries")))
    )


def _explode_entries(
    rows: DataFrame, generator: Callable[[Column], Column]
) -> DataFrame:
    return rows.select(
        col("key_id").alias("keys"), generator(arrays_zip("indices", "values"))
    )


def _lists(entries: Column) -> list[Column]:
    return [entries["indices"].alias("indices"), entries["values"].alias("values")]


def _split_hot_keys(
    rows: DataFrame, key: str, weight: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    hot_keys = find_hot_keys(rows, key, weight)
    if hot_keys is None:
        return rows, None
    # Materialize the hot rows so that counting, sampling and sorting them do not rescan the input.
    return rows.join(hot_keys, key, "left_anti"), materialize(
        rows.join(hot_keys, key, "left_semi")
    )


def _group_hot_cells(cells: DataFrame) -> DataFrame:
    oversized = (
        cells.groupBy("keys").count().where(col("count") > MOST_ROW_ENTRIES).first()
    )
    if oversized:
        raise ValueError(
            f"the key {oversized['keys']} has {oversized['count']} entries, too many for one row; "
            "use chunk_cells or --max-row-length"
        )
    return join_chunks(_chunk_hot_cells(cells))


def _to_flat_entries(cells: DataFrame) -> DataFrame:
    value = finite_or_null(col("values"), "float")
    key = col("keys").alias("key_id")
    return cells.select(
        key, "indices", value.isNull().alias("missing"), value.alias("values")
    )


def _collect_sorted_entries(cells: DataFrame) -> DataFrame:
    """Collect sorted entries per key. A null index adds no entry, but its key still gets a row."""
    entry = when(col("indices").isNotNull(), struct(*_ENTRY_SORT_COLUMNS))
    sorted_entries = sort_array(collect_list(entry))
    return (
        _to_flat_entries(cells).groupBy("key_id").agg(sorted_entries.alias("entries"))
    )


def _group_regular_cells(cells: DataFrame) -> DataFrame:
    return _collect_sorted_entries(cells).select("key_id", *_lists(col("entries")))


def _chunk_by_position(numbered_df: DataFrame, length: int) -> DataFrame:
    sorted_entries = sort_array(collect_list(struct("position", "indices", "values")))
    return (
        numbered_df.groupBy(
            "key_id", expr(f"position div {length:d}").alias("chunk_no")
        )
        .agg(sorted_entries.alias("entries"))
        .select("key_id", "chunk_no", *_lists(col("entries")))
    )


def _chunk_hot_cells(cells: DataFrame) -> DataFrame:
    """Return sorted chunks of bounded but varying length. ``chunk_no`` increases with gaps."""
    order_by = ["key_id", *_ENTRY_SORT_COLUMNS]
    indexed_df = add_monotonic_id(
        _to_flat_entries(cells), order_by, "position", repetitive=True
    )
    return _chunk_by_position(indexed_df, HOT_KEY_ROWS.of(cells.sparkSession))
