"""Distributed row numbering for tables of any size.

Equivalent to ``row_number() - 1``, without moving a whole group to a single task. Rows are numbered
within ranges of the sort order, and each range is offset by the row count of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from featureworks.operators.skew import broadcast_if_small
from featureworks.runtime.parallel import get_shuffle_partitions
from featureworks.runtime.scratch import materialize
from featureworks.runtime.session import create_small_df

# Use several hash ranges per shuffle partition to keep the partitions balanced.
_RANGES_PER_PARTITION = 8


def add_monotonic_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    *,
    repetitive: bool = False,
) -> DataFrame:
    """Add an ID column ``name`` that increases with ``order_by`` and is consecutive per partition.

    The input partition ID breaks ties, so even a large run of duplicates is spread over many tasks.
    Set ``repetitive`` for such data. It compresses so well that Spark, which sizes partitions by
    compressed bytes, would otherwise coalesce them again.
    """
    sort_keys = [*order_by, "_origin"]
    num_partitions_arg = [get_shuffle_partitions(df.sparkSession)] if repetitive else []
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*num_partitions_arg, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(name, monotonically_increasing_id())
        .drop("_origin")
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
    *,
    repetitive: bool = False,
) -> DataFrame:
    """Add a zero-based row number ``name``, ordered by ``order_by`` in each ``within`` group.

    Ties are broken arbitrarily. See :func:`add_monotonic_id` for ``repetitive``.
    """
    indexed_df = add_monotonic_id(df, [*within, *order_by], name, repetitive=repetitive)
    # Range bounds are nondeterministic, so counts and offsets must use the same materialized copy.
    materialized_df = materialize(indexed_df.withColumn("_range", spark_partition_id()))
    range_stats = materialized_df.groupBy(*within, "_range").agg(
        count("*").alias("_size"), F.min(name).alias("_first")
    )
    return _apply_range_offsets(materialized_df, range_stats, within, name)


def add_row_numbers_by_hash(
    df: DataFrame,
    hash_col: Column,
    tiebreakers: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Like :func:`add_row_numbers`, but ordered by a 64-bit hash and then by ``tiebreakers``.

    The hash is uniformly distributed, so its leading bits define the ranges without sampling or
    materialization. ``df`` is evaluated twice and must be deterministic.
    """
    range_bits = (
        get_shuffle_partitions(df.sparkSession) * _RANGES_PER_PARTITION
    ).bit_length()
    bucketed_df = df.withColumn("_range", shiftright(hash_col, 64 - range_bits))
    range_stats = bucketed_df.groupBy(*within, "_range").agg(
        count("*").alias("_size"), lit(1).alias("_first")
    )
    window = Window.partitionBy("_range", *within).orderBy(hash_col, *tiebreakers)
    return _apply_range_offsets(
        bucketed_df.withColumn(name, row_number().over(window)),
        range_stats,
        within,
        name,
    )


def _apply_range_offsets(
    numbered_df: DataFrame, range_stats: DataFrame, within: Sequence[str], name: str
) -> DataFrame:
    """Offset each range's row numbers, which start at ``_first``, to follow the previous range."""
    join_keys = [*within, "_range"]
    offsets = (
        _compute_group_offsets(range_stats, within)
        if within
        else _compute_global_offsets(range_stats)
    )
    offsets = offsets.withColumnsRenamed({key: f"_run_{key}" for key in join_keys})
    join_condition = [col(key).eqNullSafe(col(f"_run_{key}")) for key in join_keys]
    shifted_df = numbered_df.join(offsets, join_condition).withColumn(
        name, col(name) + col("_shift")
    )
    return shifted_df.drop("_range", *offsets.columns)


def _compute_group_offsets(range_stats: DataFrame, within: Sequence[str]) -> DataFrame:
    cumulative_size = F.sum("_size").over(Window.partitionBy(*within).orderBy("_range"))
    offset = (cumulative_size - col("_size") - col("_first")).alias("_shift")
    return broadcast_if_small(range_stats.select(*within, "_range", offset))


def _compute_global_offsets(range_stats: DataFrame) -> DataFrame:
    """Compute offsets on the driver from one row per range, bounded by the partition count."""
    sorted_ranges = sorted(range_stats.select("_range", "_size", "_first").collect())
    starts = accumulate((size for _, size, _ in sorted_ranges), initial=0)
    offsets = [
        (range_id, start - first)
        for (range_id, _, first), start in zip(sorted_ranges, starts)
    ]
    return broadcast(
        create_small_df(range_stats.sparkSession, offsets, "_range long, _shift long")
    )
