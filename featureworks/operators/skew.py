"""Joins and shuffles that stay balanced on large tables and skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    rand,
    sequence,
    spark_partition_id,
    when,
)

from featureworks.runtime.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from featureworks.runtime.parallel import get_shuffle_partitions
from featureworks.runtime.scratch import materialize

SALT_COL = "_salt"

# Conservative size estimate for a row of a few numbers or short strings in a broadcast hash table.
_NARROW_ROW_BYTES = 128

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Maximum salts per shuffle partition; more would not distribute a key any more evenly.
_SALTS_PER_PARTITION = 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Evaluate a narrow DataFrame once and mark it for broadcast if it has few enough rows.

    A larger DataFrame is materialized instead and falls back to a shuffle join.
    """
    return _broadcast_or_materialize(df)[0]


def _broadcast_or_materialize(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the result of :func:`broadcast_if_small` and whether it is non-empty."""
    spark = df.sparkSession
    max_rows = BROADCAST_BYTES.of(spark) // _NARROW_ROW_BYTES
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(df), True
    return broadcast(spark.createDataFrame(head, df.schema)), head.num_rows > 0


def find_hot_keys(
    df: DataFrame, key: str, weight: Column | None = None
) -> DataFrame | None:
    """Find the keys that are too large for one task, with the number of ``tasks`` each needs.

    Returns ``None`` if there are none. Each row is weighted by ``weight`` (default 1). Sampled
    sizes are sufficient because they only affect the execution strategy, never the result.
    """
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    sample_interval = max(1, threshold // _SAMPLES_PER_HOT_KEY)
    weighted_df = df.select(
        key, (lit(1) if weight is None else weight).alias("_weight")
    )
    required_tasks = ceil(F.sum(greatest("_weight", lit(sample_interval))) / threshold)
    max_tasks = lit(get_shuffle_partitions(df.sparkSession) * _SALTS_PER_PARTITION)
    hot_keys, has_hot_keys = _broadcast_or_materialize(
        weighted_df.where(rand(0) * sample_interval < col("_weight"))
        .groupBy(key)
        .agg(least(required_tasks, max_tasks).alias("tasks"))
        .where(col("tasks") > 1)
    )
    return hot_keys if has_hot_keys else None


def add_salt(df: DataFrame, key: str, hot_keys: DataFrame | None) -> DataFrame:
    """Add a ``SALT_COL`` column that spreads null keys and ``hot_keys`` and is 0 for all others.

    The salt comes from the input partition ID, which is stable across retries and also spreads
    duplicate rows.
    """
    null_key_salt = when(col(key).isNull(), spark_partition_id())
    if hot_keys is None:
        return df.withColumn(SALT_COL, null_key_salt.otherwise(0).cast("long"))
    joined_df = df.join(hot_keys.withColumnRenamed("tasks", SALT_COL), key, "left")
    return joined_df.withColumn(
        SALT_COL, coalesce(null_key_salt, spark_partition_id() % col(SALT_COL), lit(0))
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, table_bytes: int
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per ``join_key`` and measures ``table_bytes``.

    A small lookup table is broadcast. A large one uses a shuffle join that, for batch input, salts
    hot keys and replicates their lookup rows once per salt.
    """
    if table_bytes <= BROADCAST_BYTES.of(df.sparkSession):
        return df.join(broadcast(lookup_df), join_key, "left")
    if df.isStreaming:
        return df.join(lookup_df, join_key, "left")
    return join_lookup_salted(df, lookup_df, join_key)


def join_lookup_salted(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Run the salted shuffle join of :func:`join_lookup`, for a lookup that grows with the data.

    ``df`` is evaluated twice, so it should be cheap to compute.
    """
    hot_keys = find_hot_keys(df, join_key)
    if hot_keys is None:
        salted_lookup_df = lookup_df.withColumn(SALT_COL, lit(0))
    else:
        salts = sequence(lit(0), coalesce(col(SALT_COL) - 1, lit(0)))
        joined_df = lookup_df.join(
            hot_keys.withColumnRenamed("tasks", SALT_COL), join_key, "left"
        )
        salted_lookup_df = joined_df.withColumn(SALT_COL, explode(salts))
    return (
        add_salt(df, join_key, hot_keys)
        .join(salted_lookup_df, [join_key, SALT_COL], "left")
        .drop(SALT_COL)
    )
