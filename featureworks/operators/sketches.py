"""Low-cost cardinality, frequency and quantile estimates for sizing a job before running it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    nullif,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)
from pyspark.sql.types import LongType

from featureworks.functions.columns import column

# Per-task sketches are first merged into this many buckets, so no single task receives them all.
_MERGE_BUCKETS = 512

# Distinct counts are exact up to 2^14 values and have a standard error of 0.8% above that.
_DISTINCT_LOG_ENTRIES = 14

# A frequent-items sketch with m counters over n rows overcounts by less than this times n / m.
_COUNTER_ERROR = 3.5

_QUANTILE_ACCURACY = 10_000


def estimate_distinct(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the exact value count (``present``) and a ``distinct_estimate`` for each column.

    Nulls and empty strings are ignored. The theta sketch retains the smallest hashes, so the
    estimate depends only on the set of values, not on their order or duplicates.
    """
    partial_aggs, final_aggs = [], []
    for i, name in enumerate(col_names):
        value = column(name)
        if df.schema[name].dataType != LongType():
            value = nullif(value.cast("string"), lit(""))
        partial_aggs.append(count(value).alias(f"present_{i}"))
        partial_aggs.append(
            theta_sketch_agg(value, _DISTINCT_LOG_ENTRIES).alias(f"sketch_{i}")
        )
        merged_sketch = theta_union_agg(f"sketch_{i}", _DISTINCT_LOG_ENTRIES)
        final_aggs.append(
            struct(
                lit(name).alias("column_name"),
                coalesce(F.sum(f"present_{i}"), lit(0)).alias("present"),
                theta_sketch_estimate(merged_sketch).alias("distinct_estimate"),
            )
        )
    bucket_sketches = (
        df.withColumn("_lane", _merge_bucket_id()).groupBy("_lane").agg(*partial_aggs)
    )
    return bucket_sketches.agg(array(*final_aggs).alias("totals")).select(
        inline("totals")
    )


def find_frequent_keys(
    df: DataFrame,
    key_cols_by_side: Mapping[str, str],
    min_support: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find each side's keys that occur in at least a fraction ``min_support`` of the rows.

    ``rows_estimate`` never undercounts, and overcounts by at most a fraction ``max_error`` of the
    rows. No frequent key is missed, and none below ``min_support - max_error`` is reported. Only
    sketches are shuffled, not raw keys.
    """
    num_counters = int(_COUNTER_ERROR / max_error)
    max_keys = int(1 / (min_support - max_error)) + 1
    bucket_sketches = (
        _unpivot_keys(df, key_cols_by_side)
        .withColumn("_lane", _merge_bucket_id())
        .groupBy("side", "_lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(key_id, {num_counters})").alias("sketch"),
        )
    )
    merged_sketches = bucket_sketches.groupBy("side").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged_sketches.select(
            "*", inline(expr(f"approx_top_k_estimate(sketch, {max_keys})"))
        )
        .where(col("count") / col("rows") >= min_support)
        .select(
            "side", col("item").alias("key_id"), col("count").alias("rows_estimate")
        )
    )


def estimate_row_length_quantiles(
    df: DataFrame,
    key_cols_by_side: Mapping[str, str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the rows per key, along with the exact key count and maximum."""
    key_counts = _unpivot_keys(df, key_cols_by_side).groupBy("side", "key_id").count()
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = key_counts.groupBy("side").agg(
        lit(list(percentiles)).alias("percentile"),
        count("*").alias("n_keys"),
        F.max("count").alias("max_length"),
        percentile_approx("count", probabilities, _QUANTILE_ACCURACY).alias(
            "length_estimate"
        ),
    )
    estimates = inline(arrays_zip("percentile", "length_estimate"))
    return summary.select("side", "n_keys", "max_length", estimates).select(
        summary.columns
    )


def _merge_bucket_id() -> Column:
    return spark_partition_id() % _MERGE_BUCKETS


def _unpivot_keys(df: DataFrame, key_cols_by_side: Mapping[str, str]) -> DataFrame:
    keys_df = df.select(
        *(column(name).alias(side) for side, name in key_cols_by_side.items())
    )
    return keys_df.unpivot([], list(key_cols_by_side), "side", "key_id")
