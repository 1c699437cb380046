"""Approximate statistics for sizing a model or job before running it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureworks.operators.sketches import (
    estimate_distinct,
    find_frequent_keys,
    estimate_row_length_quantiles,
)
from featureworks.queries.tables import EXAMPLES_SPEC, RATING_ROLES, table

_KEY_COLUMNS_BY_SIDE = {"user": "keys", "movie": "indices"}


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each text feature and of the user and movie IDs."""
    text_counts_df = estimate_distinct(
        table(spark, data_dir, "examples"), EXAMPLES_SPEC.text
    )
    id_counts_df = estimate_distinct(
        table(spark, data_dir, "ratings"), ["user_id", "movie_id"]
    )
    return text_counts_df.union(id_counts_df)


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and movies estimated to account for at least 0.5% of all ratings."""
    return find_frequent_keys(
        RATING_ROLES.cells(table(spark, data_dir, "ratings")), _KEY_COLUMNS_BY_SIDE
    )


def row_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 sparse row lengths for users and for movies."""
    return estimate_row_length_quantiles(
        RATING_ROLES.cells(table(spark, data_dir, "ratings")), _KEY_COLUMNS_BY_SIDE
    )
