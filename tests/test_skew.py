"""Test that hot keys are distributed across tasks and large tables are not broadcast."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, when, xxhash64

from featureworks.operators.positions import add_row_numbers_by_hash, add_row_numbers
from featureworks.operators.skew import SALT_COL, find_hot_keys, join_lookup, add_salt
from featureworks.runtime.limits import HOT_KEY_ROWS
from tests.compare import assert_rows_equal, get_physical_plan
from tests.faults import inject_task_failures


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id"))
    return spark.range(6000, numPartitions=8).select("id", key.alias("key"))


def test_find_hot_keys_returns_only_keys_above_threshold(skewed, set_limit):
    assert find_hot_keys(skewed, "key") is None
    set_limit(HOT_KEY_ROWS, 400)
    assert {row.key for row in find_hot_keys(skewed, "key").collect()} == {0, None}
    weight = when(col("id") == 2, 5000).otherwise(0)
    assert_rows_equal(find_hot_keys(skewed, "key", weight), [(2, 13)])


def test_salt_splits_hot_and_null_keys(skewed, set_limit):
    set_limit(HOT_KEY_ROWS, 200)
    counts = (
        add_salt(skewed, "key", find_hot_keys(skewed, "key"))
        .groupBy("key", SALT_COL)
        .count()
    )
    assert counts.agg(F.max("count"), F.sum("count")).first() == (250, 6000)


def test_large_lookup_is_salted_and_matches_left_join(spark, skewed, as_if_huge):
    lookup = spark.range(0, 6000, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    joined_df = join_lookup(
        inject_task_failures(skewed, attempts=1), lookup, "key", table_bytes=1 << 40
    )
    assert SALT_COL in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, skewed.join(lookup, "key", "left"))


def test_add_row_numbers_matches_window_function(skewed, either_size):
    df = skewed.withColumn("group", nullif(col("id") % 5, lit(3)))
    order_by = [desc("key"), col("id")]
    row_number = F.row_number().over(Window.partitionBy("group").orderBy(*order_by)) - 1
    numbered_df = add_row_numbers(
        inject_task_failures(df, attempts=1), order_by, within=["group"]
    )
    assert_rows_equal(numbered_df, df.withColumn("position", row_number))


def test_add_row_numbers_by_hash_matches_window_function(skewed, either_size):
    df = skewed.withColumn("group", col("id") % 2)
    key_hash = xxhash64("key")
    row_number = (
        F.row_number().over(Window.partitionBy("group").orderBy(key_hash, "id")) - 1
    )
    numbered_df = add_row_numbers_by_hash(df, key_hash, ["id"], within=["group"])
    assert_rows_equal(numbered_df, df.withColumn("position", row_number))


def test_duplicate_rows_are_numbered_across_range_partitions(spark):
    duplicates_df = spark.range(800, numPartitions=8).select(lit(1).alias("x"))
    numbered_df = add_row_numbers(duplicates_df, ["x"], repetitive=True)
    assert_rows_equal(numbered_df.select("position"), zip(range(800)))
    assert len(numbered_df.inputFiles()) >= 4
