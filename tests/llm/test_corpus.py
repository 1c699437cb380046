"""Tests for joins on skewed document keys, where a third of the rows share one key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nullif, spark_partition_id, when

from featureworks.llm.corpus import skew_safe_join, filter_by_keys
from featureworks.runtime.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.compare import assert_rows_equal
from tests.llm.texts import make_edge_case_rows


@pytest.fixture
def unaided(spark):
    """Create a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES.setting, "1000")
    session.conf.set(HOT_KEY_ROWS.setting, "50")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_spreads_hot_key_across_partitions(unaided, how):
    join_key = when(col("id") % 3 == 0, 0).otherwise(nullif("id", lit(1)))
    skewed_df = unaided.range(0, 1800, 1, 12).withColumn("key", join_key)
    lookup_df = unaided.range(1 if how == "anti" else 0, 1800, 2).toDF("key")
    joined_df = skew_safe_join(skewed_df, lookup_df, "key", how)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("key") == 0)).collect()
    )
    hot_key_counts = [count for _, count in partition_counts]
    assert sum(hot_key_counts) == 600 and max(hot_key_counts) <= 300


def test_filter_by_keys_preserves_columns(documents, make, either_size):
    keys_df = make("key long", *((length,) for length in range(0, 2000, 2)))
    filtered_df = filter_by_keys(
        documents(make_edge_case_rows()), F.length("text"), keys_df, "anti"
    )
    has_matching_key = (F.length("text") < 2000) & (F.length("text") % 2 == 0)
    assert filtered_df.columns == documents([]).columns
    assert_rows_equal(
        filtered_df,
        documents(make_edge_case_rows()).where(~has_matching_key.eqNullSafe(True)),
    )
