"""Tests that approximate aggregations stay within their documented error bounds."""

import pytest
from pyspark.sql.functions import col, when

from featureworks.operators.sketches import estimate_distinct, find_frequent_keys
from featureworks.queries import estimates
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_row_counts(entity, data_dir):
    predicate = "user_id IS NOT NULL AND movie_id IS NOT NULL"
    sql = f"SELECT {entity}_id, count(*) FROM ratings WHERE {predicate} GROUP BY 1"
    return dict(collect_sorted_rows(run_sql(sql, data_dir)))


def test_vocabulary_sizes(spark, data_dir):
    sizes = collect_sorted_rows(estimates.vocabulary_size_approx(spark, data_dir))
    assert len(sizes) == 6
    for column, value_count, estimate in sizes:
        source = "ratings" if column.endswith("_id") else "examples"
        expr = f"nullif({column}::TEXT, '')"
        counts = run_sql(
            f"SELECT count({expr}), count(DISTINCT {expr}) FROM {source}", data_dir
        )
        [(expected_count, distinct_count)] = collect_sorted_rows(counts)
        assert value_count == expected_count and estimate == pytest.approx(
            distinct_count, rel=0.05
        )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    df = spark.range(200_000, numPartitions=1)
    unique = estimate_distinct(df, ["id"]).first()
    duplicated = estimate_distinct(df.union(df).repartition(7), ["id"]).first()
    assert (
        unique.distinct_estimate
        == duplicated.distinct_estimate
        == pytest.approx(200_000, rel=0.03)
    )


def test_hot_keys(spark, data_dir):
    hot_keys = collect_sorted_rows(estimates.hot_keys_approx(spark, data_dir))
    for entity in ("user", "movie"):
        counts = get_row_counts(entity, data_dir)
        total = sum(counts.values())
        reported = {key: estimate for name, key, estimate in hot_keys if name == entity}
        assert reported.keys() >= {
            key for key, count in counts.items() if count >= 0.005 * total
        }
        for key, estimate in reported.items():
            assert (
                counts[key] >= 0.004 * total
                and abs(estimate - counts[key]) <= 0.001 * total
            )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        when(col("id") % 200 == 0, -1)
        .when(col("id") % 260 == 1, -2)
        .otherwise(col("id"))
    )
    df = spark.range(400_000, numPartitions=5).select(key.alias("key"))
    [(_, hot_key, estimate)] = collect_sorted_rows(
        find_frequent_keys(df, {"side": "key"})
    )
    assert hot_key == -1 and 2000 <= estimate <= 2200


def test_row_length_quantiles(spark, data_dir):
    quantiles = collect_sorted_rows(
        estimates.row_length_quantiles_approx(spark, data_dir)
    )
    lengths = {
        entity: list(get_row_counts(entity, data_dir).values())
        for entity in ("movie", "user")
    }
    non_empty = [entity for entity in lengths if lengths[entity]]
    assert [row[:2] for row in quantiles] == [
        (entity, p) for entity in non_empty for p in (50, 90, 99)
    ]
    for entity, percentile, key_count, max_length, estimate in quantiles:
        exact = lengths[entity]
        assert (key_count, max_length) == (len(exact), max(exact)) and estimate in exact
        assert (
            sum(n < estimate for n in exact) <= (percentile / 100 + 0.002) * key_count
        )
        assert (
            sum(n <= estimate for n in exact) >= (percentile / 100 - 0.002) * key_count
        )
