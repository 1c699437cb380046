"""Tests for feature transforms, vocabularies and model inputs."""

from collections import Counter
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from featureworks.functions.hashing import crossed_bucket
from featureworks.operators.analyze import Analyze, AnalyzedTransform
from featureworks.operators.assemble import InputLayout, assemble
from featureworks.operators.features import AutoFeatures, FeatureTransform
from featureworks.operators.vocabulary import (
    Vocabulary,
    categorical_metadata,
    get_category_count,
    count_tokens,
)
from featureworks.plans.stores import VocabularyStore
from featureworks.queries.features import basket_features, crossed_features
from tests.compare import assert_rows_equal, collect_sorted_rows

ROLES = AutoFeatures(label="y", key="id")
FEATURES_SCHEMA = "x1 string, spend_sum double, transactions double, flat double"


@pytest.fixture
def accounts(make):
    return make(
        f"id long, y double, {FEATURES_SCHEMA}",
        (1, 1.0, "a", 10.0, 2.0, 7.0),
        (2, 2.0, "b", 10.0, 1.0, 7.0),
        (3, 3.0, "a", 30.0, 3.0, 7.0),
        (4, 4.0, "c", 30.0, 0.0, 7.0),
    )


def test_default_transform_produces_expected_features(accounts):
    transformed_df = ROLES.fit(accounts).transform(accounts)
    scaled_cols = [
        f"{n}_{s}" for n in ("spend_sum", "transactions", "flat") for s in ("0_1", "z")
    ]
    assert transformed_df.columns == ["id", "y", "x1", *scaled_cols, "spend_avg"]
    expected = [
        (1, 1.0, 0, 0.0, -1.0, 0.666667, 0.447214, 0.5, 0.0, 5.0),
        (2, 2.0, 2, 0.0, -1.0, 0.333333, -0.447214, 0.5, 0.0, 10.0),
        (3, 3.0, 0, 1.0, 1.0, 1.0, 1.341641, 0.5, 0.0, 10.0),
        (4, 4.0, 1, 1.0, 1.0, 0.0, -1.341641, 0.5, 0.0, None),
    ]
    assert_rows_equal(transformed_df, expected, tolerance=1e-6)


def test_reloaded_transform_applies_to_rows_without_key_or_label(
    accounts, make, tmp_path
):
    ROLES.fit(accounts).save(f"{tmp_path}/transform")
    new_df = make(FEATURES_SCHEMA, ("z", 50.0, inf, 8.0))
    assert_rows_equal(
        FeatureTransform.load(f"{tmp_path}/transform").transform(new_df),
        [(-1, 2.0, 3.0, None, None, 0.5, 0.0, None)],
    )


def test_handles_special_characters_in_names_and_empty_columns(make):
    df = make("`a.b` string, `c``d` int, void double", (None, 1, nan), ("", 3, None))
    transformed_df = AutoFeatures().fit(df).transform(df)
    assert get_category_count(transformed_df.schema["a.b"]) == 0
    assert_rows_equal(
        transformed_df, [(-1, 0.0, -1.0, None, None), (-1, 1.0, 1.0, None, None)]
    )


@pytest.mark.parametrize(
    ("columns", "error", "message"),
    [
        ("id long, y double, day date", TypeError, "day"),
        ("id long, y string", TypeError, "label"),
        ("y double", ValueError, "'id'"),
        ("id long, y double, a double, a_z string", ValueError, "a_z"),
        ("id long, y double, a_sum double", ValueError, "transactions"),
    ],
)
def test_invalid_schemas_fail_fast(spark, columns, error, message):
    with pytest.raises(error, match=message):
        ROLES.spec_for(StructType.fromDDL(columns))


def test_validates_input_against_fitted_schema(accounts):
    spec = ROLES.spec_for(accounts.schema)
    with pytest.raises(ValueError, match="'flat'"):
        spec.check(accounts.drop("flat"))
    with pytest.raises(TypeError, match="'flat' is string"):
        spec.check(accounts.withColumn("flat", lit("7")))


def test_feature_cross_adds_categorical_column(make):
    df = make("a string, b boolean", ("x", True), ("x", True), ("x", False))
    transformed_df = AutoFeatures(crosses=[("a", "b")]).fit(df).transform(df)
    assert transformed_df.columns == ["a", "b", "a_x_b"]
    assert_rows_equal(transformed_df, [(0, 0, 0), (0, 0, 0), (0, 1, 1)])


def test_crossed_buckets_are_balanced_and_distinguish_similar_inputs(
    spark, make, sample_dir
):
    pairs = collect_sorted_rows(
        crossed_features(spark, sample_dir).drop("id").distinct()
    )
    assert len(pairs) == len({pair[:2] for pair in pairs}) > 300
    bucket_sizes = Counter(bucket for *_, bucket in pairs)
    assert len(bucket_sizes) >= 80 and bucket_sizes.keys() <= set(range(100))
    assert max(bucket_sizes.values()) <= 0.05 * len(pairs)

    similar_pairs = [("ab", "c"), ("a", "bc"), ("c", "ab"), ("", "abc"), ("Ab", "c")]
    similar_df = make("a string, b string", *similar_pairs)
    buckets_df = similar_df.select(crossed_bucket(col("a"), col("b"), buckets=1 << 30))
    assert buckets_df.distinct().count() == 5


def test_column_metadata_determines_input_layout(make):
    def make_input_df(*ids):
        df = make("id long, note string, n int, a long, b long", (1, "text", 5, *ids))
        return df.withMetadata("a", categorical_metadata(3)).withMetadata(
            "b", categorical_metadata(2)
        )

    assert InputLayout.of(make_input_df(0, 0).schema, ["id"]) == InputLayout(
        {"a": 3, "b": 2}, ["n"]
    )
    assert_rows_equal(assemble(make_input_df(-1, 1), key="id"), [(1, [4], 5, [5.0])])
    for invalid_id in (3, -2):
        with pytest.raises(
            Exception, match=f"a has 3 buckets, but holds the id {invalid_id}"
        ):
            assemble(make_input_df(invalid_id, 0)).collect()


def test_analyzed_transform_applies_to_new_data(spark, accounts, make, tmp_path):
    fitted = Analyze(basket_features).fit(accounts)
    assert fitted.schema.names == [
        "id",
        "spend_filled",
        "basket",
        "basket_z",
        "x1_folded",
    ]
    assert get_category_count(fitted.schema["x1_folded"]) == 3
    fitted.save(spark, str(tmp_path))

    new_df = make(f"id long, {FEATURES_SCHEMA}", (9, " B ", nan, 2.0, 0.0))
    reloaded = AnalyzedTransform.load(spark, str(tmp_path), basket_features)
    assert_rows_equal(reloaded.transform(new_df), [(9, 20.0, 10.0, 0.5**0.5, 2)])
    mismatched = AnalyzedTransform.load(
        spark, str(tmp_path), lambda a: {"x": a.scale("new", lit(1))}
    )
    with pytest.raises(KeyError, match="'new'"):
        mismatched.transform(new_df)


def test_vocabulary_merge_preserves_existing_ids(spark, make, tmp_path):
    def count_words(*words):
        return count_tokens(make("w string", *zip(words)), {"w": col("w")})

    store = VocabularyStore(spark, str(tmp_path))
    store.seed(
        Vocabulary(
            make("feature string, token string, token_index long", ("w", "old", 0))
        )
    )
    assert store.merge(1, count_words("a", "b", "a"))
    assert not store.merge(1, count_words("a", "b", "a"))
    assert store.merge(2, count_words("b", "b", "c", "old"))
    assert_rows_equal(
        store.read().table.drop("feature"),
        [("old", 0, 1, False), ("a", 1, 2, True), ("b", 2, 3, True), ("c", 3, 1, True)],
    )
