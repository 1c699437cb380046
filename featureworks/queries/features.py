"""Jobs that fit, persist and apply feature transforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from featureworks.functions.hashing import crossed_bucket
from featureworks.functions.numbers import finite_or_null, safe_divide, without_noise
from featureworks.functions.text import trim_and_lower_ascii, text_or_empty
from featureworks.models.exports import filter_by_export
from featureworks.operators.analyze import Analyze, Analyzer
from featureworks.operators.assemble import assemble
from featureworks.operators.features import (
    UNIT_RANGE_SUFFIX,
    Z_SCORE_SUFFIX,
    AutoFeatures,
    FeatureTransform,
    build_average_columns,
)
from featureworks.operators.statistics import (
    compute_column_statistics,
    describe_columns,
    fit_scales,
)
from featureworks.operators.vocabulary import Vocabulary, count_tokens
from featureworks.plans.prepare_features import prepare_features
from featureworks.plans.stores import VocabularyStore
from featureworks.queries import shared_sql as sql
from featureworks.queries.tables import (
    EXAMPLES_SPEC,
    RATING_ROLES,
    load_latest_transform,
    table,
)
from featureworks.runtime.scratch import materialize, new_scratch_path
from featureworks.sources.instances import decode_instances
from featureworks.sources.publish import publish_table
from featureworks.sources.tfrecord import read_records, write_records


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each text feature's tokens by descending frequency and publish the vocabulary."""
    vocabulary = Vocabulary.fit(
        table(spark, data_dir, "examples"), EXAMPLES_SPEC.tokens()
    )
    return publish_table(vocabulary.table, new_scratch_path(spark, "vocabulary"))


VOCABULARY_SQL = f"SELECT * FROM {sql.token_vocabulary('examples')}"


def vocabulary_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode text features with the latest export's vocabulary, mapping unknown tokens to -1."""
    vocabulary = Vocabulary(filter_by_export(table(spark, data_dir, "export_vocab")))
    text_df = table(spark, data_dir, "examples").select("id", *EXAMPLES_SPEC.text)
    return vocabulary.apply(text_df, EXAMPLES_SPEC.tokens())


EXPORT_TRANSFORM_SQL = sql.transformed(
    "examples",
    f"id, {sql.finite('y')} AS y",
    sql.newest("export_stats"),
    sql.newest("export_vocab"),
)
TOKEN_IDS_SQL = f"SELECT id, {sql.expand_template('$', sql.TEXT_FEATURES)} FROM ({EXPORT_TRANSFORM_SQL})"


def vocabulary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the examples' tokens into a stored copy of the latest export's vocabulary."""
    store = VocabularyStore(spark, new_scratch_path(spark, "vocabulary"))
    store.seed(Vocabulary(filter_by_export(table(spark, data_dir, "export_vocab"))))
    store.merge(
        1, count_tokens(table(spark, data_dir, "examples"), EXAMPLES_SPEC.tokens())
    )
    return store.read().table


EXTENDED_VOCABULARY_SQL = f"""
SELECT feature, token,
       coalesce(
           old.token_index,
           coalesce(max(old.token_index) OVER (PARTITION BY feature), -1)
           + row_number() OVER (PARTITION BY feature, old.token_index ORDER BY seen.token_index)
       ) AS token_index,
       coalesce(frequency, 0) AS frequency, old.token_index IS NULL AS is_new
FROM {sql.newest("export_vocab")} old
FULL JOIN {sql.token_vocabulary("examples")} seen USING (feature, token)"""


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, min, max, mean and variance of each numeric feature."""
    return compute_column_statistics(
        table(spark, data_dir, "examples"), EXAMPLES_SPEC.numeric
    )


COLUMN_STATISTICS_SQL = (
    f"SELECT * EXCLUDE (std_value) FROM {sql.statistics_of('examples')}"
)


def sum_to_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each example's sum columns by its transaction count."""
    examples_df = table(spark, data_dir, "examples")
    avg_columns = build_average_columns(EXAMPLES_SPEC.numeric)
    return examples_df.withColumns(avg_columns).select("id", *avg_columns)


AVERAGES_SQL = f"""
SELECT id, {sql.average("spend_sum")} AS spend_avg, {sql.average("hours_sum")} AS hours_avg
FROM examples"""


def auto_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default transform on all examples and apply it to them."""
    examples_df = table(spark, data_dir, "examples")
    return AutoFeatures(label="y", key="id").fit(examples_df).transform(examples_df)


DEFAULT_TRANSFORM_SQL = sql.transformed(
    "examples",
    f"id, {sql.finite('y')} AS y",
    sql.statistics_of("examples"),
    sql.token_vocabulary("examples"),
)


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each numeric feature to [0, 1]."""
    examples_df = table(spark, data_dir, "examples")
    scales = fit_scales(examples_df, EXAMPLES_SPEC.numeric).items()
    return examples_df.select(
        "id",
        *(
            scale.to_unit_range(col(name)).alias(name + UNIT_RANGE_SUFFIX)
            for name, scale in scales
        ),
    )


UNIT_RANGES_SQL = f"""
SELECT id, {sql.expand_template("$_0_1", sql.NUMERIC_FEATURES)} FROM ({DEFAULT_TRANSFORM_SQL})"""


def scale_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each numeric feature using its mean and population standard deviation."""
    examples_df = table(spark, data_dir, "examples")
    scales = fit_scales(examples_df, EXAMPLES_SPEC.numeric).items()
    return examples_df.select(
        "id",
        *(
            scale.to_z_score(col(name)).alias(name + Z_SCORE_SUFFIX)
            for name, scale in scales
        ),
    )


Z_SCORES_SQL = f"SELECT id, {sql.expand_template('$_z', sql.NUMERIC_FEATURES)} FROM ({DEFAULT_TRANSFORM_SQL})"


def wide_deep_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each example's active wide buckets and dense inputs using the latest export."""
    transformed_df = load_latest_transform(spark, data_dir).transform(
        table(spark, data_dir, "examples")
    )
    return assemble(transformed_df, label="y", key="id")


MODEL_INPUTS_SQL = f"""
WITH sizes AS (
    SELECT {sql.expand_template("count(*) FILTER (feature = '$') AS $_size", sql.TEXT_FEATURES)}
    FROM {sql.newest("export_vocab")}
)
SELECT id, {sql.finite("y")} AS label,
       [b FOR b IN [x1_id, x1_size + channel_id, x1_size + channel_size + referrer_id,
                    x1_size + channel_size + referrer_size + is_member_id]
                    IF b IS NOT NULL] AS wide,
       {sql.expand_template("$_size", sql.TEXT_FEATURES, " + ")} AS wide_size, deep
FROM {sql.model_inputs("examples", sql.newest("export_stats"))}, sizes"""


def crossed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each example's feature cross of ``x1`` and ``channel`` into one of 100 buckets."""
    input_columns = [text_or_empty(col(name)).alias(name) for name in ("x1", "channel")]
    bucket = crossed_bucket(col("x1"), col("channel")).alias("bucket")
    return table(spark, data_dir, "examples").select("id", *input_columns, bucket)


def transform_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default transform on the examples, save it, reload it and apply it to instances."""
    path = new_scratch_path(spark, "transform")
    FeatureTransform.fit(table(spark, data_dir, "examples"), EXAMPLES_SPEC).save(path)
    loaded_transform = FeatureTransform.read_from(spark, path)
    lines_df = table(spark, data_dir, "instance_lines")
    return loaded_transform.transform(
        decode_instances(lines_df, loaded_transform.spec.instance_schema).rows()
    )


TRANSFORMED_INSTANCES_SQL = sql.transformed(
    sql.INSTANCES, "id", sql.statistics_of("examples"), sql.token_vocabulary("examples")
)


def dataset_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transformed examples as shards, reload them by stored schema and describe the columns."""
    path = new_scratch_path(spark, "dataset")
    write_records(auto_features(spark, data_dir), path)
    return describe_columns(read_records(spark, path, strict=True))


STORED_COLUMNS_SQL = f"""
WITH counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM ({DEFAULT_TRANSFORM_SQL}))
    ON COLUMNS(*) INTO NAME column_name VALUE present
), flagged AS (SELECT *, column_name IN {sql.TEXT_FEATURES} AS is_categorical FROM counts)
SELECT column_name, if(is_categorical OR column_name = 'id', 'long', 'float') AS data_type,
       is_categorical,
       CASE WHEN is_categorical THEN (
           SELECT count(*) - 1 FROM {sql.token_vocabulary("examples")} WHERE feature = column_name
       ) END AS max_value,
       present
FROM flagged"""


def basket_features(analyzer: Analyzer) -> dict[str, Column]:
    """Build basket feature columns, whose statistics depend on first mean-imputing the spend."""
    spend = finite_or_null(col("spend_sum"))
    imputed_spend = coalesce(spend, lit(analyzer.scale("spend", spend).mean_value))
    basket = safe_divide(imputed_spend, col("transactions"))
    return {
        "id": col("id"),
        "spend_filled": imputed_spend,
        "basket": basket,
        "basket_z": analyzer.scale("basket", basket).to_z_score(basket),
        "x1_folded": analyzer.vocabulary_id("x1", trim_and_lower_ascii(col("x1"))),
    }


def analyze_and_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit :func:`basket_features` on the examples and apply the fitted transform to them."""
    examples_df = table(spark, data_dir, "examples")
    return Analyze(basket_features).fit(examples_df).transform(examples_df)


BASKET_FEATURES_SQL = f"""
WITH filled AS (
    SELECT *, coalesce({sql.finite("spend_sum")}, avg({sql.finite("spend_sum")}) OVER ())
                  AS spend_filled,
           translate(trim(x1, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                  AS folded
    FROM examples
), baskets AS (SELECT *, {sql.average("spend_filled")} AS basket FROM filled)
SELECT id, spend_filled, basket, {sql.z_score("basket", "s")} AS basket_z,
       coalesce(token_index, -1) AS x1_folded
FROM baskets LEFT JOIN {sql.token_vocabulary("baskets", ["folded"])} ON token = folded,
     {sql.statistics_of("baskets", ["basket"])} s"""


def prepare_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples, fit on the train split, then write and reload both transformed splits."""
    examples_df = table(spark, data_dir, "examples")
    output_path = new_scratch_path(spark, "processed")
    prepared = prepare_features(
        examples_df, output_path, AutoFeatures(label="y", key="id")
    )
    feature_names = [*EXAMPLES_SPEC.categorical_names, *EXAMPLES_SPEC.dense_names]
    return prepared.examples().select("id", "split", "y", *feature_names)


_TRAIN_EXAMPLES_SQL = f"(SELECT * FROM examples WHERE NOT {sql.is_eval('id')})"

PREPARED_SETS_SQL = sql.transformed(
    "examples",
    f"id, if({sql.is_eval('id')}, 'eval', 'train') AS split, {sql.finite('y')} AS y",
    sql.statistics_of(_TRAIN_EXAMPLES_SQL),
    sql.token_vocabulary(_TRAIN_EXAMPLES_SQL),
)


def auto_features_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default transform to each customer's market segment and order totals."""
    order_totals_df = (
        table(spark, data_dir, "orders")
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(
            F.round(F.sum(finite_or_null(col("o_totalprice"))), 2).alias("spend_sum"),
            count("*").alias("transactions"),
        )
    )
    customers_df = materialize(
        table(spark, data_dir, "customer")
        .select("c_custkey", "c_acctbal", "c_mktsegment")
        .join(order_totals_df, "c_custkey", "left")
        .fillna(0, ["spend_sum", "transactions"])
    )
    features_df = (
        AutoFeatures(label="c_acctbal", key="c_custkey")
        .fit(customers_df)
        .transform(customers_df)
    )
    return _zero_out_float_noise(features_df)


_SCALED_TOTALS_SQL = (
    f"{sql.unit_range('$', 's_$')} AS $_0_1, {sql.z_score('$', 's_$')} AS $_z"
)

CUSTOMER_FEATURES_SQL = f"""
WITH totals AS (
    SELECT c_custkey, c_acctbal, c_mktsegment, count(o_orderkey)::DOUBLE AS transactions,
           round(coalesce(sum({sql.finite("o_totalprice")}), 0), 2) AS spend_sum
    FROM customer LEFT JOIN orders ON o_custkey = c_custkey GROUP BY ALL
)
SELECT c_custkey, {sql.finite("c_acctbal")} AS c_acctbal, coalesce(token_index, -1) AS c_mktsegment,
       {sql.average("spend_sum")} AS spend_avg,
       {sql.expand_template(_SCALED_TOTALS_SQL, ("spend_sum", "transactions"))}
FROM totals LEFT JOIN {sql.token_vocabulary("totals", ["c_mktsegment"])} ON token = c_mktsegment,
     {sql.statistics_of("totals", ["spend_sum"])} s_spend_sum,
     {sql.statistics_of("totals", ["transactions"])} s_transactions"""


def user_features_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default transform to each user's rating count and rating sum."""
    rating_totals_df = materialize(
        RATING_ROLES.rated_cells(table(spark, data_dir, "ratings"))
        .groupBy(col("keys").alias("user_id"))
        .agg(F.sum("values").alias("rating_sum"), count("*").alias("transactions"))
    )
    return _zero_out_float_noise(
        AutoFeatures(key="user_id").fit(rating_totals_df).transform(rating_totals_df)
    )


USER_FEATURES_SQL = f"""
WITH totals AS (
    SELECT user_id, sum(rating) AS rating_sum, count(*)::DOUBLE AS transactions
    FROM {sql.VALID_RATINGS} GROUP BY user_id
)
SELECT user_id, {sql.average("rating_sum")} AS rating_avg,
       {sql.expand_template(_SCALED_TOTALS_SQL, ("rating_sum", "transactions"))}
FROM totals, {sql.statistics_of("totals", ["rating_sum"])} s_rating_sum,
     {sql.statistics_of("totals", ["transactions"])} s_transactions"""


def _zero_out_float_noise(df: DataFrame) -> DataFrame:
    """Replace floating-point noise in the scaled columns with 0 and move them to the end."""
    scaled_columns = [
        name
        for name in df.columns
        if name.endswith((UNIT_RANGE_SUFFIX, Z_SCORE_SUFFIX))
    ]
    other_columns = [name for name in df.columns if name not in scaled_columns]
    return df.select(
        *other_columns,
        *(without_noise(col(name)).alias(name) for name in scaled_columns),
    )
