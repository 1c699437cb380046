"""The streaming jobs, each run until it has caught up with its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from featureworks.models.exports import ExportTimeline
from featureworks.plans.preprocess_ratings import RATINGS_DIALECT
from featureworks.queries import shared_sql as sql
from featureworks.queries.recommendations import FOLD_IN_PENALTY, LIST_COLUMNS
from featureworks.queries.tables import (
    EXAMPLES_SPEC,
    RATING_ROLES,
    exports,
    movie_factors,
    load_latest_transform,
    rating_schema,
    read_table_stream,
    table,
    user_factors,
)
from featureworks.runtime.scratch import new_scratch_path
from featureworks.sources.archives import data_lines
from featureworks.streaming.features import (
    StatisticsStream,
    TransformStream,
    VocabularyStream,
)
from featureworks.streaming.predictions import PredictionStream, TimedPredictionStream
from featureworks.streaming.ratings import (
    CsvIngest,
    DailyErrorStream,
    RecommendationStream,
    SparseRowStream,
)


def stream_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ratings lines, and sum up by file what was accepted and what was quarantined."""
    job = CsvIngest(
        spark, _folder(spark), rating_schema(required=True), RATINGS_DIALECT
    )
    lines = (
        job.catch_up(data_lines(read_table_stream(spark, data_dir, "rating_lines")))
        .read()
        .table
    )
    return lines.groupBy("file_name").agg(
        count_if(col("reason").isNull()).alias("accepted"),
        count("reason").alias("rejected"),
        count_distinct("record.user_id").alias("users"),
        coalesce(F.sum("record.rating"), lit(0.0)).alias("rating_sum"),
    )


INGESTED_FILES_SQL = f"""
SELECT file_name, count(*) - count(reason) AS accepted, count(reason) AS rejected,
       count(DISTINCT user_id) FILTER (reason IS NULL) AS users,
       coalesce(sum(rating) FILTER (reason IS NULL), 0) AS rating_sum
FROM {sql.RATING_LINES} GROUP BY file_name"""


def stream_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's sparse row of finite ratings, kept current from the stream."""
    job = SparseRowStream(spark, _folder(spark), RATING_ROLES)
    return job.catch_up(read_table_stream(spark, data_dir, "ratings")).store.read()


RATED_ITEMS_PER_USER_SQL = sql.sparse_rows(
    f"SELECT user_id, movie_id, rating FROM {sql.VALID_RATINGS}"
)


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's ten best movies, refreshed from all their ratings whenever one arrives."""
    movies = movie_factors(spark, data_dir)
    job = RecommendationStream(
        spark, _folder(spark), RATING_ROLES, movies, FOLD_IN_PENALTY
    )
    return (
        job.catch_up(read_table_stream(spark, data_dir, "ratings"))
        .read()
        .toDF(*LIST_COLUMNS)
    )


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored recommender's error for each day, with late ratings counted in their own day."""
    factors = user_factors(spark, data_dir), movie_factors(spark, data_dir)
    job = DailyErrorStream(spark, _folder(spark), RATING_ROLES, "rated_at", *factors)
    return job.catch_up(read_table_stream(spark, data_dir, "ratings")).read()


DAILY_ERRORS_SQL = f"""
SELECT rated_at - (rated_at % 86400 + 86400) % 86400 AS day_start, count(score) AS scored,
       count(*) - count(score) AS unscored, sqrt(avg((rating - score) ** 2)) AS rmse
FROM (
    SELECT rated_at, rating, {sql.dot("u", "m")} AS score FROM {sql.VALID_RATINGS}
    LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
) WHERE rated_at IS NOT NULL GROUP BY day_start"""


def stream_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The examples, transformed by the newest export as they arrive."""
    job = TransformStream(spark, _folder(spark), load_latest_transform(spark, data_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "examples")).read()


def stream_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaling statistics of every numeric feature, as published after the last batch."""
    job = StatisticsStream(spark, _folder(spark), EXAMPLES_SPEC.numeric)
    return (
        job.catch_up(read_table_stream(spark, data_dir, "examples"))
        .read()
        .drop("missing")
    )


RUNNING_STATISTICS_SQL = f"""
SELECT * EXCLUDE (missing, std_value) FROM {sql.statistics_of("examples")}"""


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary issued from token counts that the stream keeps current."""
    job = VocabularyStream(spark, _folder(spark), EXAMPLES_SPEC.text)
    return job.catch_up(read_table_stream(spark, data_dir, "examples")).issue().table


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest export's prediction for the latest instance of each id."""
    job = PredictionStream(spark, _folder(spark), exports(spark, data_dir))
    job.catch_up(read_table_stream(spark, data_dir, "instance_lines"))
    return job.predictions.read().drop("export_name")


LATEST_PREDICTIONS_SQL = f"""
SELECT id, file_name, line_no, prediction FROM {sql.predictions(sql.INSTANCES)}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1"""


def stream_predict_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id's latest instance, scored by the newest export that was complete when it arrived."""

    def timeline() -> ExportTimeline:
        pieces = table(spark, data_dir, "export_arrivals")
        return ExportTimeline.of(exports(spark, data_dir), pieces)

    lines = table(spark, data_dir, "instance_lines")
    arriving = read_table_stream(spark, data_dir, "instance_arrivals").join(
        lines, ["file_name", "line_no"]
    )
    job = TimedPredictionStream(spark, _folder(spark), EXAMPLES_SPEC, timeline)
    return job.catch_up(arriving).predictions.read()


TIMED_PREDICTIONS_SQL = f"""
WITH complete AS (
    SELECT export_name, greatest(stats_at, vocab_at, layers_at) AS since FROM export_arrivals
    SEMI JOIN export_stats USING (export_name) SEMI JOIN export_vocab USING (export_name)
    SEMI JOIN export_layers USING (export_name)
    WHERE stats_at + vocab_at + layers_at IS NOT NULL
), timed AS (
    SELECT *, (
        SELECT max(export_name) FROM complete
        WHERE since <= greatest(arrived_at, (SELECT min(since) FROM complete))
    ) AS export_name
    FROM instance_arrivals
)
SELECT id, file_name, line_no, arrived_at, export_name, prediction
FROM {sql.predictions(sql.INSTANCES, "export_stats")}
JOIN timed USING (file_name, line_no, export_name)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY file_name DESC, line_no DESC, arrived_at DESC) = 1"""


def _folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
