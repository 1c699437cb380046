"""Jobs that compute scores, generate recommendations and train user and movie factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from featureworks import cli
from featureworks.functions.numbers import without_noise
from featureworks.models.factorization import (
    FactorSettings,
    fold_in,
    filter_known_items,
)
from featureworks.operators.interactions import average_cells
from featureworks.operators.ranking_reports import (
    compute_item_exposure,
    compute_hit_rates,
)
from featureworks.operators.shortlists import approximate_top_k
from featureworks.operators.splits import separate_train_eval, split_and_write
from featureworks.operators.top_k import (
    score_cells,
    summarize_scores,
    top_k,
    top_k_neighbors,
)
from featureworks.plans import recommender
from featureworks.queries import shared_sql as sql
from featureworks.queries.tables import (
    RATING_ROLES,
    movie_factors,
    restored,
    table,
    user_factors,
)
from featureworks.runtime.scratch import new_scratch_path
from featureworks.sources.publish import publish_table

LIST_COLUMNS = ("user_id", "rank", "movie_id", "score")

# Regularization used to fold in users against the stored movie factors and to refine those factors.
FOLD_IN_PENALTY = 0.1
REFINEMENT = FactorSettings(
    vector_length=16, penalty=0.1, unrated_weight=0.1, sweeps=10
)


def factor_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's min, max and mean score across all movies."""
    summary_df = summarize_scores(
        user_factors(spark, data_dir), movie_factors(spark, data_dir)
    )
    return summary_df.withColumnsRenamed({"keys": "user_id", "scored": "movies"})


_SCORES_SQL = f"""(
    SELECT user_id, movie_id, {sql.dot("u", "m")} AS score FROM user_factors u, movie_factors m)"""

SCORE_RANGES_SQL = f"""
SELECT user_id, count(*) AS movies, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_score
FROM {_SCORES_SQL} GROUP BY user_id"""


def factor_scores_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and predicted score for each rated user-movie pair."""
    user_factors_df = user_factors(spark, data_dir)
    movie_factors_df = movie_factors(spark, data_dir)
    pairs_df = _load_mean_ratings(spark, data_dir).select(
        "keys", "indices", "count", "values"
    )
    scored_df = score_cells(pairs_df, user_factors_df, movie_factors_df)
    return scored_df.toDF("user_id", "movie_id", "n_ratings", "mean_rating", "score")


SCORED_PAIRS_SQL = f"""
SELECT pairs.*, {sql.dot("u", "m")} AS score
FROM (
    SELECT user_id, movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {sql.VALID_RATINGS} GROUP BY user_id, movie_id
) pairs LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)"""


def top_k_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by score for each user."""
    return top_k(user_factors(spark, data_dir), movie_factors(spark, data_dir)).toDF(
        *LIST_COLUMNS
    )


def _top_ten_sql(
    scores: str, query_column: str = "user_id", candidate_column: str = "movie_id"
) -> str:
    rank_sql = f"row_number() OVER (PARTITION BY {query_column} ORDER BY score DESC, {candidate_column})"
    return f"""
    SELECT {query_column}, rank::INTEGER AS rank, {candidate_column}, score
    FROM (SELECT *, {rank_sql} AS rank FROM {scores} QUALIFY rank <= 10)"""


TOP_MOVIES_SQL = _top_ten_sql(_SCORES_SQL)


def top_k_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 10 movies with high recall at a fraction of the scoring cost."""
    user_factors_df = user_factors(spark, data_dir)
    movie_factors_df = movie_factors(spark, data_dir)
    return approximate_top_k(user_factors_df, movie_factors_df).lists.toDF(
        *LIST_COLUMNS
    )


def top_k_unrated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 movies, excluding those for which they have a rating event."""
    user_factors_df = user_factors(spark, data_dir)
    movie_factors_df = movie_factors(spark, data_dir)
    rated_df = RATING_ROLES.cells(table(spark, data_dir, "ratings"))
    return top_k(user_factors_df, movie_factors_df, excluded=rated_df).toDF(
        *LIST_COLUMNS
    )


TOP_UNRATED_MOVIES_SQL = _top_ten_sql(
    f"{_SCORES_SQL} ANTI JOIN ratings USING (user_id, movie_id)"
)


def top_k_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by score for each movie."""
    top_users_df = top_k(movie_factors(spark, data_dir), user_factors(spark, data_dir))
    return top_users_df.toDF("movie_id", "rank", "user_id", "score")


TOP_USERS_SQL = _top_ten_sql(_SCORES_SQL, "movie_id", "user_id")


def top_k_related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top 10 neighbors by dot product, excluding the movie itself."""
    neighbors_df = top_k_neighbors(movie_factors(spark, data_dir))
    return neighbors_df.toDF("movie_id", "rank", "related_id", "score")


RELATED_MOVIES_SQL = _top_ten_sql(
    f"""(SELECT a.movie_id, b.movie_id AS related_id, {sql.dot("a", "b")} AS score
    FROM movie_factors a JOIN movie_factors b ON a.movie_id <> b.movie_id)""",
    "movie_id",
    "related_id",
)


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored factors' held-out hit rate, precision and recall for k from 1 to 10."""
    id_columns = ["keys", "indices"]
    pairs_df = (
        RATING_ROLES.cells(table(spark, data_dir, "ratings"))
        .select(id_columns)
        .distinct()
    )
    train_df, eval_df = separate_train_eval(
        split_and_write(pairs_df, new_scratch_path(spark, "pairs"), id_columns)
    )
    return compute_hit_rates(
        user_factors(spark, data_dir), movie_factors(spark, data_dir), train_df, eval_df
    )


HIT_RATES_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT user_id, movie_id, {sql.is_eval("user_id", "movie_id")} AS is_held
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), known AS (FROM pairs WHERE NOT is_held), held AS (FROM pairs WHERE is_held), judged AS (
    SELECT user_id, count(*) AS wanted FROM held SEMI JOIN user_factors USING (user_id) GROUP BY ALL
), found AS (
    FROM ({_top_ten_sql(f"{_SCORES_SQL} ANTI JOIN known USING (user_id, movie_id)")})
    SEMI JOIN held USING (user_id, movie_id)
), lengths AS (SELECT range::INTEGER AS k FROM range(1, 11)), own AS (
    SELECT k, j.user_id, wanted, count(rank) AS found
    FROM lengths CROSS JOIN judged j LEFT JOIN found f ON f.user_id = j.user_id AND rank <= k
    GROUP BY ALL
)
SELECT k, count(user_id) AS users, coalesce(sum(found), 0)::BIGINT AS hits,
       avg((found > 0)::DOUBLE) AS hit_rate, avg(found / k) AS precision_at_k,
       avg(found / wanted) AS recall_at_k
FROM lengths LEFT JOIN own USING (k) GROUP BY k"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each movie appears in a user's top 10 and how many users rated it."""
    movie_factors_df = movie_factors(spark, data_dir)
    cells_df = RATING_ROLES.cells(table(spark, data_dir, "ratings"))
    exposure_df = compute_item_exposure(
        top_k(user_factors(spark, data_dir), movie_factors_df),
        movie_factors_df,
        cells_df,
    )
    return exposure_df.withColumnRenamed("indices", "movie_id")


EXPOSURE_SQL = f"""
SELECT movie_id, count(rank) AS times_listed, count(*) FILTER (rank = 1) AS times_first,
       (SELECT count(DISTINCT r.user_id) FROM ratings r WHERE r.movie_id = m.movie_id) AS raters
FROM movie_factors m LEFT JOIN ({TOP_MOVIES_SQL}) USING (movie_id) GROUP BY m.movie_id"""


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit new user factors to the ratings with the movie factors held fixed, and publish them."""
    movie_factors_df = movie_factors(spark, data_dir)
    user_factors_df = fold_in(
        filter_known_items(_load_mean_ratings(spark, data_dir), movie_factors_df),
        movie_factors_df,
        FOLD_IN_PENALTY,
    )
    output_df = user_factors_df.select(
        col("id").alias("user_id"),
        col("cells").alias("n_movies"),
        transform("features", without_noise).alias("features"),
    )
    return publish_table(output_df, new_scratch_path(spark, "user-factors"))


def wals_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the stored movie factors over ten WALS iterations and report the loss after each."""
    cells_df = _load_mean_ratings(spark, data_dir)
    movie_factors_df = movie_factors(spark, data_dir)
    return recommender.refine_factors(
        cells_df, movie_factors_df, new_scratch_path(spark, "job"), REFINEMENT
    )


def factorize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train factors on 80% of the rated pairs and predict ratings for the held-out pairs."""
    train_df, eval_df = recommender.split_cells(
        table(spark, data_dir, "ratings"), RATING_ROLES
    )
    factors = recommender.factorize(train_df, new_scratch_path(spark, "factors"))
    return factors.score_known(eval_df).toDF(
        "user_id", "movie_id", "rating", "prediction"
    )


def tune_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune factor rank and regularization over ten trials and report each one's held-out RMSE."""
    splits = recommender.split_cells(table(spark, data_dir, "ratings"), RATING_ROLES)
    job_dir = new_scratch_path(spark, "search")
    return recommender.tune_recommender(*splits, job_dir, recommender.FactorSearch())


def train_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weighted recommender and read back its top 10 recommendations for each user."""
    ratings_df = table(spark, data_dir, "ratings")
    output_path = new_scratch_path(spark, "recommender")
    published_dir = recommender.train_recommender(ratings_df, RATING_ROLES, output_path)
    return spark.read.parquet((published_dir / recommender.RECOMMENDATIONS).path).toDF(
        *LIST_COLUMNS
    )


def ratings_to_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocess, train and predict on the ratings files to get 10 unrated movies per user."""
    common_args = [
        "--model",
        "recommender",
        "--workspace",
        new_scratch_path(spark, "workspace"),
    ]
    paths = restored(spark, data_dir, "rating_lines").paths()
    cli.run(
        spark,
        ["preprocess", *common_args, "--schema", "timestamp long", "--input", *paths],
    )
    cli.run(spark, ["train", *common_args, "--train-share", "1"])
    return spark.read.parquet(cli.run(spark, ["predict", *common_args])).toDF(
        *LIST_COLUMNS
    )


def _load_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_cells(RATING_ROLES.rated_cells(table(spark, data_dir, "ratings")))
