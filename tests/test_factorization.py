"""Factorization against dense least squares, and its accuracy on held-out ratings."""

from dataclasses import replace

import numpy as np
import pytest

from featureworks.models.factorization import (
    PREDICTION_SETTINGS,
    Factorizer,
    FactorSettings,
)
from featureworks.operators.interactions import average_cells
from featureworks.plans.recommender import Factors, refine_factors
from featureworks.queries import recommendations
from featureworks.queries.shared_sql import VALID_RATINGS, RATING_LINES, is_eval
from featureworks.queries.tables import RATING_ROLES, movie_factors, table
from featureworks.runtime.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from featureworks.runtime.scratch import materialize
from featureworks.sources.publish import VersionedOutput
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.dense_factors import RatingMatrix, solve_rows, compute_sweep_losses


@pytest.fixture(scope="module")
def pairs(sample_dir):
    """The training pairs, and the held-out pairs."""
    statement = f"""SELECT user_id, movie_id, avg(rating) AS rating,
        {is_eval("user_id", "movie_id")} AS held FROM {VALID_RATINGS} GROUP BY ALL"""
    rows = run_sql(statement, sample_dir).to_pandas()
    return rows[~rows.held], rows[rows.held]


@pytest.fixture(scope="module")
def predictable(pairs):
    """The held-out pairs of known users and movies, and the error of the training mean on them."""
    train, held_out = pairs
    known = held_out[
        held_out.user_id.isin(train.user_id) & held_out.movie_id.isin(train.movie_id)
    ]
    return known, np.sqrt(np.mean((known.rating - train.rating.mean()) ** 2))


def edge_case_cells(spark, odd_dir):
    return average_cells(RATING_ROLES.rated_cells(table(spark, odd_dir, "ratings")))


def test_folding_in_solves_each_user_exactly(spark, odd_dir, either_size):
    matrix = RatingMatrix.read(odd_dir)
    counts = (~np.isnan(matrix.ratings)).sum(axis=1).tolist()
    vectors = solve_rows(matrix.ratings, matrix.vectors, penalty=0.1).tolist()
    assert_rows_equal(
        recommendations.fold_in_users(spark, odd_dir),
        zip(matrix.users, counts, vectors),
    )


def test_ten_sweeps_have_the_dense_losses(spark, tiny_dir):
    expected = list(compute_sweep_losses(RatingMatrix.read(tiny_dir), 10))
    assert_rows_equal(recommendations.wals_sweeps(spark, tiny_dir), expected)
    assert (np.diff([loss for _, loss, _ in expected]) <= 0).all()


def test_sweeps_resume_from_the_last_complete_checkpoint(
    spark, odd_dir, either_size, tmp_path
):
    cells = edge_case_cells(spark, odd_dir)
    movies = movie_factors(spark, odd_dir)
    settings = replace(recommendations.REFINEMENT, sweeps=2)
    assert (
        refine_factors(cells, movies, str(tmp_path), settings, stop_after=1).count()
        == 1
    )
    assert not (tmp_path / "factors").exists()
    (tmp_path / "checkpoints" / "29990101_000000").mkdir()

    history = refine_factors(cells, movies, str(tmp_path), settings)
    matrix = RatingMatrix.read(odd_dir)
    assert_rows_equal(history, compute_sweep_losses(matrix, 2))
    assert len(VersionedOutput(spark, f"{tmp_path}/checkpoints").stamps()) == 2
    final = Factors.load(VersionedOutput(spark, f"{tmp_path}/factors").newest())
    assert_rows_equal(final.users.table.select("id"), zip(matrix.users))


def test_both_plans_learn_the_same_biased_factors(spark, odd_dir, set_limit):
    factorizer = Factorizer(materialize(edge_case_cells(spark, odd_dir)))
    settings = replace(PREDICTION_SETTINGS, sweeps=1)
    users, items = (
        collect_sorted_rows(side.table) for side in factorizer.fit(settings)[:2]
    )
    assert [vector[-1] for _, vector in users] == pytest.approx([1.0] * len(users))
    assert [vector[-2] for _, vector in items] == pytest.approx([1.0] * len(items))
    set_limit(BROADCAST_BYTES, 100)
    set_limit(HOT_KEY_ROWS, 8)
    joined = factorizer.fit(settings)
    assert_rows_equal(joined.users.table, users)
    assert_rows_equal(joined.items.table, items)


@pytest.mark.parametrize(
    "changes",
    [
        {"penalty": 0},
        {"vector_length": 2, "biases": True},
        {"biases": True, "unrated_weight": 0.1},
    ],
)
def test_settings_without_a_solution_are_refused(changes):
    with pytest.raises(ValueError):
        FactorSettings(**changes)


def test_factors_predict_held_out_ratings(spark, sample_dir, predictable):
    known, baseline = predictable
    found = recommendations.factorize_ratings(spark, sample_dir)
    assert_rows_equal(
        found.drop("prediction"), known.drop(columns="held").itertuples(index=False)
    )
    errors = found.selectExpr("rating - prediction").toPandas().to_numpy()
    assert np.sqrt(np.mean(errors**2)) <= 0.8 * baseline


def test_tuning_marks_the_lowest_error(spark, sample_dir, predictable):
    known, baseline = predictable
    trials = (
        recommendations.tune_recommender(spark, sample_dir)
        .toPandas()
        .set_index("trial")
    )
    assert sorted(trials.index) == list(range(1, 11))
    assert not trials.duplicated(["vector_length", "penalty"]).any()
    assert (trials.eval_pairs == len(known)).all()
    assert list(trials.index[trials.is_best]) == [trials.rmse.idxmin()]
    assert trials.rmse.min() <= 0.8 * baseline


def test_recommendations_beat_the_most_popular_movies(spark, sample_dir, pairs):
    train, held_out = pairs
    lists = recommendations.train_recommender_job(spark, sample_dir).toPandas()
    assert lists.groupby("user_id").movie_id.nunique().to_dict() == dict.fromkeys(
        train.user_id, 10
    )
    popular = train.movie_id.value_counts().index[:10]
    hits = lists.merge(held_out, on=["user_id", "movie_id"])
    assert len(hits) >= held_out.movie_id.isin(popular).sum()


def test_every_user_in_the_files_gets_ten_movies_new_to_them(spark, tiny_dir):
    rated = run_sql(f"FROM {RATING_LINES} WHERE reason IS NULL", tiny_dir).to_pandas()
    lists = recommendations.ratings_to_recommendations_job(spark, tiny_dir).toPandas()
    assert lists.groupby("user_id").movie_id.nunique().to_dict() == dict.fromkeys(
        rated.user_id, 10
    )
    assert lists.merge(rated, on=["user_id", "movie_id"]).empty
    assert lists.movie_id.isin(rated.movie_id).all()


@pytest.mark.parametrize(
    "name",
    ["fold_in_users", "wals_sweeps", "factorize_ratings", "train_recommender_job"],
)
def test_without_ratings_there_are_no_rows(spark, empty_dir, name):
    assert getattr(recommendations, name)(spark, empty_dir).isEmpty()
