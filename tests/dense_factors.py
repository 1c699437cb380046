"""Dense, row-by-row matrix factorization used as a reference for the distributed code."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from featureworks.queries.shared_sql import VALID_RATINGS
from tests.compare import collect_sorted_rows, run_sql


class RatingMatrix(NamedTuple):
    """Matrix of mean ratings (NaN if unrated), with each movie's stored factor vector."""

    users: list[int]
    movies: list[int]
    ratings: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, data_dir: str) -> RatingMatrix:
        movie_ids, movie_factors = zip(
            *collect_sorted_rows(run_sql("FROM movie_factors", data_dir))
        )
        mean_ratings_sql = f"""SELECT user_id, movie_id, avg(rating)
            FROM {VALID_RATINGS} SEMI JOIN movie_factors USING (movie_id) GROUP BY ALL"""
        keys, indices, values = zip(
            *collect_sorted_rows(run_sql(mean_ratings_sql, data_dir))
        )
        user_ids, row_indices = np.unique(keys, return_inverse=True)
        ratings = np.full((len(user_ids), len(movie_ids)), np.nan)
        ratings[row_indices, np.searchsorted(movie_ids, indices)] = values
        return cls(user_ids.tolist(), list(movie_ids), ratings, np.array(movie_factors))


def solve_rows(ratings, fixed_factors, penalty, unrated_weight=0.0):
    """Solve a weighted ridge regression for each row of ``ratings``."""
    solutions = []
    for row in ratings:
        weighted_factors = fixed_factors.T * np.where(
            np.isnan(row), unrated_weight, 1.0
        )
        normal_matrix = weighted_factors @ fixed_factors + penalty * np.eye(
            fixed_factors.shape[1]
        )
        solutions.append(
            np.linalg.solve(normal_matrix, weighted_factors @ np.nan_to_num(row))
        )
    return np.array(solutions)


def compute_sweep_losses(
    matrix: RatingMatrix, num_sweeps: int, penalty=0.1, unrated_weight=0.1
):
    """Yield ``(sweep, loss, rmse)`` for each ALS sweep, excluding movies with no ratings."""
    has_ratings = ~np.isnan(matrix.ratings).all(axis=0)
    ratings = matrix.ratings[:, has_ratings]
    movie_factors = matrix.vectors[has_ratings]
    for sweep in range(1, num_sweeps + 1):
        user_factors = solve_rows(ratings, movie_factors, penalty, unrated_weight)
        movie_factors = solve_rows(ratings.T, user_factors, penalty, unrated_weight)
        scores = user_factors @ movie_factors.T
        squared_errors = (ratings - scores) ** 2
        loss = np.nansum(squared_errors) + unrated_weight * np.sum(
            scores[np.isnan(ratings)] ** 2
        )
        loss += penalty * (np.sum(user_factors**2) + np.sum(movie_factors**2))
        yield sweep, float(loss), float(np.sqrt(np.nanmean(squared_errors)))


def fold_in_recommendations(matrix: RatingMatrix, penalty=0.1):
    """Yield each user's top 10 movies, ranked by score rounded to six decimal places."""
    scores = (
        solve_rows(matrix.ratings, matrix.vectors, penalty) @ matrix.vectors.T
    ).round(6)
    for user_id, user_scores in zip(matrix.users, scores):
        for rank, movie_idx in enumerate(
            np.argsort(-user_scores, kind="stable")[:10], 1
        ):
            yield user_id, rank, matrix.movies[movie_idx], float(user_scores[movie_idx])
