"""Test top-k scoring against a brute-force reference implementation."""

import math

import numpy as np
import pytest

from featureworks.operators.factors import FactorBlock, FactorTable
from featureworks.operators.shortlists import approximate_top_k
from featureworks.operators.top_k import best_in_block, top_k
from featureworks.queries.recommendations import TOP_MOVIES_SQL, top_k_items_approx
from featureworks.runtime.limits import BROADCAST_BYTES
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql


def make_edge_case_vectors(count, seed):
    """Generate vectors whose products incur rounding error; a third are equal and two are zero."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 7))
    vectors[::3], vectors[1:3] = vectors[0] * 2, 0.0
    return FactorBlock(np.sort(rng.choice(2**62, count, replace=False)), vectors)


def reference_top_k(queries, candidates, k, excluded=()):
    for query_id, query in zip(queries.ids.tolist(), queries.vectors):
        scored = [
            (-math.fsum(query * vector), candidate_id)
            for candidate_id, vector in zip(candidates.ids.tolist(), candidates.vectors)
            if (query_id, candidate_id) not in excluded
        ]
        for rank, (neg_score, candidate_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, candidate_id, -neg_score


def stored(spark, block):
    return FactorTable(FactorTable.from_block(spark, block).table.repartition(3))


@pytest.mark.parametrize(
    ("candidates", "k"), [(3, 10), (10, 10), (11, 10), (1003, 1), (1003, 10)]
)
def test_identical_vectors_tie_regardless_of_position_in_block(candidates, k):
    queries = make_edge_case_vectors(301, 1)
    items = make_edge_case_vectors(candidates, 2)
    actual = best_in_block(queries, items, k).to_pylist()
    expected = [row[:3] for row in reference_top_k(queries, items, k)]
    assert [tuple(row.values())[:3] for row in actual] == expected


@pytest.mark.parametrize(
    ("queries", "candidates", "limit"),
    [(60, 20, 2000), (20, 60, 2000), (60, 50, 1000)],
    ids=["few candidates", "few queries", "both beyond the limit"],
)
def test_all_execution_strategies_match_reference(
    spark, make, set_limit, queries, candidates, limit
):
    set_limit(BROADCAST_BYTES, limit)
    users = make_edge_case_vectors(queries, 3)
    items = make_edge_case_vectors(candidates, 4)
    tables = stored(spark, users), stored(spark, items)
    assert_rows_equal(top_k(*tables, 5), reference_top_k(users, items, 5))

    item_ids = items.ids.tolist()
    pairs = [
        (key, i) for key in users.ids.tolist() for i in [-1, *item_ids[:: key % 5 + 1]]
    ]
    excluded_df = make("keys long, indices long", *pairs, *pairs)
    assert_rows_equal(
        top_k(*tables, 5, excluded_df), reference_top_k(users, items, 5, set(pairs))
    )


def test_scores_can_tie_at_reduced_precision():
    items = FactorBlock(np.array([1, 2]), np.array([[1.0], [1.0000001]]))
    query = FactorBlock(np.array([9]), np.array([[1.0]]))
    assert best_in_block(query, items, 1)["indices"].to_pylist() == [2]
    assert best_in_block(query, items, 1, decimals=6)["indices"].to_pylist() == [1]


def test_rejects_mismatched_dimensions_and_oversized_broadcasts(make, set_limit):
    def make_table(*vectors):
        return FactorTable(make("id long, features array<float>", *enumerate(vectors)))

    with pytest.raises(ValueError, match="equally long"):
        top_k(make_table([1.0], [1.0, 2.0]), make_table([1.0]))
    with pytest.raises(ValueError, match="length 2 and 1"):
        top_k(make_table([1.0, 2.0]), make_table([1.0]))
    set_limit(BROADCAST_BYTES, 8)
    with pytest.raises(ValueError, match="broadcast limit"):
        assert make_table([1.0]).broadcast


def test_approximate_top_k_has_high_recall_on_sample_data(spark, sample_dir):
    approx = (
        top_k_items_approx(spark, sample_dir)
        .toPandas()
        .sort_values(["user_id", "rank"])
    )
    exact = run_sql(TOP_MOVIES_SQL, sample_dir).to_pandas()
    assert (
        len(approx) == len(exact)
        and not approx.duplicated(["user_id", "movie_id"]).any()
    )
    by_score = approx.sort_values(
        ["user_id", "score", "movie_id"], ascending=[True, False, True]
    )
    assert (by_score.index == approx.index).all()
    assert (
        approx.score >= approx.user_id.map(exact.groupby("user_id").score.min())
    ).mean() >= 0.9
    matched = approx.merge(exact, on=["user_id", "movie_id"])
    assert np.allclose(matched.score_x, matched.score_y)


def test_approximate_top_k_has_high_recall_on_random_vectors(spark):
    users = make_edge_case_vectors(300, 5)
    items = make_edge_case_vectors(1200, 6)
    approx = collect_sorted_rows(
        approximate_top_k(stored(spark, users), stored(spark, items)).lists
    )
    exact = list(reference_top_k(users, items, 10))
    kth_scores = {key: score for key, _, _, score in exact}
    assert len(approx) == len(exact) and approx[10:30] == exact[10:30]
    assert (
        np.mean([score >= kth_scores[key] - 1e-12 for key, _, _, score in approx])
        >= 0.9
    )


def test_clustered_query_results_are_independent_of_broadcast_limit(spark, set_limit):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(3, 16))[rng.integers(3, size=300)]
    users = FactorBlock(
        np.arange(300), centroids + 0.2 * rng.normal(size=centroids.shape)
    )
    items = FactorBlock(np.arange(1500), rng.normal(size=(1500, 16)))
    users.vectors[:100] = users.vectors[0]
    top_k_df, scored = approximate_top_k(
        stored(spark, users), stored(spark, items), k=4
    )
    exact = {
        (user_id, item_id)
        for user_id, _, item_id, _ in reference_top_k(users, items, 4)
    }
    assert scored < 150 and len(
        exact & set(collect_sorted_rows(top_k_df["keys", "indices"]))
    ) >= 0.9 * len(exact)

    set_limit(BROADCAST_BYTES, 8000)
    low_limit_result = approximate_top_k(
        stored(spark, users), stored(spark, items), k=4
    )
    assert low_limit_result.scored == scored
    assert_rows_equal(low_limit_result.lists, top_k_df, tolerance=0)
