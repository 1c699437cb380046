"""Scoring of factor vectors: top-k candidates, score statistics, and individual pairs.

A score is the dot product in double precision, without bias terms or normalization.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from featureworks.functions.numbers import dot
from featureworks.operators.factors import FactorBlock, FactorTable, reduce_scores
from featureworks.runtime.arrays import (
    flatten_lists,
    list_lengths,
    positions_within_runs,
)

DEFAULT_TOP_K = 10
RANKING_SCHEMA = "keys long, rank int, indices long, score double"

# Number of scores computed per tile, sized to fit in a core's cache.
_SCORES_PER_TILE = 1 << 18


def top_k(
    queries: FactorTable,
    candidates: FactorTable,
    k: int = DEFAULT_TOP_K,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return each query's exact top ``k`` candidates as ``keys``, ``rank``, ``indices``, ``score``.

    Ranks start at 1, and ties are broken by ascending candidate id.

    Args:
        excluded: Pairs of query id (``keys``) and candidate id (``indices``) to exclude.
        decimals: Round each score to this many decimal places before ranking.
    """
    if k < 1:
        raise ValueError(f"a list needs room for at least one candidate, not {k}")
    kernel = partial(best_in_block, k=k, decimals=decimals)
    ranked_df, is_final = reduce_scores(
        queries, candidates, kernel, RANKING_SCHEMA, excluded
    )
    if is_final:
        return ranked_df
    window = Window.partitionBy("keys").orderBy(desc("score"), "indices")
    return ranked_df.withColumn("rank", row_number().over(window)).where(
        col("rank") <= k
    )


def top_k_neighbors(factors: FactorTable, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` highest-scoring neighbors of each vector, excluding the vector itself."""
    self_pairs_df = factors.table.select(
        col("id").alias("keys"), col("id").alias("indices")
    )
    return top_k(factors, factors, k, excluded=self_pairs_df)


def summarize_scores(queries: FactorTable, candidates: FactorTable) -> DataFrame:
    """Return the candidate count (``scored``) and min, max and mean score per query (``keys``)."""
    schema = "keys long, scored long, min_score double, max_score double, total double"
    stats_df, is_final = reduce_scores(
        queries, candidates, _summarize_block_scores, schema
    )
    if not is_final:
        stats_df = stats_df.groupBy("keys").agg(
            F.sum("scored").alias("scored"),
            F.min("min_score").alias("min_score"),
            F.max("max_score").alias("max_score"),
            F.sum("total").alias("total"),
        )
    return stats_df.withColumn("mean_score", col("total") / col("scored")).drop("total")


def score_cells(cells: DataFrame, users: FactorTable, items: FactorTable) -> DataFrame:
    """Add the ``score`` of each cell; null if its user or its item has no vector."""
    joined_df = items.attach(users.attach(cells, "keys", "_user"), "indices", "_item")
    score = dot(col("_user"), col("_item"), max(users.length, items.length))
    return joined_df.select(*cells.columns, score.alias("score"))


def best_in_block(
    queries: FactorBlock, candidates: FactorBlock, k: int, decimals: int | None = None
) -> pa.RecordBatch:
    """Return the top ``k`` candidates in a candidate block for each query in a query block.

    Summation order in a matrix product depends on position, so equal vectors can get scores that
    differ in the last bit. The product is therefore only a prefilter, with a margin for that error.
    The shortlisted candidates are rescored in a fixed summation order so that ties are exact.
    """
    num_candidates, dim = candidates.vectors.shape
    query_norms = np.linalg.norm(queries.vectors, axis=1)
    score_bound = query_norms * np.linalg.norm(candidates.vectors, axis=1).max()
    margin = 4 * dim * np.finfo(float).eps * score_bound + (
        0 if decimals is None else 10.0**-decimals
    )
    is_zero = ~queries.vectors.any(axis=1)
    excluded_rows, excluded_columns = _locate_excluded_cells(queries, candidates)

    ranked = []
    for tile, scores in _score_tiles(queries, candidates):
        # All candidates tie for a zero query vector, so shortlist only the lowest ids.
        scores[is_zero[tile]] = -np.arange(num_candidates)
        exclusions = slice(*np.searchsorted(excluded_rows, [tile.start, tile.stop]))
        scores[excluded_rows[exclusions] - tile.start, excluded_columns[exclusions]] = (
            -np.inf
        )

        threshold = np.maximum(
            _top_k_lower_bound(scores, k) - margin[tile], np.finfo(float).min
        )
        rows, columns = np.divmod(
            np.flatnonzero(scores >= threshold[:, None]), num_candidates
        )
        rescored = (queries.vectors[tile][rows] * candidates.vectors[columns]).sum(
            axis=1
        )
        rescored = (rescored if decimals is None else rescored.round(decimals)) + 0.0
        positions = positions_within_runs(np.bincount(rows))
        top = np.lexsort((columns, -rescored, rows))[positions < k]
        ranked.append(
            (
                tile.start + rows[top],
                positions[positions < k] + 1,
                columns[top],
                rescored[top],
            )
        )

    rows, ranks, columns, rescored = map(np.concatenate, zip(*ranked))
    return pa.record_batch(
        {
            "keys": queries.ids[rows],
            "rank": ranks.astype(np.int32),
            "indices": candidates.ids[columns],
            "score": rescored,
        }
    )


def _score_tiles(
    queries: FactorBlock, candidates: FactorBlock
) -> Iterator[tuple[slice, np.ndarray]]:
    rows_per_tile = max(4, _SCORES_PER_TILE // len(candidates.ids))
    transposed = np.ascontiguousarray(candidates.vectors.T)
    buffer = np.empty((rows_per_tile, len(candidates.ids)))
    for start in range(0, len(queries.ids), rows_per_tile):
        tile = slice(start, start + rows_per_tile)
        vectors = queries.vectors[tile]
        yield tile, np.matmul(vectors, transposed, out=buffer[: len(vectors)])


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on the k-th highest score in each row.

    Uses the k-th highest of the column group maxima, which is far cheaper to compute than the
    exact k-th highest score.
    """
    num_rows, num_cols = scores.shape
    if num_cols <= k:
        return np.full(num_rows, -np.inf)
    num_groups = min(num_cols, 24 * k)
    maxima = (
        scores[:, : num_cols - num_cols % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    return np.partition(maxima, num_groups - k, axis=1)[:, num_groups - k]


def _locate_excluded_cells(
    queries: FactorBlock, candidates: FactorBlock
) -> tuple[np.ndarray, np.ndarray]:
    if queries.excluded is None:
        return np.empty(0, int), np.empty(0, int)
    rows = np.repeat(np.arange(len(queries.ids)), list_lengths(queries.excluded))
    return rows, np.searchsorted(candidates.ids, flatten_lists(queries.excluded))


def _summarize_block_scores(
    queries: FactorBlock, candidates: FactorBlock
) -> pa.RecordBatch:
    min_scores, max_scores = np.empty((2, len(queries.ids)))
    for tile, scores in _score_tiles(queries, candidates):
        min_scores[tile], max_scores[tile] = scores.min(axis=1), scores.max(axis=1)
    return pa.record_batch(
        {
            "keys": queries.ids,
            "scored": np.full(len(queries.ids), len(candidates.ids)),
            "min_score": min_scores + 0.0,
            "max_score": max_scores + 0.0,
            "total": queries.vectors @ candidates.vectors.sum(axis=0) + 0.0,
        }
    )
