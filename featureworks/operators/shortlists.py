"""Approximate top-k search that scores each query only against its cluster's shortlist.

Queries are clustered by cosine similarity. A cluster's shortlist holds the candidates with the
highest upper confidence bound (UCB): their mean score in the cluster plus a multiple of the
standard deviation. Shortlists are stored as a table and cogrouped with their queries, so the
algorithm and its result are the same at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from featureworks.functions.hashing import DEFAULT_SEED, shuffle_key
from featureworks.operators.factors import FACTOR_SCHEMA, FactorBlock, FactorTable
from featureworks.operators.top_k import (
    RANKING_SCHEMA,
    DEFAULT_TOP_K,
    best_in_block,
    top_k,
)
from featureworks.runtime.arrays import to_matrix
from featureworks.runtime.limits import BROADCAST_BYTES
from featureworks.runtime.parallel import get_shuffle_partitions
from featureworks.runtime.scratch import ScratchTable, temporary_table
from featureworks.runtime.session import create_small_df

_MAX_CLUSTERS = 1024
_KMEANS_ITERATIONS = 5

# A candidate's UCB for a cluster is its mean score there plus this many standard deviations.
_STDDEV_MULTIPLIER = 2.5

# Initial shortlist size as a multiple of k, and its growth factor while recall is below target.
_FIRST_LENGTH, _GROWTH = 24, 4

# Unit vectors are scaled by this and rounded to integers, so their sums are order-independent.
_QUANTIZATION_SCALE = 1024


class Clusters(NamedTuple):
    """Unit-length centroids, per-cluster query counts and means, and the within-cluster scatter.

    An extra final cluster holds the zero vectors and has no entry in ``centres``.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    scatter: np.ndarray


class ApproximateTopKResult(NamedTuple):
    """Ranked lists and the number of candidates scored per query to produce them."""

    lists: DataFrame
    scored: int


def approximate_top_k(
    queries: FactorTable,
    candidates: FactorTable,
    k: int = DEFAULT_TOP_K,
    recall: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> ApproximateTopKResult:
    """Approximate :func:`top_k`, matching roughly a fraction ``recall`` of the exact results.

    Every query gets a full list with exact scores. Shortlists grow until their first half supplies
    a fraction ``recall`` of all results, so poorly clustered vectors get longer shortlists rather
    than worse results. Zero vectors tie on every candidate and get the lowest IDs.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must lie above 0 and not above 1, unlike {recall}")
    if not (queries.rows and candidates.rows):
        return ApproximateTopKResult(
            create_small_df(queries.table.sparkSession, [], RANKING_SCHEMA), 0
        )
    if queries.length != candidates.length:
        raise ValueError(
            f"cannot score vectors of length {queries.length} and {candidates.length}"
        )

    # Among duplicate vectors only the k lowest IDs can rank; the rest would waste shortlist slots.
    duplicate_rank = row_number().over(Window.partitionBy("features").orderBy("id"))
    eligible_df = candidates.table.withColumn("copy_no", duplicate_rank).where(
        col("copy_no") <= k
    )
    with temporary_table(eligible_df) as materialized_df:
        return _search(
            queries,
            fit_spherical_kmeans(queries, seed),
            FactorTable(materialized_df),
            k,
            recall,
        )


def _search(
    queries: FactorTable,
    clusters: Clusters,
    candidates: FactorTable,
    k: int,
    recall: float,
) -> ApproximateTopKResult:
    shortlist_size = min(_FIRST_LENGTH * k, candidates.rows)
    num_scored = 0
    while True:
        with temporary_table(
            _build_shortlists(clusters, candidates, shortlist_size)
        ) as shortlists:
            shortlist_vectors = candidates.attach(shortlists, "id", "features")
            rankings = ScratchTable.of(
                _rank_shortlists(
                    queries, clusters, shortlist_vectors, shortlist_size, k
                )
            )
        num_scored += shortlist_size
        estimated_recall = avg((2 * col("place") <= shortlist_size).cast("int"))
        if (
            shortlist_size == candidates.rows
            or rankings.rows.agg(estimated_recall).first()[0] >= recall
        ):
            return ApproximateTopKResult(rankings.rows.drop("place"), num_scored)
        rankings.free()
        shortlist_size = min(_GROWTH * shortlist_size, candidates.rows)


def fit_spherical_kmeans(queries: FactorTable, seed: int = DEFAULT_SEED) -> Clusters:
    """Fit spherical k-means on all queries, running one aggregation job per iteration."""
    num_clusters = min(_MAX_CLUSTERS, math.ceil(math.sqrt(queries.rows)))
    initial_centroids = queries.table.orderBy(shuffle_key(col("id"), seed=seed)).limit(
        num_clusters
    )
    sums = FactorBlock.of(initial_centroids.toArrow(), queries.length).vectors
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _normalize(sums[:num_clusters])
        sizes, sums, gram = _sum_by_cluster(queries, centroids)
    means = sums / np.maximum(sizes, 1)[:, None]
    scatter = (gram - sums.T @ means) / max(sizes[:-1].sum(), 1)
    return Clusters(centroids, sizes, means, scatter)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros(vectors.shape), where=norms > 0)


def _quantize(vectors: np.ndarray) -> np.ndarray:
    return np.rint(_normalize(vectors) * _QUANTIZATION_SCALE)


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    cluster_ids = (_quantize(vectors) @ _quantize(centroids).T).argmax(axis=1)
    return np.where(vectors.any(axis=1), cluster_ids, len(centroids))


def _sum_by_cluster(
    queries: FactorTable, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-cluster counts and sums of the unit vectors, and their overall Gram matrix."""
    num_clusters = len(centroids) + 1
    dim = queries.length

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(num_clusters)
        sums = np.zeros((num_clusters, dim))
        gram = np.zeros((dim,) * 2)
        for batch in batches:
            vectors = to_matrix(batch["features"], dim)
            quantized = _quantize(vectors)
            cluster_ids = _assign_clusters(vectors, centroids)
            sizes += np.bincount(cluster_ids, minlength=num_clusters)
            np.add.at(sums, cluster_ids, quantized)
            gram += quantized.T @ quantized
        totals = np.concatenate([sizes, sums.ravel(), gram.ravel()]).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})

    partial_sums = queries.table.mapInArrow(
        aggregate_partition, "cell long, total long"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    sizes, sums, gram = np.split(
        totals["total"].to_numpy(), [num_clusters, num_clusters * (dim + 1)]
    )
    return (
        sizes,
        sums.reshape(num_clusters, dim) / _QUANTIZATION_SCALE,
        gram.reshape(dim, dim) / _QUANTIZATION_SCALE**2,
    )


def _build_shortlists(
    clusters: Clusters, candidates: FactorTable, shortlist_size: int
) -> DataFrame:
    """Return each cluster's top candidates by UCB as ``cluster``, ``place`` and ``id``.

    Appending the standard deviation to each candidate vector makes the UCB a dot product.
    """
    scatter, dim = clusters.scatter, candidates.length

    def append_stddev(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, _ in (FactorBlock.of(batch, dim) for batch in batches):
            variance = (np.einsum("ci,ij->cj", vectors, scatter) * vectors).sum(axis=1)
            yield FactorBlock(
                ids, np.column_stack([vectors, np.sqrt(np.abs(variance))])
            ).to_arrow()

    stddev_weights = np.append(np.full(len(clusters.centres), _STDDEV_MULTIPLIER), 0.0)
    cluster_queries = FactorBlock(
        np.arange(len(stddev_weights)),
        np.column_stack([clusters.means, stddev_weights]),
    )
    augmented_df = candidates.table.mapInArrow(append_stddev, FACTOR_SCHEMA)
    top_candidates = top_k(
        FactorTable.from_block(augmented_df.sparkSession, cluster_queries),
        FactorTable(augmented_df, shape=(candidates.rows, dim + 1)),
        shortlist_size,
    )
    return top_candidates.drop("score").toDF("cluster", "place", "id")


def _rank_shortlists(
    queries: FactorTable,
    clusters: Clusters,
    shortlists: DataFrame,
    shortlist_size: int,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates, with their shortlist position as ``place``.

    Large clusters are salted and long shortlists are sharded to bound the input of each task.
    """
    spark = shortlists.sparkSession
    dim = queries.length
    centroids = clusters.centres
    rows_per_block = max(1, BROADCAST_BYTES.of(spark) // ((dim + 1) * 8))
    num_salts = lit((clusters.sizes // rows_per_block + 1).tolist())[col("cluster")]
    num_shards = math.ceil(shortlist_size / rows_per_block)

    def predict_clusters(vectors: pa.Array) -> pa.Array:
        return pa.array(_assign_clusters(to_matrix(vectors, dim), centroids))

    def rank_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (len(query_table) and len(candidate_table)):
            return pa.table({})
        candidate_table = candidate_table.sort_by("id")
        shortlist = FactorBlock.of(candidate_table, dim)
        top_candidates = pa.table(
            best_in_block(FactorBlock.of(query_table, dim), shortlist, k)
        )
        positions = candidate_table["place"].take(
            shortlist.ids.searchsorted(top_candidates["indices"])
        )
        return top_candidates.append_column("place", positions)

    query_df = (
        queries.table.withColumn(
            "cluster", arrow_udf(predict_clusters, "long")("features")
        )
        .withColumn("salt", pmod(xxhash64("id"), num_salts).cast("int"))
        .withColumn("cut", explode(sequence(lit(0), lit(num_shards - 1))))
    )
    candidate_df = shortlists.withColumn("cut", col("place") % num_shards)
    candidate_df = candidate_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts.cast("int") - 1))
    )
    group_keys = ("cluster", "salt", "cut")
    partitioned_dfs = (
        df.repartition(get_shuffle_partitions(spark), *group_keys)
        for df in (query_df, candidate_df)
    )
    left, right = (df.groupBy(*group_keys) for df in partitioned_dfs)
    rankings = left.cogroup(right).applyInArrow(
        rank_group, f"{RANKING_SCHEMA}, place int"
    )
    if num_shards == 1:
        return rankings
    score_window = Window.partitionBy("keys").orderBy(desc("score"), "indices")
    return rankings.withColumn("rank", row_number().over(score_window)).where(
        col("rank") <= k
    )
