"""Factor vector tables and blockwise scoring of queries against candidates.

Scoring every query against every candidate is a matrix product that is never materialized as rows.
Each task multiplies a query block by a candidate block and emits only the reduced result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from featureworks.functions.columns import column
from featureworks.operators.skew import join_lookup
from featureworks.runtime.arrays import ArrowColumn, from_matrix, rebatch, to_matrix
from featureworks.runtime.limits import BROADCAST_BYTES
from featureworks.runtime.session import create_small_df

FACTOR_SCHEMA = "id long, features array<double>"

# Tables with fewer rows per core than this are repartitioned evenly before scoring.
_REBALANCE_ROWS = 1_000_000


class FactorBlock(NamedTuple):
    """A block of vectors sorted by id, with optional excluded candidate ids for each query."""

    ids: np.ndarray
    vectors: np.ndarray
    excluded: ArrowColumn | None = None

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dim: int) -> FactorBlock:
        """Build a block from Arrow data with ``id``, ``features`` and optionally ``excluded``."""
        batch = batch.sort_by("id")
        excluded = batch["excluded"] if "excluded" in batch.schema.names else None
        return cls(batch["id"].to_numpy(), to_matrix(batch["features"], dim), excluded)

    def to_arrow(self) -> pa.RecordBatch:
        """Convert the block to a record batch with ``id`` and ``features`` columns."""
        return pa.record_batch({"id": self.ids, "features": from_matrix(self.vectors)})


class FactorTable:
    """A table of equal-length ``features`` vectors keyed by a unique 64-bit ``id``."""

    def __init__(
        self, df: DataFrame, id_col: str = "id", shape: tuple[int, int] | None = None
    ):
        self.table = df.select(column(id_col).cast("long").alias("id"), "features")
        self._known_shape = shape

    @classmethod
    def from_block(cls, spark: SparkSession, block: FactorBlock) -> FactorTable:
        """Create a factor table from an in-memory block."""
        if len(block.ids):
            df = spark.createDataFrame(pa.table(block.to_arrow())).coalesce(1)
        else:
            df = create_small_df(spark, [], FACTOR_SCHEMA)
        factors = cls(df, shape=block.vectors.shape)
        factors.only_block = block
        return factors

    @cached_property
    def shape(self) -> tuple[int, int]:
        """The number of vectors and their length, computed once and cached."""
        if self._known_shape:
            return self._known_shape
        dim = size("features")
        num_rows, min_dim, max_dim = self.table.agg(
            count("*"), F.min(dim), F.max(dim)
        ).first()
        if min_dim != max_dim:
            raise ValueError(
                f"vectors must be equally long, not {min_dim} to {max_dim}"
            )
        return num_rows, max_dim or 0

    @property
    def rows(self) -> int:
        """The number of vectors."""
        return self.shape[0]

    @property
    def length(self) -> int:
        """The length of each vector."""
        return self.shape[1]

    @property
    def bytes(self) -> int:
        """The size in bytes of all ids and double-precision vectors."""
        return self.rows * (self.length + 1) * 8

    @property
    def blocks(self) -> int:
        """How many blocks of at most the broadcast limit the table makes."""
        return max(
            1, math.ceil(self.bytes / BROADCAST_BYTES.of(self.table.sparkSession))
        )

    @cached_property
    def only_block(self) -> FactorBlock:
        """The whole table in memory. An error unless it is within the broadcast limit."""
        if self.blocks > 1:
            raise ValueError(
                f"{self.bytes} bytes of vectors are beyond the broadcast limit"
            )
        return FactorBlock.of(self.table.toArrow(), self.length)

    @cached_property
    def broadcast(self) -> Broadcast:
        """A cached broadcast variable containing the fields of :attr:`only_block`."""
        return self.table.sparkSession.sparkContext.broadcast(tuple(self.only_block))

    def named(self, id_col: str, features_col: str = "features") -> DataFrame:
        """Return the table with its columns renamed to ``id_col`` and ``features_col``."""
        return self.table.toDF(id_col, features_col)

    def attach(self, df: DataFrame, join_key: str, output_col: str) -> DataFrame:
        """Join the vectors to ``df`` on ``join_key`` as ``output_col``; unmatched rows get null."""
        return join_lookup(df, self.named(join_key, output_col), join_key, self.bytes)


class ReducedScores(NamedTuple):
    """Kernel output for all blocks. Unless ``final``, queries have partial results per block."""

    rows: DataFrame
    final: bool


Kernel = Callable[[FactorBlock, FactorBlock], pa.RecordBatch]


def reduce_scores(
    queries: FactorTable,
    candidates: FactorTable,
    kernel: Kernel,
    schema: str,
    exclusions_df: DataFrame | None = None,
) -> ReducedScores:
    """Apply ``kernel`` to block pairs that cover each query-candidate pair exactly once.

    The smaller table is broadcast if it is within the limit, so the other is scored map-side.
    Otherwise both are split into blocks and cogrouped in a shuffle. ``exclusions_df`` pairs query
    ids (``keys``) with candidate ids (``indices``) and is passed to the kernel in the query block.
    """
    if not (queries.rows and candidates.rows):
        return ReducedScores(
            create_small_df(queries.table.sparkSession, [], schema), final=True
        )
    if queries.length != candidates.length:
        raise ValueError(
            f"cannot score vectors of length {queries.length} and {candidates.length}"
        )
    if queries.blocks == 1 and queries.rows < candidates.rows and exclusions_df is None:
        return ReducedScores(
            _broadcast_queries(queries, candidates, kernel, schema), final=False
        )
    if candidates.blocks == 1:
        scored_df = broadcast_candidates(
            queries, candidates, kernel, schema, exclusions_df
        )
        return ReducedScores(scored_df, final=True)
    return ReducedScores(
        _shuffle_blocks(queries, candidates, kernel, schema, exclusions_df), final=False
    )


def broadcast_candidates(
    queries: FactorTable,
    candidates: FactorTable,
    kernel: Kernel,
    schema: str,
    exclusions_df: DataFrame | None = None,
) -> DataFrame:
    """Broadcast the candidates, which must fit in one block, and run ``kernel`` per query block."""
    broadcast_block = candidates.broadcast
    dim = queries.length
    queries_df = queries.table
    if exclusions_df is not None:
        exclusion_lists_df = _group_exclusions_by_block(exclusions_df, candidates).drop(
            "candidate_block"
        )
        queries_df = queries_df.join(exclusion_lists_df, "id", "left")

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield kernel(
                FactorBlock.of(batch, dim), FactorBlock(*broadcast_block.value)
            )

    return _rebalance(queries_df, queries.rows).mapInArrow(score_partition, schema)


def _broadcast_queries(
    queries: FactorTable, candidates: FactorTable, kernel: Kernel, schema: str
) -> DataFrame:
    broadcast_block = queries.broadcast
    dim = queries.length
    block_bytes = BROADCAST_BYTES.of(queries.table.sparkSession)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each block emits rows for every query, so use fewer, larger blocks to limit output size.
        for batch in rebatch(batches, block_bytes):
            yield kernel(
                FactorBlock(*broadcast_block.value), FactorBlock.of(batch, dim)
            )

    return _rebalance(candidates.table, candidates.rows).mapInArrow(
        score_partition, schema
    )


def _shuffle_blocks(
    queries: FactorTable,
    candidates: FactorTable,
    kernel: Kernel,
    schema: str,
    exclusions_df: DataFrame | None,
) -> DataFrame:
    dim = queries.length
    queries_df = queries.named("id").withColumns(
        {
            "query_block": _block_id("id", queries),
            "candidate_block": _explode_block_ids(candidates),
        }
    )
    candidates_df = candidates.named("id").withColumns(
        {
            "candidate_block": _block_id("id", candidates),
            "query_block": _explode_block_ids(queries),
        }
    )
    if exclusions_df is not None:
        queries_df = queries_df.join(
            _group_exclusions_by_block(exclusions_df, candidates),
            ["id", "candidate_block"],
            "left",
        )

    def score_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not (len(query_rows) and len(candidate_rows)):
            return pa.table({})
        return pa.table(
            kernel(FactorBlock.of(query_rows, dim), FactorBlock.of(candidate_rows, dim))
        )

    block_keys = ["query_block", "candidate_block"]
    return (
        queries_df.groupBy(block_keys)
        .cogroup(candidates_df.groupBy(block_keys))
        .applyInArrow(score_block_pair, schema)
    )


def _block_id(id_col: str, factors: FactorTable) -> Column:
    return pmod(xxhash64(id_col), lit(factors.blocks)).cast("int")


def _explode_block_ids(factors: FactorTable) -> Column:
    return explode(sequence(lit(0), lit(factors.blocks - 1)))


def _group_exclusions_by_block(
    exclusions_df: DataFrame, candidates: FactorTable
) -> DataFrame:
    """Group each query's exclusions by candidate block. List size is bounded by the block size."""
    pairs_df = exclusions_df.select(
        col("keys").alias("id"), col("indices").cast("long")
    )
    matched_df = candidates.attach(pairs_df, "indices", "vector").where(
        col("vector").isNotNull()
    )
    return matched_df.groupBy(
        "id", _block_id("indices", candidates).alias("candidate_block")
    ).agg(collect_set("indices").alias("excluded"))


def _rebalance(df: DataFrame, num_rows: int) -> DataFrame:
    """Repartition small inputs, since file splits give too few tasks for CPU-heavy scoring."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "id")
        if num_rows < parallelism * _REBALANCE_ROWS
        else df
    )
