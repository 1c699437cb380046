"""ALS half-steps: solve one side of a factorization with the other side fixed.

There are two execution strategies, chosen by the measured size of the item table.

* A small item table is broadcast, and cells are grouped by user once. In each iteration, a task
  solves its users and aggregates their moments per item in the same pass. Neither cells nor user
  vectors are shuffled again, and even the most popular item produces only one row per task.
* For a larger item table, each half-step joins the fixed vectors to the cells and aggregates
  moments, salting hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, collect_list, sort_array, struct

from featureworks.models.normal_equations import (
    MOMENT_SCHEMA,
    RidgeProblem,
    pack_moments,
    segment_moments,
    sum_moments_by_id,
    total_moments,
)
from featureworks.operators.factors import FACTOR_SCHEMA, FactorBlock, FactorTable
from featureworks.operators.skew import SALT_COL, find_hot_keys, add_salt
from featureworks.runtime.arrays import (
    split_batches_by_elements,
    flatten_lists,
    list_lengths,
    to_matrix,
)
from featureworks.runtime.limits import get_max_task_bytes

# Each solved row holds the vector, its squared error, its contribution to the loss, and the sum of
# squared norms of all fixed vectors.
_SOLVED_SCHEMA = f"{FACTOR_SCHEMA}, error double, loss double, fixed_norms double"

# Number of cells whose vectors a task holds in memory at a time.
_BATCH_CELLS = 200_000

# Target bytes of moments per shuffle partition (lane) when solving items.
_LANE_BYTES = 16 << 20


def is_broadcastable(items: FactorTable) -> bool:
    """Return whether the items can be broadcast and all their moments fit in one task's memory."""
    return items.blocks == 1 and _moment_bytes(items) <= get_max_task_bytes(
        items.table.sparkSession
    )


def _moment_bytes(factors: FactorTable) -> int:
    return factors.rows * (factors.length + 1) ** 2 * 8


def group_by_user(cells: DataFrame) -> DataFrame:
    """Group cells into one row per user.

    Cells are distinct, so the array length is bounded by the size of the small item table.
    """
    entries = sort_array(collect_list(struct("indices", "values")))
    grouped = cells.groupBy("keys").agg(entries.alias("entries"))
    return grouped.select("keys", "entries.indices", "entries.values")


class _SolvedUsers(NamedTuple):
    """A batch of updated user vectors, with the user index, item index and value of each cell."""

    users: FactorBlock
    owners: np.ndarray
    positions: np.ndarray
    values: np.ndarray


def _solve_batches(
    batches: Iterator[pa.RecordBatch], items: FactorBlock, problem: RidgeProblem
) -> Iterator[_SolvedUsers]:
    gram = items.vectors.T @ items.vectors
    for batch in split_batches_by_elements(batches, "indices", _BATCH_CELLS):
        lengths = list_lengths(batch["indices"])
        values = flatten_lists(batch["values"])
        item_indices = np.searchsorted(items.ids, flatten_lists(batch["indices"]))
        vectors = problem.solve(
            segment_moments(lengths, items.vectors[item_indices], values), gram
        )
        user_indices = np.repeat(np.arange(len(batch)), lengths)
        yield _SolvedUsers(
            FactorBlock(batch["keys"].to_numpy(), vectors),
            user_indices,
            item_indices,
            values,
        )


def solve_users(
    user_rows: DataFrame, items: FactorTable, problem: RidgeProblem
) -> DataFrame:
    """Solve users against broadcast items, returning ``id``, ``features`` and a ``cells`` count."""
    broadcast_items = items.broadcast

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for solved in _solve_batches(
            batches, FactorBlock(*broadcast_items.value), problem
        ):
            cell_counts = pa.array(np.bincount(solved.owners))
            yield solved.users.to_arrow().append_column("cells", cell_counts)

    return user_rows.mapInArrow(solve, f"{FACTOR_SCHEMA}, cells long")


def solve_users_then_items(
    user_rows: DataFrame,
    items: FactorTable,
    user_problem: RidgeProblem,
    item_problem: RidgeProblem,
) -> DataFrame:
    """Run a full ALS iteration in one pass over the user rows."""
    broadcast_items = items.broadcast
    rank = items.length
    num_partitions = math.ceil(
        user_rows.rdd.getNumPartitions() * _moment_bytes(items) / _LANE_BYTES
    )
    num_partitions = max(1, min(num_partitions, items.rows // 4))

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_block = FactorBlock(*broadcast_items.value)
        sums = np.zeros((len(item_block.ids), rank + 1, rank + 1))
        seen = np.zeros(len(item_block.ids), bool)
        gram = np.zeros((num_partitions, rank + 1, rank + 1))
        for users, user_indices, item_indices, values in _solve_batches(
            batches, item_block, user_problem
        ):
            order = np.argsort(item_indices, kind="stable")
            batch_items, counts = np.unique(item_indices, return_counts=True)
            sums[batch_items] += segment_moments(
                counts, users.vectors[user_indices[order]], values[order]
            )
            seen[batch_items] = True
            gram[:, :-1, :-1] += users.vectors.T @ users.vectors
        # Every partition needs the Gram matrix of all users, so send each one this task's partial
        # sum in a row with a null id.
        yield pack_moments(pa.nulls(num_partitions, pa.int64()), gram).append_column(
            "lane", np.arange(num_partitions)
        )
        item_moments = pack_moments(item_block.ids[seen], sums[seen])
        yield item_moments.append_column("lane", np.flatnonzero(seen) % num_partitions)

    partials = user_rows.mapInArrow(sum_moments, f"{MOMENT_SCHEMA}, lane long")
    partitioned = partials.repartitionById(
        num_partitions, col("lane").cast("int")
    ).drop("lane")
    return _solve_moments(partitioned, item_problem, np.zeros((rank, rank)))


def solve_by_join(
    cells: DataFrame, fixed_factors: FactorTable, problem: RidgeProblem
) -> DataFrame:
    """Solve for ``keys`` by joining the fixed vectors on ``indices``. Supports any table size."""
    rank = fixed_factors.length

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, counts = np.unique(batch["keys"].to_numpy(), return_counts=True)
            vectors = to_matrix(batch["vector"], rank)
            yield pack_moments(
                ids, segment_moments(counts, vectors, batch["values"].to_numpy())
            )

    df = add_salt(
        cells.select("keys", "indices", "values"), "keys", find_hot_keys(cells, "keys")
    )
    df = df.withColumnRenamed(SALT_COL, "share")
    # Join broadcastable vectors after repartitioning to keep the shuffled rows small.
    if fixed_factors.blocks == 1:
        df = fixed_factors.attach(df.repartition("keys", "share"), "indices", "vector")
    else:
        df = fixed_factors.attach(df, "indices", "vector").repartition("keys", "share")
    sorted_df = df.select("keys", "vector", "values").sortWithinPartitions("keys")
    partials = sorted_df.mapInArrow(sum_moments, MOMENT_SCHEMA)
    return _solve_moments(
        partials.repartition("id"), problem, _gram_matrix(fixed_factors)
    )


def _solve_moments(
    partials: DataFrame, problem: RidgeProblem, initial_gram: np.ndarray
) -> DataFrame:
    """Solve each id's vector from partial moments that are partitioned by id.

    Rows with a null id are added to the Gram matrix. They sort first, so the matrix is complete
    before any id is solved.
    """
    rank = len(initial_gram)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = initial_gram.copy()

        def consume_gram_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            num_gram_rows = batch["id"].null_count
            gram[:] += total_moments(batch["moments"][:num_gram_rows], rank)[:-1, :-1]
            return batch.slice(num_gram_rows)

        for ids, moments in sum_moments_by_id(map(consume_gram_rows, batches), rank):
            vectors = problem.solve(moments, gram)
            errors, losses = problem.losses(vectors, moments, gram)
            yield (
                FactorBlock(ids, vectors)
                .to_arrow()
                .append_column("error", errors)
                .append_column("loss", losses)
                .append_column("fixed_norms", np.full(len(ids), gram.trace()))
            )

    return partials.sortWithinPartitions(asc_nulls_first("id")).mapInArrow(
        solve, _SOLVED_SCHEMA
    )


def _gram_matrix(factors: FactorTable) -> np.ndarray:
    """Compute the Gram matrix, the sum of the outer products ``v v'`` over all vectors."""
    rank = factors.length

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            vectors = to_matrix(batch["features"], rank)
            total += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partials = factors.table.select("features").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.bincount(cells["cell"].to_numpy(), cells["value"].to_numpy(), rank * rank)
    return gram.astype(float).reshape(rank, rank)
