"""Weighted alternating least squares with 64-bit ids (Hu, Koren and Volinsky, 2008).

The loss is the squared error over observed cells, plus the down-weighted squared scores of all
unobserved cells, plus L2 regularization. Unobserved cells are never materialized: a Gram matrix
accounts for them. A sweep is one ALS iteration, which solves the user factors with the items fixed,
then the item factors with the users fixed.
See :mod:`featureworks.models.half_sweeps` for the execution strategies.
"""

from __future__ import annotations

import math
import threading
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sequence, transform

from featureworks.functions.hashing import DEFAULT_SEED, shuffle_key
from featureworks.models.half_sweeps import (
    group_by_user,
    is_broadcastable,
    solve_by_join,
    solve_users,
    solve_users_then_items,
)
from featureworks.models.normal_equations import RidgeProblem
from featureworks.operators.factors import FactorBlock, FactorTable
from featureworks.operators.interactions import transpose
from featureworks.runtime.scratch import ScratchTable, materialize

# Maximum cells per task, and the minimum that justifies the overhead of a task.
_TASK_CELLS = (20_000_000, 100_000)


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    Attributes:
        vector_length: Number of latent factors per user and item (the rank).
        penalty: L2 regularization strength.
        unrated_weight: Weight of unobserved cells, which are treated as zeros. Above 0, scores rank
            items by user preference; at 0, they predict the rating.
        biases: Reserve the last two components for a user bias and an item bias. The prediction is
            still the plain dot product.
        sweeps: Number of ALS iterations.
        seed: Random seed for the initial item vectors.
    """

    vector_length: int = 8
    penalty: float = 5.0
    unrated_weight: float = 0.0
    biases: bool = False
    sweeps: int = 6
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.penalty <= 0 or self.sweeps < 1 or not 0 <= self.unrated_weight <= 1:
            raise ValueError(
                f"need a positive penalty and sweeps, and a weight of 0 to 1: {self}"
            )
        if self.vector_length < (3 if self.biases else 1):
            raise ValueError(
                f"vectors of length {self.vector_length} have no room to learn"
            )
        if self.biases and self.unrated_weight:
            raise ValueError(
                "biases are for predicting values, which needs an unrated weight of 0"
            )


# Baseline hyperparameters for ranking and rating prediction.
RANKING_SETTINGS = FactorSettings(unrated_weight=0.2, penalty=10.0)
PREDICTION_SETTINGS = FactorSettings(biases=True, penalty=4.0)


class SweepResult(NamedTuple):
    """The factors after one ALS iteration, with the loss and the RMSE over observed cells."""

    users: FactorTable
    items: FactorTable
    loss: float
    rmse: float
    stored: tuple[ScratchTable, ...] = ()


class Factorizer:
    """ALS solver for one matrix. ``cells`` must be unique on (``keys``, ``indices``).

    The cells are scanned several times, so they should be materialized. An instance is thread-safe
    and can be reused across iterations and settings.
    """

    def __init__(self, cells: DataFrame):
        self._spark = cells.sparkSession
        self.cells = cells.select("keys", "indices", col("values").cast("double"))
        self._items = materialize(
            self.cells.groupBy(col("indices").alias("id")).agg(
                count("*").alias("cells"), F.sum("values").alias("total")
            )
        )
        num_items, num_cells, total = self._items.agg(
            count("*"), F.sum("cells"), F.sum("total")
        ).first()
        self.item_count = num_items
        self.cell_count = num_cells or 0
        self.mean_value = total / num_cells if num_cells else 0.0
        self._user_rows: DataFrame | None = None
        self._lock = threading.Lock()

    def random_items(self, settings: FactorSettings) -> FactorTable:
        """Initialize item vectors with small random values determined by the seed and item id."""
        bias_terms = [1.0, self.mean_value] if settings.biases else []
        noise = transform(
            sequence(lit(1), lit(settings.vector_length - len(bias_terms))),
            lambda dim: shuffle_key(col("id"), dim, seed=settings.seed) / 2.0**63 * 0.2,
        )
        features = concat(noise, lit(bias_terms).cast("array<double>")).alias(
            "features"
        )
        shape = (self.item_count, settings.vector_length)
        return FactorTable(self._items.select("id", features), shape=shape)

    def own_items(self, items: FactorTable) -> FactorTable:
        """Filter ``items`` to those that appear in this matrix."""
        return FactorTable(items.table.join(self._items, "id", "left_semi"))

    def fit(self, settings: FactorSettings) -> SweepResult:
        """Run all ALS iterations, starting from random item vectors."""
        result = self.sweep(self.random_items(settings), settings)
        for _ in range(settings.sweeps - 1):
            result = self.next_sweep(result, settings)
        return result

    def next_sweep(
        self, previous: SweepResult, settings: FactorSettings
    ) -> SweepResult:
        """Run the next iteration, then free the scratch tables held by ``previous``."""
        result = self.sweep(previous.items, settings)
        for table in previous.stored:
            table.free()
        return result

    def sweep(self, items: FactorTable, settings: FactorSettings) -> SweepResult:
        """Run one iteration from ``items``, which must contain exactly the items in this matrix."""
        user_problem, item_problem = self._problems(settings, items.length)
        scratch_tables = ()
        if is_broadcastable(items):
            user_rows = self._rows_by_user()
            users = FactorTable(solve_users(user_rows, items, user_problem))
            solved = solve_users_then_items(
                user_rows, items, user_problem, item_problem
            ).toArrow()
            squared_error, loss = (
                solved[name].to_numpy().sum() for name in ("error", "loss")
            )
            user_norms = solved["fixed_norms"].to_numpy().max(initial=0.0)
            items = FactorTable.from_block(
                self._spark, FactorBlock.of(solved, items.length)
            )
        else:
            user_table = ScratchTable.of(solve_by_join(self.cells, items, user_problem))
            users = FactorTable(user_table.rows)
            item_table = ScratchTable.of(
                solve_by_join(transpose(self.cells), users, item_problem)
            )
            scratch_tables, solved = (user_table, item_table), item_table.rows
            squared_error, loss, user_norms = solved.agg(
                F.sum("error"), F.sum("loss"), F.max("fixed_norms")
            ).first()
            items = FactorTable(solved, shape=items.shape)
        rmse = math.sqrt(max(squared_error, 0.0) / max(self.cell_count, 1))
        return SweepResult(
            users,
            items,
            float(loss + settings.penalty * user_norms),
            rmse,
            scratch_tables,
        )

    def _rows_by_user(self) -> DataFrame:
        with self._lock:
            if self._user_rows is None:
                min_tasks, max_tasks = (
                    math.ceil(self.cell_count / limit) for limit in _TASK_CELLS
                )
                num_partitions = max(
                    2,
                    min_tasks,
                    min(max_tasks, self._spark.sparkContext.defaultParallelism),
                )
                self._user_rows = materialize(
                    group_by_user(self.cells.repartition(num_partitions, "keys"))
                )
            return self._user_rows

    def _problems(
        self, settings: FactorSettings, rank: int
    ) -> tuple[RidgeProblem, RidgeProblem]:
        if not settings.biases:
            return (RidgeProblem(settings.penalty, settings.unrated_weight),) * 2
        item_prior = np.r_[np.zeros(rank - 2), 1.0, self.mean_value]
        return (
            RidgeProblem(settings.penalty, pinned=rank - 1),
            RidgeProblem(settings.penalty, prior=item_prior, pinned=rank - 2),
        )


def filter_known_items(cells: DataFrame, items: FactorTable) -> DataFrame:
    """Return the cells whose item is in ``items``."""
    joined = items.attach(cells, "indices", "_vector")
    return joined.where(col("_vector").isNotNull()).select(cells.columns)


def fold_in(cells: DataFrame, items: FactorTable, penalty: float) -> DataFrame:
    """Solve each user's ridge regression against fixed ``items``.

    Returns the columns ``id``, ``features`` and ``cells``. The input must be unique on
    (``keys``, ``indices``) and contain only items that have a vector.
    """
    if is_broadcastable(items):
        return solve_users(group_by_user(cells), items, RidgeProblem(penalty))
    counts = cells.groupBy(col("keys").alias("id")).agg(count("*").alias("cells"))
    return (
        solve_by_join(cells, items, RidgeProblem(penalty))
        .select("id", "features")
        .join(counts, "id")
    )
