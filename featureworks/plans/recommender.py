"""Training, refinement and hyperparameter tuning for the matrix factorization recommender.

Factors are stored as the Parquet tables ``user_factors`` and ``item_factors``, each with the
original ``id`` and its ``features``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from featureworks.functions.hashing import DEFAULT_SEED
from featureworks.models.factorization import (
    PREDICTION_SETTINGS,
    RANKING_SETTINGS,
    Factorizer,
    FactorSettings,
    filter_known_items,
)
from featureworks.models.reports import rmse
from featureworks.operators.factors import FACTOR_SCHEMA, FactorTable
from featureworks.operators.interactions import ColumnRoles, average_cells
from featureworks.operators.splits import (
    TRAIN_FRACTION,
    separate_train_eval,
    split_and_write,
)
from featureworks.operators.top_k import DEFAULT_TOP_K, score_cells, top_k
from featureworks.plans.search import LOG, TRIALS, Range, best_trial, draw_trials
from featureworks.runtime.files import Location
from featureworks.runtime.parallel import run_concurrently
from featureworks.runtime.scratch import ScratchTable, materialize, new_scratch_path
from featureworks.runtime.session import create_small_df
from featureworks.sources.publish import VersionedOutput, publish_table

RECOMMENDATIONS = "recommendations"
REPORT = "report.json"

_HISTORY_FILE = "history.json"
_FACTOR_TABLES = ("user_factors", "item_factors")
_SWEEP_SCHEMA = "sweep int, loss double, rmse double"
_TRIAL_SCHEMA = "trial int, vector_length int, penalty double, eval_pairs long, rmse double, is_best boolean"


class Factors(NamedTuple):
    """User and item factor tables."""

    users: FactorTable
    items: FactorTable

    def save(self, folder: Location) -> Factors:
        """Write both tables into ``folder`` and return the stored copy."""
        writes = (
            partial(factors.table.write.parquet, (folder / name).path)
            for factors, name in zip(self, _FACTOR_TABLES)
        )
        run_concurrently(folder.spark, *writes)
        return self.load(folder)

    @classmethod
    def load(cls, folder: Location) -> Factors:
        """Load the factors stored in ``folder``."""
        paths = ((folder / name).path for name in _FACTOR_TABLES)
        reader = folder.spark.read.schema(FACTOR_SCHEMA)
        return cls(*(FactorTable(reader.parquet(path)) for path in paths))

    def score_known(self, cells: DataFrame) -> DataFrame:
        """Add a ``score`` to each cell, dropping cells whose user or item has no vector."""
        return score_cells(cells, *self).where(col("score").isNotNull())


def split_cells(
    ratings: DataFrame,
    roles: ColumnRoles,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Average the ratings per user and item, then split them into training and held-out sets."""
    cells = average_cells(roles.rated_cells(ratings)).drop("count")
    path = new_scratch_path(ratings.sparkSession, "cells")
    return separate_train_eval(
        split_and_write(cells, path, ["keys", "indices"], train_share, seed)
    )


def factorize(
    train_df: DataFrame, output_dir: str, settings: FactorSettings = PREDICTION_SETTINGS
) -> Factors:
    """Fit factors on distinct cells and publish them under ``output_dir``."""
    fitted = Factorizer(train_df).fit(settings)
    factors = Factors(fitted.users, fitted.items)
    folder = VersionedOutput(train_df.sparkSession, output_dir).publish(factors.save)
    return Factors.load(folder)


def train_recommender(
    ratings: DataFrame,
    roles: ColumnRoles,
    output_dir: str,
    settings: FactorSettings = RANKING_SETTINGS,
    k: int = DEFAULT_TOP_K,
    train_share: float = TRAIN_FRACTION,
) -> Location:
    """Publish fitted factors, ``k`` recommendations per user and a report; return their directory.

    The report counts skipped rows, training cells, held-out cells, and hits (held-out cells that
    were recommended).
    """
    spark = ratings.sparkSession
    (train_df, held_out_df), skipped_count = run_concurrently(
        spark,
        partial(split_cells, ratings, roles, train_share, settings.seed),
        ratings.where(~roles.is_rated()).count,
    )
    factorizer = Factorizer(train_df)
    fitted = factorizer.fit(settings)

    def write(staging: Location) -> None:
        factors = Factors(fitted.users, fitted.items).save(staging)
        top_k_df = materialize(top_k(*factors, k), (staging / RECOMMENDATIONS).path)
        joined_df = held_out_df.join(top_k_df, ["keys", "indices"], "left")
        held_out_count, hit_count = joined_df.agg(count("*"), count("rank")).first()
        (staging / REPORT).write_json(
            {
                "settings": asdict(settings),
                "skipped_rows": skipped_count,
                "training_cells": factorizer.cell_count,
                "held_out_cells": held_out_count,
                "held_out_hits": hit_count,
            }
        )

    return VersionedOutput(spark, output_dir).publish(write)


def refine_factors(
    cells: DataFrame,
    items: FactorTable,
    job_dir: str,
    settings: FactorSettings,
    stop_after: int | None = None,
) -> DataFrame:
    """Warm-start from ``items``, train on their distinct cells, and return loss and RMSE per sweep.

    Every sweep is published under ``checkpoints``, and a rerun resumes from the latest checkpoint.
    The factors from the final sweep are published under ``factors``.
    """
    spark = cells.sparkSession
    checkpoints, final_output = (
        VersionedOutput(spark, f"{job_dir}/{n}") for n in ("checkpoints", "factors")
    )
    factorizer = Factorizer(materialize(filter_known_items(cells, items)))
    if checkpoints.stamps():
        checkpoint = checkpoints.newest()
        items = Factors.load(checkpoint).items
        history = (checkpoint / _HISTORY_FILE).read_json()
    else:
        items, history = factorizer.own_items(items), []

    # Each checkpoint is written while the next sweep runs.
    pending_writes: list[Callable[[], Location]] = []
    scratch_tables: tuple[ScratchTable, ...] = ()
    last_sweep = (
        settings.sweeps if stop_after is None else min(stop_after, settings.sweeps)
    )
    while factorizer.cell_count and len(history) < last_sweep:
        sweep, *_ = run_concurrently(
            spark, partial(factorizer.sweep, items, settings), *pending_writes
        )
        for table in scratch_tables:
            table.free()
        scratch_tables = sweep.stored
        items = sweep.items
        history = [*history, (len(history) + 1, sweep.loss, sweep.rmse)]
        pending_writes = [
            partial(_publish_sweep, checkpoints, Factors(sweep.users, items), history)
        ]
    run_concurrently(spark, *pending_writes)
    if len(history) >= settings.sweeps and not final_output.stamps():
        _publish_sweep(final_output, Factors.load(checkpoints.newest()), history)
    return create_small_df(spark, history, _SWEEP_SCHEMA)


def _publish_sweep(
    versions: VersionedOutput, factors: Factors, history: list[tuple]
) -> Location:
    def write(staging: Location) -> None:
        factors.save(staging)
        (staging / _HISTORY_FILE).write_json(history)

    return versions.publish(write)


@dataclass(frozen=True)
class FactorSearch:
    """Search space, trial count and parallelism for tuning :class:`FactorSettings`."""

    vector_length: Range = Range(4, 16, LOG)
    penalty: Range = Range(1.0, 12.0, LOG)
    trials: int = TRIALS
    parallel_trials: int = TRIALS


def tune_recommender(
    train_df: DataFrame,
    held_out_df: DataFrame,
    job_dir: str,
    search: FactorSearch,
    settings: FactorSettings = PREDICTION_SETTINGS,
) -> DataFrame:
    """Evaluate trials by held-out RMSE, and publish ``trials`` and the best trial's ``factors``."""
    spark = train_df.sparkSession
    factorizer = Factorizer(train_df)
    search_space = {"vector_length": search.vector_length, "penalty": search.penalty}
    trial_params = draw_trials(search_space, search.trials)

    def run_trial(params: dict[str, float]) -> tuple[Factors, int, float | None]:
        fitted = factorizer.fit(replace(settings, **params))
        factors = Factors(FactorTable(materialize(fitted.users.table)), fitted.items)
        scored_df = factors.score_known(held_out_df)
        return (
            factors,
            *scored_df.agg(count("*"), rmse(col("values"), col("score"))).first(),
        )

    runs = (partial(run_trial, params) for params in trial_params)
    factors, pair_counts, rmses = zip(
        *run_concurrently(spark, *runs, at_once=search.parallel_trials)
    )
    best = best_trial(rmses)
    if best is not None:
        VersionedOutput(spark, f"{job_dir}/factors").publish(factors[best].save)
    trials = [
        (i + 1, *params.values(), pair_counts[i], rmses[i], i == best)
        for i, params in enumerate(trial_params)
    ]
    return publish_table(
        create_small_df(spark, trials, _TRIAL_SCHEMA), f"{job_dir}/trials"
    )
