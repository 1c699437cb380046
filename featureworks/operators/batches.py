"""Training schedules as DataFrames: batching, epochs, shuffling and step limits.

A schedule assigns rows to training steps. It depends only on the sort keys and the seed, never on
the partitioning or physical order of the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from featureworks.functions.columns import column
from featureworks.functions.hashing import DEFAULT_SEED, shuffle_key
from featureworks.operators.positions import add_row_numbers_by_hash, add_row_numbers

BATCH_SIZE = 100
EPOCHS = 10
TRAIN_STEPS = 1000
EVAL_STEPS = 100


def assign_batches(
    df: DataFrame, keys: Sequence[str], size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``position`` and ``batch_no`` in key order, keeping any final partial batch."""
    return add_row_numbers(df, [*map(column, keys)]).withColumn(
        "batch_no", _batch_no(size)
    )


def first_batches(
    df: DataFrame, keys: Sequence[str], num_batches: int, size: int = BATCH_SIZE
) -> DataFrame:
    """Return the first ``num_batches`` batches of :func:`assign_batches`; they must fit in one task.

    Each task keeps only its top rows, which avoids a full sort and shuffle.
    """
    sort_cols = [*map(column, keys)]
    position = row_number().over(Window.orderBy(*sort_cols)).cast("long") - 1
    numbered_df = (
        df.orderBy(*sort_cols)
        .limit(num_batches * size)
        .withColumn("position", position)
    )
    return numbered_df.withColumn("batch_no", _batch_no(size))


def pack_batches(batched_df: DataFrame, by: Sequence[str] = ("batch_no",)) -> DataFrame:
    """Return one row per batch, collecting each column into an array ordered by ``position``."""
    value_cols = [name for name in batched_df.columns if name not in ("position", *by)]
    sorted_rows = sort_array(collect_list(struct("position", *map(column, value_cols))))
    return (
        batched_df.groupBy(*by)
        .agg(sorted_rows.alias("members"))
        .select(
            *by,
            F.size("members").alias("n_rows"),
            *(col("members")[name].alias(name) for name in value_cols),
        )
    )


def describe_batches(batched_df: DataFrame, key: str) -> DataFrame:
    """Return each batch's row count, minimum key (``first_id``) and maximum key (``last_id``)."""
    return batched_df.groupBy("batch_no").agg(
        count("*").cast("int").alias("n_rows"),
        F.min(column(key)).alias("first_id"),
        F.max(column(key)).alias("last_id"),
    )


def repeat_batches(
    batched_df: DataFrame, epochs: int = EPOCHS, max_steps: int | None = None
) -> DataFrame:
    """Repeat the rows or batches for each ``epoch`` and add the global ``step``.

    The schedule stops early if it reaches ``max_steps`` batches. Epochs beyond that limit are
    never generated.
    """
    steps_per_epoch = _count_batches(batched_df)
    if max_steps is not None:
        batched_df = batched_df.where(col("batch_no") < max_steps)
        epochs = min(epochs, max_steps // steps_per_epoch + 1)
    step = _epoch_start_step(steps_per_epoch) + col("batch_no")
    repeated_df = _explode_epochs(batched_df, epochs).withColumn("step", step)
    return (
        repeated_df if max_steps is None else repeated_df.where(col("step") < max_steps)
    )


def shuffle_rows(
    df: DataFrame,
    keys: Sequence[str],
    epochs: int = EPOCHS,
    size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reshuffle all rows for each ``epoch``, then add ``position`` and ``batch_no``."""
    key_cols = [*map(column, keys)]
    sort_hash = shuffle_key(col("epoch"), *key_cols, seed=seed)
    numbered_df = add_row_numbers_by_hash(
        _explode_epochs(df, epochs), sort_hash, key_cols, ["epoch"]
    )
    return numbered_df.withColumn("batch_no", _batch_no(size))


def shuffle_whole_batches(
    batches_df: DataFrame, epochs: int = EPOCHS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reshuffle the batch order for each ``epoch`` and add ``step``. Expects one row per batch."""
    sort_hash = shuffle_key(col("epoch"), col("batch_no"), seed=seed)
    repeated_df = _explode_epochs(batches_df, epochs)
    shuffled_df = add_row_numbers_by_hash(
        repeated_df, sort_hash, ["batch_no"], ["epoch"], "step"
    )
    return shuffled_df.withColumn(
        "step", _epoch_start_step(_count_batches(batches_df)) + col("step")
    )


@dataclass(frozen=True)
class Schedule:
    """A training schedule defined by batch size, epoch count, step limit and seed."""

    batch_size: int = BATCH_SIZE
    epochs: int = EPOCHS
    max_steps: int | None = None
    seed: int = DEFAULT_SEED

    def feed(
        self, df: DataFrame, shuffle: Literal["rows", "batches"] | None = None
    ) -> DataFrame:
        """Return one packed batch per ``step``, with its ``epoch``. Rows need no key and may repeat.

        Each epoch includes every row once. Before shuffling, rows are ordered by content hash.
        """
        input_cols = [*map(column, df.columns)]
        numbered_df = add_row_numbers(
            df, [shuffle_key(*input_cols, seed=self.seed), *input_cols]
        )
        if shuffle == "rows":
            keyed_df = numbered_df.withColumnRenamed("position", "_row")
            shuffled_df = shuffle_rows(
                keyed_df, ["_row"], self.epochs, self.batch_size, self.seed
            )
            step = _epoch_start_step(
                math.ceil(numbered_df.count() / self.batch_size)
            ) + col("batch_no")
            steps_df = pack_batches(
                shuffled_df.withColumn("step", step), by=["epoch", "step"]
            )
        else:
            batches_df = pack_batches(
                numbered_df.withColumn("batch_no", _batch_no(self.batch_size))
            )
            if shuffle:
                steps_df = shuffle_whole_batches(batches_df, self.epochs, self.seed)
            else:
                steps_df = repeat_batches(batches_df, self.epochs, self.max_steps)
        if self.max_steps is not None:
            steps_df = steps_df.where(col("step") < self.max_steps)
        return steps_df.select("step", "epoch", "n_rows", *input_cols)


def _count_batches(batched_df: DataFrame) -> int:
    return (batched_df.agg(F.max("batch_no")).first()[0] or 0) + 1


def _epoch_start_step(steps_per_epoch: int) -> Column:
    return col("epoch").cast("long") * steps_per_epoch


def _batch_no(size: int) -> Column:
    if size < 1:
        raise ValueError(f"a batch needs at least one row, not {size}")
    return expr(f"position div {size:d}")


def _explode_epochs(df: DataFrame, epochs: int) -> DataFrame:
    if epochs < 1:
        raise ValueError(f"a schedule needs at least one epoch, not {epochs}")
    return df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
