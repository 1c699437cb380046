"""Queries for train/eval splitting and for batch, epoch and step scheduling."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featureworks.functions.numbers import finite_or_null
from featureworks.operators.batches import (
    EVAL_STEPS,
    TRAIN_STEPS,
    assign_batches,
    describe_batches,
    first_batches,
    pack_batches,
    repeat_batches,
    shuffle_rows,
    shuffle_whole_batches,
)
from featureworks.operators.splits import EVAL, TRAIN, split_by_key, split_and_write
from featureworks.queries import shared_sql as sql
from featureworks.queries.tables import table
from featureworks.runtime.parallel import run_concurrently
from featureworks.runtime.scratch import materialize, new_scratch_path
from featureworks.sources.datasets import fill_missing_values, split_label


def train_eval_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 train/eval split of the examples by id hash and return each id's split."""
    examples_df = table(spark, data_dir, "examples")
    return split_and_write(
        examples_df, new_scratch_path(spark, "split"), ["id"]
    ).select("id", "split")


SPLIT_ASSIGNMENTS_SQL = (
    f"SELECT id, if({sql.is_eval('id')}, 'eval', 'train') AS split FROM examples"
)


def split_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random per-row 80/20 train/eval split of the ratings and read both splits back."""
    ratings_df = table(spark, data_dir, "ratings").withColumn(
        "rating", finite_or_null(col("rating"))
    )
    return split_and_write(ratings_df, new_scratch_path(spark, "split"))


def feature_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values and return each example as a features struct and a label for training."""
    return split_label(
        fill_missing_values(table(spark, data_dir, "examples"), non_finite=True),
        "y",
        TRAIN,
    )


_FILLED_SQL = f"""(
    SELECT id, coalesce({sql.finite("y")}, 0) AS y,
           {sql.expand_template("coalesce($::VARCHAR, '') AS $", sql.TEXT_FEATURES)},
           {sql.expand_template(f"coalesce({sql.finite('$')}, 0) AS $", sql.NUMERIC_FEATURES)}
    FROM examples)"""

FEATURES_AND_LABEL_SQL = f"""
SELECT struct_pack(id, {sql.expand_template("$", sql.TEXT_FEATURES + sql.NUMERIC_FEATURES)}) AS features,
       y AS label
FROM {_FILLED_SQL}"""


def batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values and pack the examples into columnar batches of 100, ordered by id."""
    filled_df = fill_missing_values(table(spark, data_dir, "examples"), non_finite=True)
    return pack_batches(assign_batches(filled_df, ["id"]))


_BATCH_NO_SQL = "(row_number() OVER (ORDER BY id) - 1) // 100 AS batch_no"

PACKED_BATCHES_SQL = f"""
SELECT batch_no, count(*)::INTEGER AS n_rows,
       {sql.expand_template("list($ ORDER BY id) AS $", sql.EXAMPLE_COLUMNS)}
FROM (SELECT *, {_BATCH_NO_SQL} FROM {_FILLED_SQL}) GROUP BY batch_no"""


def repeat_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's batch number and training step for each of ten epochs."""
    batched_df = assign_batches(_load_example_ids(spark, data_dir), ["id"])
    return repeat_batches(batched_df).select("epoch", "id", "batch_no", "step")


EPOCH_SCHEDULE_SQL = f"""
SELECT epoch::INTEGER AS epoch, id, batch_no, epoch * (max(batch_no) OVER () + 1) + batch_no AS step
FROM (SELECT id, {_BATCH_NO_SQL} FROM examples), range(10) AS epochs(epoch)"""


def shuffle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's position and batch number for ten epochs, reshuffling every epoch."""
    shuffled_df = shuffle_rows(_load_example_ids(spark, data_dir), ["id"])
    return shuffled_df.select("epoch", "id", "position", "batch_no")


def shuffle_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's training step for ten epochs, shuffling the batch order every epoch."""
    batches_df = describe_batches(
        assign_batches(_load_example_ids(spark, data_dir), ["id"]), "id"
    )
    return shuffle_whole_batches(batches_df).select(
        "epoch", *batches_df.columns, "step"
    )


def limit_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch schedule, limited to 1,000 training steps and 100 evaluation steps."""

    def build_schedule(mode: str, ids_df: DataFrame, max_steps: int) -> DataFrame:
        batches_df = materialize(
            describe_batches(first_batches(ids_df, ["id"], max_steps), "id")
        )
        steps_df = repeat_batches(batches_df, max_steps=max_steps)
        return steps_df.select(
            lit(mode).alias("mode"), "step", "epoch", *batches_df.columns
        )

    train_df, eval_df = split_by_key(_load_example_ids(spark, data_dir), ["id"])
    schedules = run_concurrently(
        spark,
        partial(build_schedule, TRAIN, train_df, TRAIN_STEPS),
        partial(build_schedule, EVAL, eval_df, EVAL_STEPS),
    )
    return reduce(DataFrame.union, schedules)


BUDGETED_STEPS_SQL = f"""
WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY id) - 1) // 100 AS batch_no
    FROM ({SPLIT_ASSIGNMENTS_SQL})
)
SELECT split AS mode, row_number() OVER (PARTITION BY split ORDER BY epoch, batch_no) - 1 AS step,
       epoch::INTEGER AS epoch, batch_no, count(*)::INTEGER AS n_rows,
       min(id) AS first_id, max(id) AS last_id
FROM batched, range(10) AS epochs(epoch) GROUP BY split, epoch, batch_no
QUALIFY step < if(split = 'train', 1000, 100)"""


def _load_example_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "examples").select("id")
