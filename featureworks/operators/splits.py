"""Split data into training and evaluation sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rand, when

from featureworks.functions.columns import column, require_columns
from featureworks.functions.hashing import DEFAULT_SEED, hash_reaches_threshold
from featureworks.runtime.files import Location
from featureworks.sources.publish import staged

TRAIN, EVAL = "train", "eval"
SPLIT_COL = "split"
TRAIN_FRACTION = 0.8


def assign_split(
    keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a column that assigns each row to 'train' or 'eval'.

    With ``keys``, assignment is hash-based and consistent across jobs and runs. Without keys, each
    row is assigned randomly and the split is only stable once written; see :func:`split_and_write`.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"the training share must lie between 0 and 1, not {train_fraction}"
        )
    if keys:
        is_eval = hash_reaches_threshold(train_fraction, *map(column, keys), seed=seed)
    else:
        is_eval = rand(seed) >= train_fraction
    return when(is_eval, EVAL).otherwise(TRAIN)


def split_by_key(
    df: DataFrame,
    keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the train and eval DataFrames, keeping rows with equal keys in the same split."""
    if not keys:
        raise ValueError(
            "splitting by key needs a key; write_split also takes rows without one"
        )
    require_columns(df.columns, keys)
    split = assign_split(keys, train_fraction, seed)
    return df.where(split == TRAIN), df.where(split == EVAL)


def add_split_column(
    df: DataFrame,
    keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column computed by :func:`assign_split`."""
    require_columns(df.columns, keys)
    if SPLIT_COL in df.columns:
        raise ValueError(
            f"the column name {SPLIT_COL!r} is needed for the side of each row"
        )
    return df.withColumn(SPLIT_COL, assign_split(keys, train_fraction, seed))


def split_and_write(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the train and eval sets, and return their rows with a ``split`` column."""
    return write_partitioned_by_split(
        add_split_column(df, keys, train_fraction, seed), path
    )


def write_partitioned_by_split(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the ``split=train`` and ``split=eval`` partitions, and read it back.

    Each task attempt writes both splits of its rows, and Spark commits only one attempt. A retry
    therefore cannot put a row in both sets or in neither, even if its random assignments differ.
    """
    spark = df.sparkSession
    with staged(Location(spark, path)) as staging_dir:
        df.write.partitionBy(SPLIT_COL).mode("append").parquet(staging_dir.path)
    return spark.read.schema(df.schema).parquet(path).select(*map(column, df.columns))


def separate_train_eval(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and eval DataFrames based on an existing ``split`` column."""
    train_df, eval_df = (
        df.where(col(SPLIT_COL) == split).drop(SPLIT_COL) for split in (TRAIN, EVAL)
    )
    return train_df, eval_df
