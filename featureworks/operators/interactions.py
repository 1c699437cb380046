"""Interactions as sparse matrix cells in coordinate (COO) format.

A cell has three columns: ``keys`` (the row, usually a user), ``indices`` (the column, usually an
item) and ``values``. Any DataFrame can be converted by mapping its columns to these roles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, struct

from featureworks.functions.columns import column, require_columns
from featureworks.functions.numbers import finite_or_null
from featureworks.operators.statistics import fit_scales


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the source columns that hold an interaction's two IDs and its value."""

    keys: str
    indices: str
    values: str

    def rename(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the three columns aliased by role, then ``keep``, without casting or filtering."""
        require_columns(df.columns, astuple(self))
        role_cols = (column(name).alias(role) for role, name in asdict(self).items())
        return df.select(*role_cols, *map(column, keep))

    def cells(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one cell per row with both IDs, casting IDs to long and nulling missing values."""
        id_cols = {role: col(role).try_cast("long") for role in ("keys", "indices")}
        typed_df = self.rename(df, keep).withColumns(
            {**id_cols, "values": finite_or_null(col("values"))}
        )
        return typed_df.where(col("keys").isNotNull() & col("indices").isNotNull())

    def rated_cells(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one cell per row with both IDs and a finite value."""
        return self.cells(df, keep).where(col("values").isNotNull())

    def has_ids(self) -> Column:
        """Return a predicate for rows where both IDs cast to non-null longs."""
        keys, indices = (
            column(name).try_cast("long") for name in (self.keys, self.indices)
        )
        return keys.isNotNull() & indices.isNotNull()

    def is_rated(self) -> Column:
        """Return a predicate for rows with valid IDs and a finite value."""
        return self.has_ids() & finite_or_null(column(self.values)).isNotNull()


def key_by(df: DataFrame, key: str) -> DataFrame:
    """Nest each row in a ``record`` struct and copy the ``key`` column to ``key_id``."""
    require_columns(df.columns, [key])
    return df.select(column(key).alias("key_id"), struct("*").alias("record"))


def drop_key(keyed_df: DataFrame) -> DataFrame:
    """Undo :func:`key_by`."""
    return keyed_df.select("record.*")


def transpose(cells: DataFrame) -> DataFrame:
    """Swap the rows and columns of the matrix."""
    return cells.withColumns({"keys": col("indices"), "indices": col("keys")})


def scale_values(cells: DataFrame) -> DataFrame:
    """Add ``values_0_1``, the values min-max scaled to [0, 1] across all cells."""
    scaler_stats = fit_scales(cells, ["values"])["values"]
    return cells.withColumn("values_0_1", scaler_stats.to_unit_range(col("values")))


def average_cells(cells: DataFrame) -> DataFrame:
    """Aggregate to one cell per key and index, with the mean value and the row ``count``."""
    return cells.groupBy("keys", "indices").agg(
        avg("values").alias("values"), count("*").alias("count")
    )
