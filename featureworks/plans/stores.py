"""Persistent tables that are updated incrementally by merging batches.

Each batch is merged atomically and exactly once. After an interruption, replaying the full input
resumes from the first batch that has not been merged.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from featureworks.functions.columns import column
from featureworks.operators.interactions import ColumnRoles
from featureworks.operators.sparse_rows import (
    SPARSE_ROW_SCHEMA,
    compact_rows,
    drop_missing_entries,
    is_valid_sparse_row,
    merge_compacted_rows,
    merge_rows,
    to_single_entry_rows,
)
from featureworks.operators.vocabulary import Vocabulary
from featureworks.runtime.parallel import run_concurrently
from featureworks.runtime.scratch import create_scratch_folder
from featureworks.sources.merge_table import MergeTable, keep_max_by

# Batch id of a store's initial load; lower than that of any incremental batch.
SEED_BATCH = -(1 << 63)


class RatingStore(ABC):
    """Base class for tables built from ratings, with a quarantine table for invalid rows."""

    table: MergeTable

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roles: ColumnRoles,
        delivery: str = "delivery",
    ):
        self.roles = roles
        self.delivery = delivery
        self.quarantine = MergeTable(spark, f"{path}/quarantine")

    @abstractmethod
    def _is_usable(self) -> Column:
        """Return the predicate for valid ratings. Rows that fail it are quarantined."""

    @abstractmethod
    def _updates(self, ratings: DataFrame) -> DataFrame:
        """Convert valid ratings to the table's schema."""

    def merge(self, batch_id: int, ratings: DataFrame) -> bool:
        """Merge ``ratings`` as ``batch_id``. Return ``False`` if the batch was already merged."""
        merged, _ = run_concurrently(
            ratings.sparkSession,
            partial(
                self.table.merge,
                batch_id,
                self._updates(ratings.where(self._is_usable())),
            ),
            partial(self.quarantine.merge, batch_id, ratings.where(~self._is_usable())),
        )
        return merged

    def merge_deliveries(self, ratings: DataFrame) -> list[int]:
        """Merge one batch per ``delivery`` value in ascending order; return the new batch ids."""
        spark = ratings.sparkSession
        batch_col = column(self.delivery)
        staging = create_scratch_folder(spark, "deliveries")
        try:
            # Partition the input by batch id in one pass, so each merge reads only its own rows.
            ratings.write.parquet(staging.path, "append", partitionBy=self.delivery)
            staged_df = spark.read.schema(ratings.schema).parquet(staging.path)
            batch_ids_df = (
                staged_df.select(batch_col).dropna().distinct().orderBy(batch_col)
            )
            batches = (batch for (batch,) in batch_ids_df.toLocalIterator())
            return [
                batch
                for batch in batches
                if self.merge(batch, staged_df.where(batch_col == batch))
            ]
        finally:
            staging.remove()


class SparseRowStore(RatingStore):
    """Accumulates ratings into one sparse row per user. Rows missing either id are quarantined.

    Users with many ratings (hot keys) are stored in chunks of bounded length.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roles: ColumnRoles,
        delivery: str = "delivery",
    ):
        super().__init__(spark, path, roles, delivery)
        self.table = MergeTable(spark, f"{path}/rows", SPARSE_ROW_SCHEMA, compact_rows)
        self.unsound_rows = MergeTable(spark, f"{path}/unsound_rows", SPARSE_ROW_SCHEMA)

    def seed(self, df: DataFrame) -> None:
        """Initialize from existing sparse rows, writing invalid ones to ``unsound_rows``."""
        run_concurrently(
            df.sparkSession,
            partial(
                self.table.merge,
                SEED_BATCH,
                drop_missing_entries(df.where(is_valid_sparse_row())),
            ),
            partial(
                self.unsound_rows.merge, SEED_BATCH, df.where(~is_valid_sparse_row())
            ),
        )

    def read(self) -> DataFrame:
        """Return one fully merged row for each user with at least one entry."""
        df, is_compacted = self.table.scan()
        return merge_compacted_rows(df) if is_compacted else merge_rows(df)

    def _is_usable(self) -> Column:
        return self.roles.has_ids()

    def _updates(self, ratings: DataFrame) -> DataFrame:
        return to_single_entry_rows(self.roles.rated_cells(ratings))


class LatestRatingStore(RatingStore):
    """Upserts the latest rating per user and item. Rows missing an id or value are quarantined.

    Keeps the row with the greatest ``time`` (nulls lowest), then ``delivery``, then value.
    Late-arriving rows therefore never overwrite newer ones, and merge order does not matter.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roles: ColumnRoles,
        time: str,
        delivery: str = "delivery",
    ):
        super().__init__(spark, path, roles, delivery)
        self.time = time
        schema = "keys long, indices long, time long, delivery int, values double"
        self.table = MergeTable(
            spark, f"{path}/cells", schema, keep_max_by("keys", "indices")
        )

    def read(self) -> DataFrame:
        """Return the latest rating per user and item, with its ``time`` and ``delivery``."""
        return self.table.read().select("keys", "indices", "values", "time", "delivery")

    def _is_usable(self) -> Column:
        return self.roles.is_rated()

    def _updates(self, ratings: DataFrame) -> DataFrame:
        return ratings.select(
            column(self.roles.keys).cast("long").alias("keys"),
            column(self.roles.indices).cast("long").alias("indices"),
            column(self.time).cast("long").alias("time"),
            column(self.delivery).cast("int").alias("delivery"),
            column(self.roles.values).cast("double").alias("values"),
        )


class VocabularyStore:
    """A vocabulary that grows with each batch of token counts while existing ids stay stable."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "feature string, token string, token_index long, frequency long, is_new boolean"
        self.table = MergeTable(spark, path, schema, _sum_token_counts)

    def seed(self, vocabulary: Vocabulary) -> None:
        """Initialize from a copy of ``vocabulary``. Only its tokens have ``is_new`` false."""
        ids_df = vocabulary.table.select("feature", "token", "token_index")
        defaults = {"frequency": lit(0).cast("long"), "is_new": lit(False)}
        self.table.merge(SEED_BATCH, ids_df.withColumns(defaults))

    def merge(self, batch_id: int, counts_df: DataFrame) -> bool:
        """Merge ``counts_df`` as ``batch_id``. Return ``False`` if the batch was already merged."""
        if self.table.holds(batch_id):
            return False
        return self.table.merge(batch_id, self.read().extend(counts_df))

    def read(self) -> Vocabulary:
        """Return all tokens with their total ``frequency`` and ``is_new`` flag."""
        return Vocabulary(self.table.read())


def _sum_token_counts(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("feature", "token", "token_index").agg(
        F.sum("frequency").alias("frequency"), bool_or("is_new").alias("is_new")
    )
