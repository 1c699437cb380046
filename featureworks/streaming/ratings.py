"""Streaming jobs for ratings: ingestion, sparse rows, recommendations and daily error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from featureworks.functions.columns import column
from featureworks.models.factorization import fold_in, filter_known_items
from featureworks.operators.factors import FactorTable
from featureworks.operators.interactions import ColumnRoles
from featureworks.operators.skew import broadcast_if_small
from featureworks.operators.top_k import DEFAULT_TOP_K, score_cells, top_k
from featureworks.plans.stores import SparseRowStore
from featureworks.runtime.scratch import temporary_table
from featureworks.sources.csv import Dialect, decode_csv
from featureworks.sources.decoded import OUTCOME, DecodeResult
from featureworks.sources.merge_table import MergeTable, keep_max_by, sum_by
from featureworks.streaming.job import MicroBatchJob, StreamJob

DAY_SECONDS = 86_400


class CsvIngest(StreamJob):
    """Parses CSV lines with a fixed schema and appends them to accepted and quarantine tables.

    The input stream has ``file_name``, ``line_no`` and ``line`` columns. Both tables are partitions
    of one file sink, so each batch is parsed once and committed to both atomically.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, dialect: Dialect
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.dialect = dialect

    def read(self) -> DecodeResult:
        """Return the accepted and quarantined records as of the last committed batch."""
        source_schema = StructType.fromDDL(
            "file_name string, line_no long, line string"
        )
        sink_schema = (
            source_schema.add("record", self.schema)
            .add("reason", "string")
            .add(OUTCOME, "string")
        )
        return DecodeResult(
            self.spark.read.schema(sink_schema).parquet(f"{self.path}/lines")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines_df = stream_df.select("file_name", "line_no", "line")
        writer = (
            decode_csv(lines_df, self.schema, self.dialect).with_outcome().writeStream
        )
        return (
            writer.format("parquet")
            .partitionBy(OUTCOME)
            .option("path", f"{self.path}/lines")
        )


class SparseRowStream(MicroBatchJob):
    """Incrementally updates each user's sparse row in a :class:`SparseRowStore`."""

    def __init__(self, spark: SparkSession, path: str, column_roles: ColumnRoles):
        super().__init__(spark, path)
        self.store = SparseRowStore(spark, path, column_roles)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_id, batch_df)


class RecommendationStream(MicroBatchJob):
    """Recomputes recommendations for users with new ratings, holding the item factors fixed.

    Rating history is hash-partitioned by user into ``buckets`` partitions, and each batch reads
    only those containing its users. Set ``buckets`` well above the number of users per batch, and
    do not change it for the lifetime of the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column_roles: ColumnRoles,
        item_factors: FactorTable,
        penalty: float,
        k: int = DEFAULT_TOP_K,
        decimals: int | None = 6,
        buckets: int = 64,
    ):
        super().__init__(spark, path)
        self.roles = column_roles
        self.items = item_factors
        self.penalty = penalty
        self.k = k
        self.decimals = decimals
        self.buckets = buckets
        self._totals = MergeTable(
            spark,
            f"{path}/totals",
            "bucket long, keys long, indices long, total double, count long",
            sum_by("bucket", "keys", "indices"),
            partition_by="bucket",
        )
        self._lists = MergeTable(
            spark,
            f"{path}/lists",
            "keys long, batch long, list array<struct<rank:int,indices:long,score:double>>",
            keep_max_by("keys"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._lists.holds(batch_id):
            return
        ratings_df = filter_known_items(self.roles.rated_cells(batch_df), self.items)
        ratings_df = ratings_df.withColumn(
            "bucket", pmod(xxhash64("keys"), lit(self.buckets))
        )
        updates_df = ratings_df.withColumnRenamed("values", "total").withColumn(
            "count", lit(1)
        )
        self._totals.merge(batch_id, updates_df)

        active_users_df = ratings_df.select("keys").distinct()
        bucket_filter = col("bucket").isin(
            ratings_df.agg(collect_set("bucket")).first()[0]
        )
        totals_df = self._totals.read(
            lambda df: df.where(bucket_filter).join(active_users_df, "keys", "semi")
        )
        mean_ratings_df = totals_df.withColumn("values", col("total") / col("count"))
        with temporary_table(
            fold_in(mean_ratings_df, self.items, self.penalty)
        ) as user_factors_df:
            ranked_df = top_k(
                FactorTable(user_factors_df), self.items, self.k, decimals=self.decimals
            )
            recommendations_df = ranked_df.groupBy("keys").agg(
                lit(batch_id).cast("long").alias("batch"),
                collect_list(struct("rank", "indices", "score")).alias("list"),
            )
            self._lists.merge(batch_id, recommendations_df)

    def read(self) -> DataFrame:
        """Return current recommendations per user: ``keys``, ``rank``, ``indices``, ``score``."""
        return self._lists.read().select("keys", inline("list"))


class DailyErrorStream(MicroBatchJob):
    """Tracks rating prediction error per UTC day of the ``time`` column (epoch seconds)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column_roles: ColumnRoles,
        time: str,
        user_factors: FactorTable,
        item_factors: FactorTable,
    ):
        super().__init__(spark, path)
        self.roles = column_roles
        self.time = time
        self.users = user_factors
        self.items = item_factors
        schema = "day_start long, scored long, unscored long, squares double"
        self._days = MergeTable(spark, f"{path}/days", schema, sum_by("day_start"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = column(self.time).cast("long")
        ratings_df = self.roles.rated_cells(
            batch_df.where(event_time.isNotNull()), keep=[self.time]
        )
        error = col("values") - col("score")
        active_users_df = broadcast_if_small(
            ratings_df.select(col("keys").alias("id")).distinct()
        )
        with temporary_table(
            self.users.table.join(active_users_df, "id", "semi")
        ) as user_factors_df:
            errors_df = score_cells(
                ratings_df, FactorTable(user_factors_df), self.items
            ).select(
                (event_time - pmod(event_time, lit(DAY_SECONDS))).alias("day_start"),
                error.isNotNull().cast("long").alias("scored"),
                error.isNull().cast("long").alias("unscored"),
                (error * error).alias("squares"),
            )
            self._days.merge(batch_id, errors_df)

    def read(self) -> DataFrame:
        """Return daily ``scored`` and ``unscored`` counts and the ``rmse`` of scored ratings."""
        daily_df = self._days.read()
        return daily_df.withColumn("rmse", sqrt(try_divide("squares", "scored"))).drop(
            "squares"
        )
