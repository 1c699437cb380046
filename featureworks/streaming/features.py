"""Streaming jobs that apply feature transforms and incrementally update their statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from featureworks.functions.columns import column
from featureworks.operators.features import FeatureTransform
from featureworks.operators.statistics import compute_column_statistics
from featureworks.operators.vocabulary import Vocabulary, count_tokens, rank_tokens
from featureworks.sources.merge_table import MergeTable, keep_max_by, sum_by
from featureworks.streaming.job import MicroBatchJob, StreamJob


class TransformStream(MicroBatchJob):
    """Applies a fixed feature transform to incoming examples and appends them to a table.

    Micro-batch processing lets large-vocabulary lookups detect and salt each batch's hot tokens.
    """

    def __init__(self, spark: SparkSession, path: str, features: FeatureTransform):
        super().__init__(spark, path)
        self.features = features
        self._examples = MergeTable(spark, f"{path}/examples")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._examples.merge(batch_id, self.features.transform(batch_df))

    def read(self) -> DataFrame:
        """Return the transformed rows from all committed batches."""
        return self._examples.read()


class StatisticsStream(StreamJob):
    """Publishes cumulative statistics for numeric columns after every micro-batch.

    The running moments are kept as a single row in Spark's state store.
    """

    def __init__(self, spark: SparkSession, path: str, names: Sequence[str]):
        super().__init__(spark, path)
        self.names = names
        self._published = MergeTable(
            spark, f"{path}/statistics", combine=keep_max_by("feature")
        )

    def read(self) -> DataFrame:
        """Return the latest published output of :func:`compute_column_statistics`."""
        return self._published.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Counts increase monotonically, so the maximum row per feature is also the latest.
        writer = compute_column_statistics(
            stream_df, self.names
        ).writeStream.outputMode("complete")
        return writer.foreachBatch(
            lambda batch_df, batch_id: self._published.merge(batch_id, batch_df)
        )


class VocabularyStream(MicroBatchJob):
    """Maintains running token counts so a vocabulary can be built without reprocessing history."""

    def __init__(self, spark: SparkSession, path: str, names: Sequence[str]):
        super().__init__(spark, path)
        self.names = names
        schema = "feature string, token string, frequency long"
        self.counts = MergeTable(
            spark, f"{path}/counts", schema, sum_by("feature", "token")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(
            batch_id,
            count_tokens(batch_df, {name: column(name) for name in self.names}),
        )

    def issue(self) -> Vocabulary:
        """Build a vocabulary from the current token counts."""
        return Vocabulary(rank_tokens(self.counts.read()))
