"""Base classes for streaming jobs.

A job stores its tables and checkpoint in one directory. On restart, Spark replays the last batch
with the same batch ID, and every sink here skips IDs it has already committed, so no data is lost
or duplicated. No watermarks are used: late rows are always processed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming query that writes its output under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all new input since the last run and block until it is committed."""
        self.start(stream_df).awaitTermination()
        return self


class MicroBatchJob(StreamJob):
    """A job that merges each micro-batch into tables, so its state is not tied to executors."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent for a given ``batch_id``."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.absorb)
