"""Size thresholds at which operators switch execution strategy.

Each limit is a Spark session setting that affects how work is distributed, but never the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark session setting with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for ``spark``, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a table or array to broadcast to executors.
BROADCAST_BYTES = Limit("spark.featureworks.broadcastBytes", 64 << 20)

# Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Limit("spark.featureworks.hotKeyRows", 100_000)

# TFRecord files larger than this are split across multiple read tasks.
RECORD_SPLIT_BYTES = Limit("spark.featureworks.recordSplitBytes", 256 << 20)


def get_max_task_bytes(spark: SparkSession) -> int:
    """The most partial sums that one task may hold: four times the broadcast limit."""
    return 4 * BROADCAST_BYTES.of(spark)
