"""Results of decoding text lines: a parsed record or a rejection reason for each line."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from featureworks.functions.columns import column
from featureworks.runtime.files import Location

OUTCOME = "outcome"
ACCEPTED, QUARANTINE = "accepted", "quarantine"
COUNTS_FILE = "_counts.json"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DecodeResult:
    """Decoded lines, with source metadata columns followed by ``line``, ``record`` and ``reason``.

    ``reason`` is null for an accepted line. ``counts`` is set by :meth:`store`.
    """

    table: DataFrame
    counts: dict[str, int] | None = None

    @property
    def _origin(self) -> list[Column]:
        reserved_columns = ("line", "record", "reason", OUTCOME)
        return [
            column(name) for name in self.table.columns if name not in reserved_columns
        ]

    @property
    def _outcome(self) -> Column:
        if OUTCOME in self.table.columns:
            return col(OUTCOME)
        return when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINE)

    def records(self, *, strict: bool = False) -> DataFrame:
        """Return the source metadata and ``record`` of accepted lines.

        If ``strict`` is set, any rejected line fails the query.
        """
        if not strict:
            return self.table.where(self._outcome == ACCEPTED).select(
                *self._origin, "record"
            )
        message = concat(lit("malformed line: "), to_json(struct(*self._rejection)))
        assertion = when(col("reason").isNotNull(), raise_error(message)).otherwise(
            True
        )
        return self.table.where(assertion).select(*self._origin, "record")

    def keyed(self, key: str | None, *, strict: bool = False) -> DataFrame:
        """Return :meth:`records` with the field ``key``, if given, copied to ``key_id``."""
        key_id = [col("record")[key].alias("key_id")] if key else []
        return self.records(strict=strict).select(*self._origin, *key_id, "record")

    def accepted(self, *, strict: bool = False) -> DataFrame:
        """Return :meth:`records` with ``record`` flattened into top-level columns."""
        return self.records(strict=strict).select(*self._origin, "record.*")

    def rows(self, *, strict: bool = False) -> DataFrame:
        """Return the fields of accepted lines, without source metadata."""
        return self.records(strict=strict).select("record.*")

    @property
    def _rejection(self) -> list[Column]:
        return [*self._origin, col("line"), col("reason")]

    def rejected(self) -> DataFrame:
        """Return the source metadata, raw ``line`` and ``reason`` of rejected lines."""
        return self.table.where(self._outcome == QUARANTINE).select(*self._rejection)

    def with_outcome(self) -> DataFrame:
        """Add ``outcome`` for storage, keeping ``record`` if accepted and ``line`` if rejected."""
        is_rejected = col("reason").isNotNull()
        return self.table.select(
            *self._origin,
            when(is_rejected, col("line")).alias("line"),
            when(~is_rejected, col("record")).alias("record"),
            "reason",
            self._outcome.alias(OUTCOME),
        )

    def store(self, path: str) -> DecodeResult:
        """Write the ``outcome=accepted`` and ``outcome=quarantine`` partitions and read them back.

        Both are written in one pass, so the text is parsed only once. Their row counts are saved
        alongside the data.
        """
        spark = self.table.sparkSession
        df = self.with_outcome()
        metrics = Observation()
        accepted_count = count_if(col("reason").isNull()).alias("accepted")
        observed_df = df.observe(
            metrics, accepted_count, count("reason").alias("rejected")
        )
        observed_df.write.partitionBy(OUTCOME).parquet(path)
        (Location(spark, path) / COUNTS_FILE).write_json(metrics.get)
        mostly_rejected = metrics.get["rejected"] > metrics.get["accepted"]
        level = logging.WARNING if mostly_rejected else logging.INFO
        _log.log(level, "lines in %s: %s", path, metrics.get)
        return DecodeResult(spark.read.schema(df.schema).parquet(path), metrics.get)
