"""Streaming inference on JSON instances."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, when

from featureworks.functions.columns import column
from featureworks.models.exports import ExportStore, ExportTimeline
from featureworks.models.wide_deep import PREDICTION_COL
from featureworks.operators.features import FeatureSpec
from featureworks.runtime.parallel import (
    cached,
    run_concurrently,
    ensure_min_partitions,
)
from featureworks.runtime.scratch import temporary_table
from featureworks.sources.decoded import DecodeResult
from featureworks.sources.instances import decode_instances
from featureworks.sources.merge_table import MergeTable, keep_max_by
from featureworks.streaming.job import MicroBatchJob


class PredictionStream(MicroBatchJob):
    """Upserts the latest prediction for each key and quarantines invalid lines.

    The input has ``file_name``, ``line_no`` and ``line`` columns. The latest prediction is the one
    with the greatest file name, then line number, so results do not depend on arrival order.

    If ``export_name`` is omitted, each batch is scored with the latest complete export as of its
    start. This switches models without a restart, and each prediction records the export used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        export_store: ExportStore,
        export_name: str | None = None,
    ):
        super().__init__(spark, path)
        self._exports = export_store
        self._pinned = export_name
        self._name = export_store.resolve(export_name)
        self._model = export_store.load(self._name)
        self._key = self._model.spec.key
        if not self._key:
            raise ValueError("keeping the latest prediction needs a model with a key")
        keep_latest = keep_max_by(self._key)
        self.predictions = MergeTable(spark, f"{path}/predictions", combine=keep_latest)
        self.quarantine = MergeTable(spark, f"{path}/quarantine")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        export_name = self._pinned or self._exports.resolve()
        if export_name != self._name:
            self._name, self._model = export_name, self._exports.load(export_name)

        decoded = decode_instances(
            ensure_min_partitions(batch_df), self._model.spec.instance_schema
        )
        with cached(decoded.table) as decoded_df:
            decode_result = DecodeResult(decoded_df)
            predictions_df = self._model.score(decode_result.accepted()).select(
                column(self._key),
                "file_name",
                "line_no",
                lit(export_name).alias("export_name"),
                PREDICTION_COL,
            )
            run_concurrently(
                batch_df.sparkSession,
                partial(self.predictions.merge, batch_id, predictions_df),
                partial(self.quarantine.merge, batch_id, decode_result.rejected()),
            )


class TimedPredictionStream(MicroBatchJob):
    """Scores each line with the latest complete export as of the line's arrival time.

    The input has ``file_name``, ``line_no``, ``arrived_at`` and ``line`` columns. ``get_timeline``
    is called for every batch, so the job switches exports without a restart and a replay reproduces
    the original scores. Lines that predate all exports are scored with the first one. If no export
    exists, they are quarantined along with invalid lines.

    For each key, the row with the greatest file name, then line number, then arrival time is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: FeatureSpec,
        get_timeline: Callable[[], ExportTimeline],
    ):
        super().__init__(spark, path)
        self._spec = spec
        self._timeline = get_timeline
        self.predictions = MergeTable(
            spark, f"{path}/predictions", combine=keep_max_by(spec.key)
        )
        self.quarantine = MergeTable(spark, f"{path}/quarantine")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        timeline = self._timeline()
        with_export_df = ensure_min_partitions(batch_df).withColumn(
            "export_name", timeline.in_force(col("arrived_at"))
        )
        reject_reason = coalesce("reason", when(isnull("export_name"), "export"))
        decoded_df = decode_instances(with_export_df, self._spec.instance_schema).table
        output_cols = (
            column(self._spec.key),
            "file_name",
            "line_no",
            "arrived_at",
            "export_name",
        )
        with ExitStack() as stack:
            validated_table = temporary_table(
                decoded_df.withColumn("reason", reject_reason)
            )
            decode_result = DecodeResult(stack.enter_context(validated_table))
            valid_df = decode_result.accepted()
            predictions_df = valid_df.limit(0).select(
                *output_cols, lit(0.0).alias(PREDICTION_COL)
            )
            for export_name in valid_df.agg(collect_set("export_name")).first()[0]:
                model = timeline.exports.load(export_name)
                scored_df = model.score(
                    valid_df.where(col("export_name") == export_name)
                )
                predictions_df = predictions_df.union(
                    stack.enter_context(
                        temporary_table(scored_df[*output_cols, PREDICTION_COL])
                    )
                )
            run_concurrently(
                batch_df.sparkSession,
                partial(self.predictions.merge, batch_id, predictions_df),
                partial(self.quarantine.merge, batch_id, decode_result.rejected()),
            )
