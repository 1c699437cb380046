"""Versioned exports of trained models. The latest export is the one whose name sorts last."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, greatest, lit, when

from featureworks.models.wide_deep import WideDeepModel, read_layers
from featureworks.operators.features import FeatureSpec, FeatureTransform
from featureworks.operators.statistics import collect_scales
from featureworks.operators.vocabulary import Vocabulary
from featureworks.runtime.files import Location
from featureworks.runtime.parallel import run_concurrently
from featureworks.sources.publish import VersionedOutput

_ORIGIN_FILE = "origin.json"


class ExportStore(ABC):
    """Base class for model export storage."""

    @abstractmethod
    def names(self) -> list[str]:
        """Return the names of all complete exports, oldest first."""

    @abstractmethod
    def _read(self, name: str) -> WideDeepModel:
        """Read the named export, which must exist."""

    def resolve(self, name: str | None = None) -> str:
        """Check that the export exists and return its name, defaulting to the latest."""
        names = self.names()
        if not names or (name is not None and name not in names):
            raise LookupError(
                f"there is no export {name or 'yet'}; complete exports: {names}"
            )
        return name or names[-1]

    def load(self, name: str | None = None) -> WideDeepModel:
        """Load the named export, defaulting to the latest."""
        return self._read(self.resolve(name))


class ExportFolder(ExportStore):
    """Exports stored in date-stamped directories. Partially written exports are never listed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedOutput(spark, path)

    def names(self) -> list[str]:
        return self._versions.stamps()

    def _read(self, name: str) -> WideDeepModel:
        return WideDeepModel.read_from(self._spark, self._versions[name].path)

    def publish(
        self, model: WideDeepModel, after: str = "", origin: str | None = None
    ) -> str:
        """Publish ``model`` and return its name, which sorts after existing names and ``after``.

        ``origin`` identifies the training run that produced the model.
        """

        def write(staging_dir: Location) -> None:
            model.write_into(staging_dir.path)
            (staging_dir / _ORIGIN_FILE).write_json(origin)

        return self._versions.publish(write, after).name

    def name_from(self, origin: str) -> str | None:
        """Return the name of the latest export published with ``origin``, or None."""
        for name in reversed(self.names()):
            if (self._versions[name] / _ORIGIN_FILE).read_json() == origin:
                return name
        return None


@dataclass(frozen=True)
class ExportTables(ExportStore):
    """Exports with a common input schema, stored in three tables keyed by ``export_name``."""

    spec: FeatureSpec
    stats: DataFrame
    vocab: DataFrame
    layers: DataFrame

    def names(self) -> list[str]:
        return sorted(self.layers.agg(collect_set("export_name")).first()[0])

    def _read(self, name: str) -> WideDeepModel:
        features, layers = run_concurrently(
            self.layers.sparkSession,
            lambda: load_exported_transform(self.spec, self.stats, self.vocab, name),
            lambda: read_layers(filter_by_export(self.layers, name)),
        )
        return WideDeepModel(features, layers)


@dataclass(frozen=True)
class ExportTimeline:
    """Point-in-time lookup of the active export.

    ``switches`` maps the time (in seconds) each newer export completed to its name, in time order.
    """

    exports: ExportStore
    switches: dict[int, str]

    @classmethod
    def of(cls, exports: ExportTables, arrivals: DataFrame) -> ExportTimeline:
        """Build a timeline from ``stats_at``, ``vocab_at`` and ``layers_at`` per ``export_name``.

        An export is complete when its last component arrives. Exports that have a null timestamp
        or are missing from any table are excluded.
        """
        time_cols = ("stats_at", "vocab_at", "layers_at")
        complete = arrivals.dropna(subset=time_cols)
        for table in (exports.stats, exports.vocab, exports.layers):
            complete = complete.join(
                table.select("export_name").distinct(), "export_name", "semi"
            )
        switches, latest_name = {}, ""
        for completed_at, name in sorted(
            complete.select(greatest(*time_cols), "export_name").collect()
        ):
            if name > latest_name:
                switches[completed_at] = latest_name = name
        return cls(exports, switches)

    def in_force(self, time: Column) -> Column:
        """Return the name of the latest complete export as of ``time``.

        Falls back to the first export for earlier times, or to null if the timeline is empty.
        """
        latest_first = (
            when(time >= start, name) for start, name in reversed(self.switches.items())
        )
        fallback = lit(min(self.switches.values(), default=None)).cast("string")
        return coalesce(*latest_first, fallback)


def latest_export_name(table: DataFrame) -> str | None:
    """Return the maximum ``export_name`` in a shared table."""
    return table.agg(F.max("export_name")).first()[0]


def filter_by_export(table: DataFrame, name: str | None = None) -> DataFrame:
    """Filter a shared table to the named export, defaulting to the latest."""
    return table.where(col("export_name") == (name or latest_export_name(table))).drop(
        "export_name"
    )


def load_exported_transform(
    spec: FeatureSpec, stats: DataFrame, vocab: DataFrame, name: str | None = None
) -> FeatureTransform:
    """Load the named export's feature transform from shared tables, defaulting to the latest."""
    name = name or latest_export_name(stats)
    vocabulary = Vocabulary(filter_by_export(vocab, name))
    scales, _ = run_concurrently(
        stats.sparkSession,
        lambda: collect_scales(filter_by_export(stats, name)),
        lambda: vocabulary.extents,
    )
    return FeatureTransform(spec, scales, vocabulary)
