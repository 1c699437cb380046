"""Save and load fitted models through the ``pyspark.ml`` persistence API."""

from __future__ import annotations

from abc import abstractmethod
from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession


class PersistableModel(Model, MLWritable, MLReadable):
    """A model that supports ``save`` and ``load``, standalone or as a ``PipelineModel`` stage."""

    @abstractmethod
    def write_into(self, path: str) -> None:
        """Write the model's files to a directory, which may already exist and contain other files."""

    @classmethod
    @abstractmethod
    def read_from(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`write_into`."""

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader[Self]:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: PersistableModel):
        super().__init__()
        self._model = model

    def overwrite(self) -> MLWriter:
        raise NotImplementedError(
            "a saved model is never deleted; save to a new path instead"
        )

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)
        self._model.write_into(path)


class _ModelReader(MLReader):
    def __init__(self, kind: type[PersistableModel]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> PersistableModel:
        return self._kind.read_from(self.sparkSession, path)
