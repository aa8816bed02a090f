"""Persistence for stages whose fitted state is stored as tables, alongside Spark's standard params metadata."""

from __future__ import annotations

from abc import abstractmethod
from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession


class PersistableStage(Model, MLReadable, MLWritable):
    """A fitted stage that can be saved and loaded standalone or within a ``PipelineModel``, without pickling."""

    @abstractmethod
    def write_tables(self, spark: SparkSession, path: str) -> None:
        """Write the stage's fitted state to a new directory."""

    @classmethod
    @abstractmethod
    def read_tables(cls, spark: SparkSession, path: str) -> Self:
        """Load a stage from a directory written by ``write_tables``, with default params."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: PersistableStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        self._stage.write_tables(self.sparkSession, f"{path}/data")
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)


class _StageReader(MLReader):
    def __init__(self, kind: type[PersistableStage]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> PersistableStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self._kind.read_tables(self.sparkSession, f"{path}/data")._resetUid(
            metadata["uid"]
        )
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
