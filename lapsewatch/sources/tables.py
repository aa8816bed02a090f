"""The input tables: a folder with one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.errors import MissingInput
from lapsewatch.features import TELECOM_SPEC
from lapsewatch.operators import registry
from lapsewatch.operators.customers import conform
from lapsewatch.operators.run_history import clean_runs
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.schemas import INPUT_TABLES
from lapsewatch.session import run_concurrently, struct_of
from lapsewatch.sources.files import Folder
from lapsewatch.sources.models import ModelTables


class Tables:
    """Read-only access to the input tables, each with an explicit schema."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, str(path))
        self.spark, self.path = spark, self._folder.path

    def has(self, name: str) -> bool:
        return self._folder.exists(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(struct_of(INPUT_TABLES[name])).parquet(
            self._checked_path(name)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a user-supplied table, inferring the schema from its files."""
        return self.spark.read.parquet(self._checked_path(name))

    def stream(self, name: str, files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up each new Parquet file."""
        self._checked_path(name)
        reader = self.spark.readStream.schema(struct_of(INPUT_TABLES[name]))
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        # The streaming file source requires a directory unless the path is a glob pattern.
        return reader.parquet(self._folder / f"{{{name}.parquet}}")

    @cached_property
    def customers(self) -> DataFrame:
        """The customers, with numeric features cast to numeric types."""
        return conform(self.read("raw_customers"))

    @cached_property
    def runs(self) -> DataFrame:
        """The evaluation runs, with missing metrics set to null."""
        return clean_runs(self.read("model_metrics"))

    @cached_property
    def packages(self) -> ModelTables:
        return ModelTables.of_packages(self.read("model_packages"))

    def serving_model(self) -> RiskModel:
        """Load the active model. Raises ``ModelNotFoundError`` if no version is active or its package is missing."""
        return self.packages.load(registry.active_version(self.read("model_registry")))

    def customers_and_model(self) -> tuple[DataFrame, RiskModel]:
        return tuple(
            run_concurrently(self.spark, lambda: self.customers, self.serving_model)
        )

    def _checked_path(self, name: str) -> str:
        path = self._folder / f"{name}.parquet"
        if not self._folder.exists(f"{name}.parquet"):
            raise MissingInput(f"there is no table at {path}")
        if name == "raw_customers":
            # With an explicit schema, a missing column would silently be read as nulls.
            TELECOM_SPEC.require(self.spark.read.parquet(path).columns)
        return path
