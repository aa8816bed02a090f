"""The persistent state of an installation, stored under one root folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import schemas
from lapsewatch.operators import registry, tallies
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.session import make_scratch_path, struct_of, conform_to_schema
from lapsewatch.sources.customer_table import CustomerTable
from lapsewatch.sources.files import CommitLog, Folder
from lapsewatch.sources.models import ModelStore, ModelTables
from lapsewatch.sources.snapshots import Snapshots
from lapsewatch.sources.stored import (
    MAX_PARTS,
    DatedTable,
    MergedTable,
    RegistryTable,
    StoredTable,
)
from lapsewatch.sources.tables import Tables

_ORIGIN_FILE = "origin.txt"
_MERGE_FUNCTIONS = {
    "daily_risk": tallies.merge_daily_risk,
    "request_quality": tallies.merge_request_quality,
}
_STORED_TABLE_NAMES = {
    "raw_customers": "customers",
    "model_metrics": "runs",
    "run_alerts": "alerts",
}


class Journal:
    """A write-ahead log of job plans, so an interrupted job resumes its original plan instead of replanning."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def begin(
        self, job: str, make_plan: Callable[[], dict[str, Any] | None]
    ) -> dict[str, Any] | None:
        """Return the job's unfinished plan, or log and return a new one from ``make_plan``. None means no work."""
        plan = self.unfinished(job)
        if plan is None and (plan := make_plan()) is not None:
            self._log.add(job=job, plan=plan)
        return plan

    def unfinished(self, job: str) -> dict[str, Any] | None:
        return next(
            (
                record["plan"]
                for record in reversed(self._log.records())
                if record["job"] == job
            ),
            None,
        )

    def finish(self, job: str) -> None:
        self._log.add(job=job, plan=None)


class Installation:
    """The customers, models, registry, logs and results under ``path``. Each table supports one writer at a time.

    If ``existing`` tables are given, their customers, packages, registry and logs are read in place and never copied
    or modified; all additions and updates are written under ``path``. Their location is persisted, so they only need
    to be passed the first time.
    """

    def __init__(self, spark: SparkSession, path: str, existing: Tables | None = None):
        folder = Folder(spark, str(path))
        origin = folder.read_text(_ORIGIN_FILE) if folder.exists(_ORIGIN_FILE) else None
        if existing and existing.path != origin:
            if _is_installation(folder):
                raise ValueError(
                    f"the installation at {path} starts from {origin or 'nothing'}, not {existing.path}"
                )
            folder.write_text(_ORIGIN_FILE, existing.path)
        self.spark, self.path = spark, folder.path
        self.existing = existing or (open_tables(spark, origin) if origin else None)
        self._results: dict[str, StoredTable] = {}
        self._ledgers: dict[str, StoredTable] = {}

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @cached_property
    def customers(self) -> CustomerTable:
        return CustomerTable(
            self.spark,
            self / "customers",
            self._inherit(lambda tables: tables.customers),
        )

    @property
    def source_ledger(self) -> StoredTable:
        """The sync ledger for the application's customer table. Reseeding reuses ids, so it starts an empty ledger."""
        path = self / f"source_ledger/{self.customers.generation()}"
        if path not in self._ledgers:
            self._ledgers[path] = StoredTable(self.spark, path, schemas.SOURCE_LEDGER)
        return self._ledgers[path]

    @cached_property
    def models(self) -> ModelStore:
        return ModelStore(
            self.spark, self / "models", self._inherit(lambda tables: tables.packages)
        )

    @cached_property
    def registry(self) -> RegistryTable:
        existing = self._inherit(lambda tables: tables.read("model_registry"))
        return RegistryTable(self.spark, self / "registry", existing)

    @cached_property
    def runs(self) -> StoredTable:
        return StoredTable(
            self.spark,
            self / "runs",
            schemas.RUN_LOG,
            self._inherit(lambda tables: tables.runs),
        )

    @cached_property
    def alerts(self) -> StoredTable:
        existing = self._inherit(lambda tables: tables.read("run_alerts"))
        return StoredTable(self.spark, self / "alerts", schemas.ALERT_LOG, existing)

    @cached_property
    def snapshots(self) -> Snapshots:
        return Snapshots(self.spark, self / "snapshots")

    @cached_property
    def journal(self) -> Journal:
        return Journal(self.spark, self / "journal")

    def results(self, name: str) -> StoredTable:
        """Return the named response, report or quarantine table from ``schemas.RESULT_TABLES``."""
        if name not in self._results:
            columns = schemas.RESULT_TABLES[name]
            factory = (
                DatedTable if "received_at" in struct_of(columns).names else StoredTable
            )
            factory = (
                partial(MergedTable, merge=_MERGE_FUNCTIONS[name])
                if name in _MERGE_FUNCTIONS
                else factory
            )
            self._results.setdefault(name, factory(self.spark, self / name, columns))
        return self._results[name]

    def run_quantiles(self) -> DataFrame:
        """Return the score quantiles of this installation's runs, plus earlier ones from an existing table, if any."""
        quantiles_df = (
            self.runs.read()
            .filter("score_quantiles IS NOT NULL")
            .select("run_id", "score_quantiles")
        )
        if self.existing and self.existing.has("run_quantiles"):
            return quantiles_df.union(
                self.existing.read("run_quantiles").join(
                    quantiles_df, "run_id", "left_anti"
                )
            )
        return quantiles_df

    def compact(self, max_parts: int = MAX_PARTS) -> list[str]:
        """Compact tables with more than ``max_parts`` live commits and return all folders no longer in use.

        Run this only when no other job is running or awaiting a retry.
        """
        tables = [
            self.customers,
            self.source_ledger,
            self.registry,
            self.runs,
            self.alerts,
        ]
        tables += map(self.results, schemas.RESULT_TABLES)
        for table in tables:
            table.compact(max_parts)
        return [
            folder
            for store in (*tables, self.snapshots)
            for folder in store.retired_folders()
        ]

    def serving_model(self) -> RiskModel:
        """Load the active model. Raises ``ModelNotFoundError`` if no version is active or its package is missing."""
        return self.models.load(registry.active_version(self.registry.read()))

    def _inherit(self, read_fn: Callable[[Tables], Any]) -> Callable[[], Any] | None:
        return (lambda: read_fn(self.existing)) if self.existing else None


class InstallationTables(Tables):
    """An adapter that exposes an installation's current state as input tables, so every report can run on it."""

    def __init__(self, installation: Installation):
        super().__init__(installation.spark, installation.path)
        self._site = installation

    def has(self, name: str) -> bool:
        return name in (*_STORED_TABLE_NAMES, "model_registry", "run_quantiles") or (
            self._site.existing or super()
        ).has(name)

    def read(self, name: str) -> DataFrame:
        if name == "model_registry":
            return self._site.registry.read()
        if name == "run_quantiles":
            return self._site.run_quantiles()
        if name in _STORED_TABLE_NAMES:
            return (
                getattr(self._site, _STORED_TABLE_NAMES[name])
                .read()
                .selectExpr(*struct_of(schemas.INPUT_TABLES[name]).names)
            )
        return (
            self._site.existing.read(name)
            if self._site.existing
            else super().read(name)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        return (self._site.existing or super()).read_as_stored(name)

    def stream(self, name: str, files_per_trigger: int | None = None) -> DataFrame:
        """Stream a temporary copy of the table, since an installation's layout cannot be used as a file source."""
        staging_path = make_scratch_path(self.spark, "arrivals")
        conform_to_schema(self.read(name), schemas.INPUT_TABLES[name]).write.parquet(
            f"{staging_path}/{name}.parquet"
        )
        return Tables(self.spark, staging_path).stream(name, files_per_trigger)

    @cached_property
    def packages(self) -> ModelTables:
        return self._site.models.read()

    def serving_model(self) -> RiskModel:
        return self._site.serving_model()


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the tables at ``path``, which is either a folder of input tables or an installation root."""
    if _is_installation(Folder(spark, str(path))):
        return InstallationTables(Installation(spark, path))
    return Tables(spark, path)


def _is_installation(folder: Folder) -> bool:
    return any(
        map(folder.exists, (_ORIGIN_FILE, "customers/_commits", "registry/_commits"))
    )
