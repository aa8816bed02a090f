"""Save and load models as plain tables that any SQL engine can query."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.errors import BrokenPackage, ModelNotFoundError
from lapsewatch.features import TELECOM_SPEC, FeatureSpec
from lapsewatch.functions import risk
from lapsewatch.functions.literals import text
from lapsewatch.kernels.trees import NODE_FIELDS
from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.operators.preparation import FeatureFit, Preparation, is_inline
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.session import (
    run_concurrently,
    create_local_df,
    struct_of,
    conform_to_schema,
)
from lapsewatch.sources.files import CommitLog, Folder

MODEL_BATCH_SIZE = 8  # Max forests in memory at once; reports process any number of models in batches of this size

_TABLE_SCHEMAS = {
    "summary": schemas.MODEL_SUMMARY,
    "vocabulary": schemas.MODEL_VOCABULARY,
    "nodes": schemas.MODEL_NODES,
}
_FEATURE_STATS = ("mean", "scale", "median", "n_classes")


class ModelTables(NamedTuple):
    """A collection of models stored as three tables, each keyed by ``model_version``."""

    summary: DataFrame
    vocabulary: DataFrame
    nodes: DataFrame

    @classmethod
    def of_packages(cls, packages_df: DataFrame) -> ModelTables:
        """Normalize a table with one row per model into the three tables. Null bounds default to 0 and 1."""
        entries_expr = "transform(f.classes, (category_value, code) -> struct(category_value, code))"
        inline_condition = is_inline(
            "entry.category_value", "size(f.classes)", "n_bytes"
        )
        fit_expr = f"""struct(f.name, f.mean, f.scale, f.median, size(f.classes) AS n_classes,
            filter({entries_expr}, entry -> {inline_condition}) AS codes)"""
        sizes_expr = "transform(features, f -> octet_length(array_join(f.classes, '')))"
        summary_df = packages_df.selectExpr(
            "model_version",
            "cutoff",
            "coalesce(global_min, 0) AS global_min",
            "coalesce(global_max, 1) AS global_max",
            "size(nodes.tree) AS n_nodes",
            f"zip_with(features, {sizes_expr}, (f, n_bytes) -> {fit_expr}) AS features",
            f"CAST(NULL AS {schemas.MODEL_SPEC}) AS spec",
        )
        vocabulary_df = packages_df.selectExpr(
            "model_version", "inline(features)"
        ).selectExpr(
            "model_version",
            "name AS feature",
            "posexplode(classes) AS (code, category_value)",
        )
        return cls(
            summary_df,
            vocabulary_df,
            packages_df.selectExpr("model_version", "inline(nodes)"),
        )

    @classmethod
    def of_model(cls, spark: SparkSession, model: RiskModel) -> ModelTables:
        limits = {
            "cutoff": model.cutoff,
            "global_min": model.global_min,
            "global_max": model.global_max,
        }
        n_nodes = len(model.nodes["node"])
        tables = _preparation_to_tables(
            spark, model.preparation, model.version, n_nodes=n_nodes, **limits
        )
        nodes_df = spark.createDataFrame(pa.table(model.nodes)).withColumn(
            "model_version", F.lit(model.version)
        )
        return cls(**tables, nodes=nodes_df.coalesce(1))

    def only(self, versions: Collection[str]) -> ModelTables:
        return ModelTables(
            *(table.filter(F.col("model_version").isin(*versions)) for table in self)
        )

    def without(self, versions: Collection[str]) -> ModelTables:
        return ModelTables(
            *(table.filter(~F.col("model_version").isin(*versions)) for table in self)
        )

    def describe_nodes(self) -> DataFrame:
        """Return every node with its model's bounds, plus feature statistics for splits and path length for leaves."""
        fits_expr = "transform(features, fit -> struct(fit.name, fit.mean, fit.scale, fit.n_classes)) AS fits"
        summary_df = broadcast_if_small(
            self.summary.selectExpr(
                "model_version", "global_min", "global_max", fits_expr
            )
        )
        nodes_df = self.nodes.join(summary_df, "model_version")
        return nodes_df.selectExpr(
            "*", "get(fits, feature) AS fit", f"{risk.node_depth('node')} AS depth"
        ).selectExpr(
            "* EXCEPT (feature, threshold, fits, fit)",
            "fit.name AS feature",
            "IF(fit IS NULL, NULL, threshold) AS threshold",
            "fit.mean AS feature_mean",
            "fit.scale AS feature_scale",
            "fit.n_classes",
            f"IF(fit IS NULL, depth + {risk.expected_depth('n_rows')}, NULL) AS leaf_length",
        )

    def versions(self) -> list[str]:
        return sorted(self.summary.select("model_version").toArrow()[0].to_pylist())

    def load(self, version: str) -> RiskModel:
        models = self.only([version]).load_all()
        if not models:
            raise ModelNotFoundError(f"version {version} has no saved package")
        return models[0]

    def in_groups(self, versions: Sequence[str]) -> Iterator[list[RiskModel]]:
        """Lazily load the given versions in groups of ``MODEL_BATCH_SIZE``."""
        return (
            self.only(group).load_all() for group in batched(versions, MODEL_BATCH_SIZE)
        )

    def load_all(self) -> list[RiskModel]:
        """Load all models, sorted by version. Raises ``BrokenPackage`` if a model's tables are inconsistent."""
        summaries, nodes = run_concurrently(
            self.summary.sparkSession, self.summary.toArrow, self.nodes.toArrow
        )
        models = []
        for summary in sorted(
            summaries.to_pylist(), key=lambda row: row["model_version"]
        ):
            version = summary["model_version"]
            model_nodes = nodes.filter(pc.equal(nodes["model_version"], version))
            if len(model_nodes) != summary["n_nodes"]:
                raise BrokenPackage(
                    f"{version} has {len(model_nodes)} of its {summary['n_nodes']} nodes"
                )
            forest = {name: model_nodes[name].to_numpy() for name in NODE_FIELDS}
            limits = summary["cutoff"], summary["global_min"], summary["global_max"]
            models.append(
                RiskModel(
                    version,
                    _preparation_from_tables(summary, self.vocabulary),
                    forest,
                    *limits,
                )
            )
        return models


class ModelStore:
    """A folder of immutable model packages. A package becomes visible only after all its tables are written.

    Versions that were never saved here are looked up in the ``existing`` tables, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        existing: Callable[[], ModelTables] | None = None,
    ):
        self._spark, self._existing = spark, existing
        self._folder = Folder(spark, path)
        self._log = CommitLog(spark, self._folder / "_commits")
        self._loaded: dict[tuple[str, str | None], RiskModel] = {}

    def has(self, batch: str) -> bool:
        return any(commit["batch"] == batch for commit in self._log.records())

    def save(self, model: RiskModel, batch: str) -> None:
        self._write(
            ModelTables.of_model(self._spark, model)._asdict(), [model.version], batch
        )

    def save_tables(self, tables: ModelTables, batch: str) -> None:
        """Save several models in one commit by copying their tables directly."""
        self._write(tables._asdict(), tables.versions(), batch)

    def save_preparation(self, preparation: Preparation, batch: str) -> None:
        """Save a fitted ``Preparation`` that has no trained forest yet."""
        self._write(_preparation_to_tables(self._spark, preparation, batch), [], batch)

    def load_preparation(self, batch: str) -> Preparation:
        summary, vocabulary = (
            self._read(name, self._folder_of_batch(batch))
            for name in ("summary", "vocabulary")
        )
        return _preparation_from_tables(
            summary.first().asDict(recursive=True), vocabulary
        )

    def versions(self) -> list[str]:
        """Return every version that has a package, in sorted order."""
        return sorted(row.model_version for row in self.packaged().distinct().collect())

    def packaged(self) -> DataFrame:
        """Return the packaged versions as a DataFrame, which may contain duplicates."""
        rows = [
            {"model_version": version}
            for commit in self._log.records()
            for version in commit["versions"]
        ]
        versions_df = create_local_df(self._spark, rows, "model_version string")
        return (
            versions_df.union(self._existing().summary.select("model_version"))
            if self._existing
            else versions_df
        )

    def package_of(self, version: str) -> str | None:
        """Return the unique folder name of the version's latest package in this store, or None."""
        return next(
            (
                c["folder"]
                for c in reversed(self._log.records())
                if version in c["versions"]
            ),
            None,
        )

    def path_of(self, version: str) -> str | None:
        folder = self.package_of(version)
        return folder and self._folder / folder

    def read(self) -> ModelTables:
        """Read all packages, keeping only the latest for each version."""
        parts = [
            [
                create_local_df(self._spark, [], columns)
                for columns in _TABLE_SCHEMAS.values()
            ]
        ]
        full_folders = []
        seen_versions = set()
        for commit in reversed(
            [commit for commit in self._log.records() if commit["versions"]]
        ):
            if superseded_versions := seen_versions.intersection(commit["versions"]):
                parts.append(
                    self._tables(commit["folder"]).without(superseded_versions)
                )
            else:
                full_folders.append(commit["folder"])
            seen_versions.update(commit["versions"])
        if full_folders:
            parts.append(self._tables(*full_folders))
        if self._existing:
            parts.append(self._existing().without(seen_versions))
        return ModelTables(
            *(reduce(DataFrame.unionByName, tables) for tables in zip(*parts))
        )

    def read_batch(self, batch: str) -> ModelTables:
        return self._tables(self._folder_of_batch(batch))

    def load_batch(self, batch: str) -> RiskModel:
        """Load the model saved under ``batch``, regardless of its version."""
        return self.read_batch(batch).load_all()[0]

    def load(self, version: str) -> RiskModel:
        """Load a model version. Raises ``ModelNotFoundError`` if missing and ``BrokenPackage`` if incomplete."""
        cache_key = version, self.package_of(version)
        if cache_key not in self._loaded:
            if cache_key[1] is None and self._existing is None:
                raise ModelNotFoundError(f"version {version} has no saved package")
            if len(self._loaded) >= MODEL_BATCH_SIZE:
                self._loaded.clear()
            self._loaded[cache_key] = (
                self._tables(cache_key[1]) if cache_key[1] else self._existing()
            ).load(version)
        return self._loaded[cache_key]

    def _write(
        self, tables: dict[str, DataFrame], versions: Sequence[str], batch: str
    ) -> None:
        if self.has(batch):
            return
        folder = self._folder.claim("package")

        def write_table(name: str) -> None:
            conform_to_schema(tables[name], _TABLE_SCHEMAS[name]).write.parquet(
                self._folder / f"{folder}/{name}"
            )

        run_concurrently(self._spark, *(partial(write_table, name) for name in tables))
        self._log.add(batch=batch, folder=folder, versions=list(versions))

    def _folder_of_batch(self, batch: str) -> str:
        for commit in self._log.records():
            if commit["batch"] == batch:
                return commit["folder"]
        raise ModelNotFoundError(f"nothing was saved as {batch}")

    def _tables(self, *folders: str) -> ModelTables:
        return ModelTables(
            *(self._read(name, *folders) for name in ModelTables._fields)
        )

    def _read(self, name: str, *folders: str) -> DataFrame:
        for folder in folders:
            if not self._folder.exists(f"{folder}/{name}"):
                raise BrokenPackage(f"{self._folder / folder} lacks its {name} table")
        paths = (self._folder / f"{folder}/{name}" for folder in folders)
        return self._spark.read.schema(struct_of(_TABLE_SCHEMAS[name])).parquet(*paths)


def _preparation_to_tables(
    spark: SparkSession, preparation: Preparation, version: str, **extra
) -> dict[str, DataFrame]:
    spec = preparation.spec
    row = {"model_version": version, **extra}
    row["features"] = [
        {name: getattr(fit, name) for name in ("name", *_FEATURE_STATS)}
        | {"codes": list(fit.codes.items())}
        for fit in preparation.fits
    ]
    if spec != TELECOM_SPEC:
        categories = [feature.name for feature in spec.categories]
        row["spec"] = {
            "id_column": spec.id_column,
            "features": spec.names,
            "categories": categories,
        }
    summary_df = create_local_df(spark, [row], schemas.MODEL_SUMMARY)
    return {
        "summary": summary_df,
        "vocabulary": preparation.vocabulary.withColumn(
            "model_version", F.lit(version)
        ),
    }


def _preparation_from_tables(summary: dict, vocabulary_df: DataFrame) -> Preparation:
    spec = FeatureSpec.of(**summary["spec"]) if summary["spec"] else TELECOM_SPEC
    if len(summary["features"]) != len(spec.features):
        raise BrokenPackage(
            f"{summary['model_version']} does not prepare the {len(spec.features)} features"
        )
    fits = []
    for feature, fit in zip(spec.features, summary["features"]):
        codes = {
            entry["category_value"]: entry["code"] for entry in reversed(fit["codes"])
        }
        fits.append(
            FeatureFit(
                feature, codes=codes, **{name: fit[name] for name in _FEATURE_STATS}
            )
        )
    model_vocabulary_df = vocabulary_df.filter(
        f"model_version = {text(summary['model_version'])}"
    )
    return Preparation(
        tuple(fits),
        model_vocabulary_df.selectExpr("feature", "category_value", "code"),
        spec,
    )
