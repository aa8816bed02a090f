"""Snapshots of prepared feature matrices, stored by run date with a one-week retention period."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.schemas import FEATURE_MATRIX
from lapsewatch.session import create_local_df, conform_to_schema
from lapsewatch.sources.files import CommitLog, Folder

RETENTION_DAYS = 7


class Snapshots:
    """A store with one snapshot per run date, written as Parquet or as CSV with a header.

    A replaced or expired snapshot immediately becomes invisible to all readers. Its files are deleted if this instance
    wrote them; files from earlier runs are listed by ``retired_folders`` and left for external storage cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention_days: int = RETENTION_DAYS,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._keep_days = retention_days
        self._format = file_format
        self._folder = Folder(spark, path)
        self._log = CommitLog(spark, self._folder / "_commits")

    def write(
        self,
        matrix_df: DataFrame,
        run_date: date,
        version: str | None = None,
        batch: str | None = None,
    ) -> None:
        """Overwrite the snapshot for ``run_date`` and expire those at least ``retention_days`` older.

        Empty input is a no-op. A training run passes the model ``version`` it produces and its ``batch``, which makes
        the write idempotent.
        """
        if (
            batch
            and any(commit.get("batch") == batch for commit in self._log.records())
        ) or matrix_df.isEmpty():
            return
        folder = self._folder.claim(str(run_date))
        conform_to_schema(matrix_df, FEATURE_MATRIX).write.save(
            self._folder / folder, self._format, header=True
        )
        cutoff = run_date - timedelta(days=self._keep_days)
        self._log.add(
            date=str(run_date),
            folder=folder,
            format=self._format,
            expires=str(cutoff),
            version=version,
            batch=batch,
        )
        for retired_folder in self._retired():
            self._folder.release(retired_folder)

    def read(self) -> DataFrame:
        """Read all current snapshots with their ``snapshot_date``."""
        reader = self._spark.read.schema(FEATURE_MATRIX).option("header", True)
        dfs = [
            reader.load(self._folder / commit["folder"], commit["format"]).select(
                F.to_date(F.lit(day)), "*"
            )
            for day, commit in self._current().items()
        ]
        return reduce(
            DataFrame.union,
            dfs,
            create_local_df(self._spark, [], f"snapshot_date date, {FEATURE_MATRIX}"),
        )

    def versions(self) -> DataFrame:
        """Return each current snapshot's date and the ``model_version`` of the training run that wrote it, if any."""
        rows = [
            {
                "snapshot_date": date.fromisoformat(day),
                "model_version": commit.get("version"),
            }
            for day, commit in self._current().items()
        ]
        return create_local_df(
            self._spark, rows, "snapshot_date date, model_version string"
        )

    def retired_folders(self) -> list[str]:
        return [
            self._folder / name for name in self._retired() if self._folder.exists(name)
        ]

    def _current(self) -> dict[str, dict]:
        current = {}
        for commit in self._log.records():
            current = {
                day: c for day, c in current.items() if day > commit["expires"]
            } | {commit["date"]: commit}
        return current

    def _retired(self) -> list[str]:
        current = self._current().values()
        return [
            commit["folder"] for commit in self._log.records() if commit not in current
        ]
