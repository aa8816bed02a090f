"""Parquet tables with atomic, idempotent writes, so jobs can be interrupted and retried at any point.

Each write goes to its own folder and becomes visible only once a commit references it. Readers never see a partial
write, and a write retried under the same batch name is skipped. Files are never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.session import (
    make_small_file_writer,
    create_local_df,
    struct_of,
    conform_to_schema,
)
from lapsewatch.sources.files import CommitLog, Folder

Commit = dict[str, Any]
Merge = Callable[[DataFrame], DataFrame]

MAX_PARTS = 32

_EXISTING_ROWS_COMMIT: Commit = {"kind": "append", "batch": None, "folder": None}
_COMPACTION_PREFIX = "compaction/"


class StoredTable:
    """A table with the schema given by ``columns``. Any ``existing`` rows are its initial content, read in place."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        existing: Callable[[], DataFrame] | None = None,
    ):
        self.spark, self.columns = spark, columns
        self._folder = Folder(spark, path)
        self._log = CommitLog(spark, self._folder / "_commits")
        self._existing = existing

    def has(self, batch: str) -> bool:
        return any(commit["batch"] == batch for commit in self._log.records())

    def is_new(self) -> bool:
        """Return whether the table has no ``existing`` source and no commits."""
        return not self._commits()

    def append(self, df: DataFrame, batch: str, **notes: Any) -> None:
        """Append ``df`` unless this batch is already committed. Missing columns are filled with nulls.

        Any ``notes`` are stored as metadata in the same commit.
        """
        self._write("append", df, self.columns, batch, **notes)

    def replace(self, df: DataFrame, batch: str, **notes: Any) -> None:
        """Overwrite the table unless this batch is already committed. ``df`` may be derived from the table itself."""
        self._write("replace", df, self.columns, batch, **notes)

    def read(self) -> DataFrame:
        return self._rows(get_live_commits(self._commits()))

    def read_batch(self, batch: str) -> DataFrame:
        """Read only the rows written by ``batch``."""
        return self._rows(
            [commit for commit in self._log.records() if commit["batch"] == batch]
        )

    def noted(self, key: str) -> Any:
        """Return the latest commit metadata value for ``key`` since the last overwrite, or None."""
        for commit in reversed(self._commits()):
            if commit.get(key) is not None or is_overwrite(commit):
                return commit.get(key)
        return None

    def next_id(self, column: str) -> int:
        max_row = (
            self._rows(get_live_commits(self._commits()))
            .select(column)
            .orderBy(F.desc(column))
            .first()
        )
        return max_row[0] + 1 if max_row else 1

    def compact(self, max_parts: int = MAX_PARTS) -> None:
        """Rewrite the table as one commit if it has more than ``max_parts`` live commits, to keep reads fast."""
        commits = self._commits()
        if len(get_live_commits(commits)) > max_parts:
            self.replace(self.read(), f"{_COMPACTION_PREFIX}{len(commits)}")

    def retired_folders(self) -> list[str]:
        """Return the folders superseded by a replace commit. They can be deleted once in-flight reads finish."""
        commits = self._commits()
        superseded = commits[: len(commits) - len(get_live_commits(commits))]
        return [
            self._folder / commit["folder"]
            for commit in superseded
            if commit.get("folder")
        ]

    def _commits(self) -> list[Commit]:
        return [_EXISTING_ROWS_COMMIT] * bool(self._existing) + self._log.records()

    def _write(
        self, kind: str, df: DataFrame, columns: str, batch: str, **notes: Any
    ) -> None:
        if not self.has(batch):
            commit = {"kind": kind, "batch": batch, "folder": self._folder.claim(kind)}
            self._log.add(
                **commit,
                **notes,
                **self._save(conform_to_schema(df, columns, fill=True), commit),
            )

    def _save(self, df: DataFrame, commit: Commit) -> dict[str, Any]:
        """Write a commit's rows and return any extra metadata to record in the commit."""
        make_small_file_writer(df).parquet(self._folder / commit["folder"])
        return {}

    def _rows(self, commits: Sequence[Commit]) -> DataFrame:
        data_commits = [
            commit
            for commit in commits
            if commit["kind"] in ("append", "replace") and commit["folder"]
        ]
        dfs = [self._parquet(data_commits, self.columns)] if data_commits else []
        if _EXISTING_ROWS_COMMIT in commits:
            dfs.append(conform_to_schema(self._existing(), self.columns, fill=True))
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_df(self.spark, [], self.columns)
        )

    def _parquet(self, commits: Sequence[Commit], columns: str) -> DataFrame:
        reader = self.spark.read.schema(struct_of(columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(self._folder / commit["folder"] for commit in commits))


class DatedTable(StoredTable):
    """A table of request results that can be read efficiently by ``received_at`` date, regardless of its size.

    Each commit records the dates it contains, and compaction partitions the rows by date.
    """

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for the given dates. Commits with no matching date are pruned before file listing."""
        requested_dates, parts = set(map(str, dates)), []
        for commit in get_live_commits(self._commits()):
            matching_dates = requested_dates.intersection(
                commit.get("dates", requested_dates)
            )
            if commit.get("by_date"):
                parts += [
                    {**commit, "folder": f"{commit['folder']}/request_date={day}"}
                    for day in matching_dates
                ]
            elif matching_dates:
                parts.append(commit)
        return self._rows(parts).filter(F.to_date("received_at").isin(*dates))

    def _save(self, df: DataFrame, commit: Commit) -> dict[str, Any]:
        partition_by_date = commit["kind"] == "replace"
        if partition_by_date:
            dated_df = df.withColumn("request_date", F.to_date("received_at")).hint(
                "rebalance", "request_date"
            )
            dated_df.write.partitionBy("request_date").parquet(
                self._folder / commit["folder"]
            )
        else:
            super()._save(df, commit)
        return {
            "by_date": partition_by_date,
            "dates": list(map(str, collect_request_dates(self._rows([commit])))),
        }


class RegistryTable(StoredTable):
    """The full history of registry entries. The active entry is stored in the metadata of the commit that set it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        existing: Callable[[], DataFrame] | None = None,
    ):
        super().__init__(spark, path, schemas.REGISTRY_LOG, existing)

    def read(self) -> DataFrame:
        active_id, df = self.noted("active_entry"), super().read()
        return (
            df
            if active_id is None
            else df.withColumn("is_active", F.expr(f"int(entry_id = {active_id})"))
        )


class MergedTable(StoredTable):
    """A merge-on-read table of running aggregates: ``merge`` combines the appended deltas into one row per key.

    The cost of an append scales with the delta, not the table. Deltas are periodically compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        merge: Merge,
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, columns)
        self._merge, self._max_parts = merge, max_parts

    def append(self, df: DataFrame, batch: str, **notes: Any) -> None:
        super().append(df, batch, **notes)
        self.compact(self._max_parts)

    def read(self) -> DataFrame:
        return self._merge(super().read())


def collect_request_dates(requests_df: DataFrame) -> list[date]:
    return sorted(requests_df.selectExpr("collect_set(date(received_at))").first()[0])


def is_overwrite(commit: Commit) -> bool:
    return commit["kind"] == "replace" and not commit["batch"].startswith(
        _COMPACTION_PREFIX
    )


def get_live_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits from the last replace commit onward, or all of them if there is none."""
    return commits[
        max(
            (index for index, c in enumerate(commits) if c["kind"] == "replace"),
            default=0,
        ) :
    ]
