"""The customer table and its work queue. Updating a customer's processed flag never rewrites the row."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators.customers import (
    PROCESSED,
    apply_latest_flags,
    apply_processed_marks,
)
from lapsewatch.sources.stored import (
    Commit,
    StoredTable,
    get_live_commits,
    is_overwrite,
)

_FLAGS = "id bigint, is_processed int, step int"


class CustomerTable(StoredTable):
    """Customer rows with flag updates stored separately, as id lists and as consumed commit log positions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        existing: Callable[[], DataFrame] | None = None,
        columns: str = schemas.CUSTOMERS,
    ):
        super().__init__(spark, path, columns, existing)

    def position(self) -> int:
        """Return the commit log position, which increases with every change and identifies the current state."""
        return len(self._commits())

    def generation(self) -> int:
        """Return how many times the table has been seeded. Customer ids are stable only within a generation."""
        return sum(
            is_overwrite(commit) and "first_free" not in commit
            for commit in self._commits()
        )

    def processed_state(self) -> int:
        """Return the position of the last change to processed customers, ignoring pending appends and compactions."""
        changes = (
            (
                is_overwrite(commit)
                if commit["kind"] == "replace"
                else not commit.get("all_pending")
            )
            for commit in self._commits()
        )
        return max(
            (position for position, changed in enumerate(changes, start=1) if changed),
            default=0,
        )

    def revise(self, customers_df: DataFrame, batch: str) -> None:
        """Overwrite the table with a corrected copy in which every id still refers to the same customer."""
        if not self.has(batch):
            self.replace(customers_df, batch, first_free=self.next_id("id"))

    def next_id(self, column: str) -> int:
        """Return an id greater than any used in this generation, including those of deleted customers."""
        next_from_rows = super().next_id(column)
        first_free = self.noted("first_free")
        return next_from_rows if first_free is None else max(next_from_rows, first_free)

    def mark(self, ids_df: DataFrame, batch: str) -> None:
        """Mark the customers with the given ``id``s as processed. Duplicate and unknown ids are ignored."""
        self._set_flag(ids_df.select("id").distinct(), 1, batch)

    def mark_all(self, position: int, batch: str) -> None:
        """Mark all customers present at ``position`` as processed, unless requeued since. Runs no Spark job."""
        if not self.has(batch):
            self._log.add(kind="consumed", batch=batch, position=position)

    def requeue(self, ids_df: DataFrame, batch: str) -> None:
        """Reset the customers with the given ``id``s to pending. Duplicate and unknown ids are ignored."""
        processed_df = self.read().filter(PROCESSED).select("id")
        self._set_flag(
            processed_df.join(ids_df.select("id").distinct(), "id"), 0, batch
        )

    def read(self, position: int | None = None) -> DataFrame:
        """Read the customers, optionally as of ``position``. ``arrived_pending`` is their status before any marking."""
        commits = self._commits()[:position]
        live_commits = get_live_commits(commits)
        consumed = max(
            (
                commit["position"]
                for commit in live_commits
                if commit["kind"] == "consumed"
            ),
            default=0,
        )
        boundary = max(0, consumed - (len(commits) - len(live_commits)))
        flag_commits = [
            commit for commit in live_commits[boundary:] if commit["kind"] == "marks"
        ]
        any_requeued = any(commit.get("flag") == 0 for commit in flag_commits)
        df = self._rows(live_commits[boundary:]).selectExpr(
            "*", "is_processed = 0 AS arrived_pending"
        )
        if flag_commits and not any_requeued:
            df = apply_processed_marks(
                df, self._parquet(flag_commits, "id bigint").distinct()
            )
        if boundary:
            consumed_df = self._rows(live_commits[:boundary]).selectExpr(
                "*", "is_processed = 0 AS arrived_pending"
            )
            df = consumed_df.withColumn("is_processed", F.lit(1)).unionByName(df)
        if any_requeued:
            # Files with only an id column are processed marks and predate any requeue.
            df = apply_latest_flags(
                df,
                self._parquet(flag_commits, _FLAGS).fillna(
                    {"is_processed": 1, "step": 0}
                ),
            )
        return df

    def _set_flag(self, ids_df: DataFrame, flag: int, batch: str) -> None:
        flags_df = ids_df.selectExpr(
            "id", f"{flag} AS is_processed", f"{self.position()} AS step"
        )
        self._write("marks", flags_df, _FLAGS, batch, flag=flag)

    def _save(self, df: DataFrame, commit: Commit) -> dict[str, Any]:
        super()._save(df, commit)
        return {
            "all_pending": commit["kind"] == "append"
            and self._rows([commit]).filter(PROCESSED).isEmpty()
        }
