"""Helpers for comparing results and simulating job crashes."""

from __future__ import annotations

import math
from contextlib import contextmanager
from unittest import mock

import duckdb
import numpy as np
import pandas as pd

from lapsewatch.schemas import INPUT_TABLES
from lapsewatch.sources.files import CommitLog
from lapsewatch.sources.installation import Installation


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in (*INPUT_TABLES, "orders"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within the tolerance."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        return [repr(value) for name, value in row.items() if name not in float_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name, value in actual_row.items():
            if name in float_columns and None not in (value, expected_row[name]):
                matches = math.isclose(
                    value, expected_row[name], rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                matches = value == expected_row[name]
            assert matches, f"{name} differs:\n  {actual_row}\n  {expected_row}"


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the SQL result, comparing only the columns the query returns."""
    expected = run_sql(data_dir, sql)
    assert_same_rows(collect_rows(df.select(*expected[0])), expected)


def rank_correlation(left, right) -> float:
    return np.corrcoef(
        pd.Series(np.asarray(left)).rank(), pd.Series(np.asarray(right)).rank()
    )[0, 1]


@contextmanager
def configured(spark, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def disable_partition_coalescing(spark):
    """Disable AQE partition coalescing so that groups span partitions, as they do in large tables."""
    return configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def reopen_installation(installation: Installation) -> Installation:
    """Return a new Installation for the same path, simulating an application restart."""
    return Installation(installation.spark, installation.path, installation.existing)


class SimulatedCrash(BaseException):
    """Simulates the application being killed. Extends BaseException to bypass ordinary exception handlers."""


@contextmanager
def stopping_after(n_commits: int, error: type[BaseException] = SimulatedCrash):
    """Allow the first `n_commits` commits, then raise `error` instead of committing."""
    original_add = CommitLog.add
    remaining_commits = iter(range(n_commits))

    def add_or_raise(log, **record):
        if next(remaining_commits, None) is None:
            raise error("stopped by the test")
        original_add(log, **record)

    with mock.patch.object(CommitLog, "add", add_or_raise):
        yield


def run_with_crashes(installation: Installation, job) -> int:
    """Retry a job until it completes, crashing each attempt at its second commit. Return the number of crashes."""
    for n_crashes in range(50):
        try:
            with stopping_after(1):
                job(reopen_installation(installation))
            return n_crashes
        except SimulatedCrash:
            continue
    raise AssertionError("the job makes no progress")
