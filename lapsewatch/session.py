"""Spark session setup, shared storage paths and DataFrame utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
FILE_ROWS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the CLI and tests. The library itself runs on any session without changing its config."""
    builder = SparkSession.builder.appName("lapsewatch")
    if master:
        builder = builder.master(master)
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``; only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lapsewatch-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def make_small_file_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that caps rows per file for parallel reads; a huge Parquet row group is read by a single task."""
    return rows.write.option("maxRecordsPerFile", FILE_ROWS)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for heavy work on a scan or checkpoint: one per input split, and at least one per core."""
    return max(
        rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )


def ensure_parallelism(rows: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition a scan or checkpoint if it has fewer partitions than cores. Large inputs are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism, *partition_keys)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@cache
def struct_of(columns: str) -> StructType:
    """Parse a DDL column list."""
    return StructType.fromDDL(columns)


def conform_to_schema(rows: DataFrame, columns: str, fill: bool = False) -> DataFrame:
    """Select and cast the given DDL columns in schema order. With ``fill``, add missing columns as nulls."""
    existing_columns = set(rows.columns) if fill else None
    cast_exprs = (
        f"CAST({'NULL' if fill and field.name not in existing_columns else field.name} AS {field.dataType.simpleString()})"
        f" AS {field.name}"
        for field in struct_of(columns)
    )
    return rows.selectExpr(*cast_exprs)


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], columns: str
) -> DataFrame:
    """Create a DataFrame from a few local rows with the given DDL schema; missing values become null."""
    schema = struct_of(columns)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_at_most(
    rows: DataFrame, limit: int, description: str
) -> list[dict[str, Any]]:
    """Collect a small result to the driver, raising an error rather than truncating if it exceeds ``limit`` rows."""
    arrow_table = rows.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(f"more than {limit} {description}")
    return arrow_table.to_pylist()
