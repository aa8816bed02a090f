"""Shared utilities for corpus operators: id handling, scratch tables and per-worker object caching."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.session import get_shared_folder
from lapsewatch.sources.files import Folder

# A word is a sequence of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_col``.

    When ids are already unique, as expected, the check reads only the id column and full rows are not shuffled.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if (
        non_null_df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .isEmpty()
    ):
        return non_null_df
    return (
        non_null_df.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(content_col)).alias("_row"))
        .select("_row.*")
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, with null text replaced by an empty string."""
    return deduplicate_by_id(
        docs_df.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
        )
    )


def only(df: DataFrame, keys_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep rows whose key is in ``keys_df`` (semi join). Avoids a shuffle if the keys are small enough to broadcast."""
    return _filter_by_keys(df, keys_df, key, "left_semi")


def without(df: DataFrame, keys_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows whose key is in ``keys_df`` (anti join)."""
    return _filter_by_keys(df, keys_df, key, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    lookup_df = broadcast_if_small(keys_df.select(F.col(key).alias("_listed")))
    return df.join(lookup_df, df[key] == lookup_df["_listed"], how)


def count_text_bytes(texts_df: DataFrame) -> int:
    return texts_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: TOKENIZER_DIR). Executors do not need the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily builds an object once per Python worker and caches it."""
    return partial(
        _get_or_build, spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})
    )


@contextmanager
def shipped[T](
    spark: SparkSession, build: Callable[[], T]
) -> Iterator[Callable[[], T]]:
    """Like ``cache_per_worker``, but destroy the broadcast on exit. Work that uses it must finish within the block."""
    getter = cache_per_worker(spark, build)
    try:
        yield getter
    finally:
        getter.args[0].destroy()


def _get_or_build(broadcast: Broadcast) -> Any:
    if "built" not in broadcast.value:
        broadcast.value["built"] = cloudpickle.loads(broadcast.value["build"])()
    return broadcast.value["built"]


class ScratchDir:
    """A new folder under ``spark.checkpoint.dir`` for one operator's intermediate tables, removed when it is done.

    Whatever the operator returns must therefore be checkpointed before the ``with`` block ends.
    """

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, get_shared_folder(spark))
        self._name = self._shared.claim("scratch")
        self.path = self._shared / self._name

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        self._shared.release(self._name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        return store(df, f"{self.path}/{name}")


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Row groups are kept small because individual rows may be large."""
    df.write.options(compression="zstd").option(
        "parquet.block.size", 16 * 2**20
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
