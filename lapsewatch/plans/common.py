"""What the ready-made queries share."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.errors import NothingToDo
from lapsewatch.session import create_local_df, make_scratch_path, conform_to_schema
from lapsewatch.sources.installation import Installation, open_tables

log = logging.getLogger(__name__)

# The present for queries that look back in time or stamp a change, unless they are given another.
AS_OF = datetime(2025, 1, 1)

Query = Callable[..., DataFrame]


def output_schema(columns: str) -> Callable[[Query], Query]:
    """State a query's columns. If it lacks a model or customers, it logs why and gives these columns with no rows."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
            try:
                return conform_to_schema(query(spark, data_dir, **options), columns)
            except NothingToDo as reason:
                log.warning("%s has no rows: %s", query.__name__, reason)
                return create_local_df(spark, [], columns)

        run.output_columns = columns
        return run

    return decorate


def create_installation(spark: SparkSession, data_dir: str) -> Installation:
    """A fresh installation that starts from the input tables."""
    return Installation(
        spark, make_scratch_path(spark, "installation"), open_tables(spark, data_dir)
    )


def create_empty_installation(spark: SparkSession) -> Installation:
    return Installation(spark, make_scratch_path(spark, "installation"))
