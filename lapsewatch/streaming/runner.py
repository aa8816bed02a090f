"""Helpers for starting streaming queries that write micro-batches to an installation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.sources.installation import Installation


def trigger(every: str | None) -> dict[str, str | bool]:
    return {"processingTime": every} if every else {"availableNow": True}


def start(
    site: Installation,
    name: str,
    stream_df: DataFrame,
    handle: Callable[[DataFrame, str], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handle`` with each micro-batch and its batch name.

    ``every`` is the trigger interval, such as ``"1 minute"``; if None, the query processes all available data and
    stops. The checkpoint is stored alongside the output tables, so a restarted query resumes where it stopped.
    """
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, batch_id: handle(batch_df, f"{name}/{batch_id}"))
        .option("checkpointLocation", site / f"streams/{name}")
        .trigger(**trigger(every))
        .start()
    )
