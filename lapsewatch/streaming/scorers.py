"""Stream scoring that requires only a saved scorer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.streaming.runner import trigger


def score_into(
    scorer: Transformer,
    stream_df: DataFrame,
    path: str,
    columns: Sequence[str] = ("*",),
    every: str | None = None,
) -> StreamingQuery:
    """Score each incoming row and append the selected ``columns`` to the Parquet table at ``path``, exactly once.

    The checkpoint is also stored under ``path``, so a restarted query resumes where it stopped.
    """
    scored_df = scorer.transform(stream_df).select(*columns)
    writer = scored_df.writeStream.format("parquet").option(
        "checkpointLocation", f"{path}/_progress"
    )
    return writer.trigger(**trigger(every)).start(path)
