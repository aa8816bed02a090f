"""Streaming job that applies activate and update events to the model registry."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.jobs.versions import apply_changes
from lapsewatch.sources.installation import Installation
from lapsewatch.streaming.runner import start


def follow_changes(
    site: Installation, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the registry as if every change event so far had been applied exactly once and in order.

    Each micro-batch appends only its new events. Registry state is derived from all entries, so a late event can
    still change the effect of an earlier micro-batch.
    """
    return start(site, "registry_calls", changes, partial(apply_changes, site), every)
