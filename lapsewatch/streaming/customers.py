"""Streaming jobs for uploads and new customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.jobs import daily, loading
from lapsewatch.jobs.alerts import alerting_on_failure
from lapsewatch.operators import tallies
from lapsewatch.operators.customers import conform, find_window_start
from lapsewatch.operators.ordered import get_top_n
from lapsewatch.session import (
    checkpoint,
    collect_at_most,
    make_small_file_writer,
    conform_to_schema,
)
from lapsewatch.settings import FOREST, LIMITS, MAX_DAYS, ForestSettings, HealthLimits
from lapsewatch.sources import csv_files
from lapsewatch.sources.files import Folder
from lapsewatch.sources.installation import Installation
from lapsewatch.streaming.runner import start


def ingest_lines(
    site: Installation, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of uploaded lines and quarantine invalid ones. Each file must arrive in a single micro-batch."""
    return start(
        site,
        "ingest",
        lines,
        lambda batch_df, batch_name: loading.append_uploads(site, batch_df, batch_name),
        every,
    )


def ingest_csv_folder(
    site: Installation, folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest CSV files as they land in ``folder``, with the same handling as ``ingest_lines``."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        loading.append_uploads(site, csv_files.number_lines(batch_df), batch_name)

    return start(
        site,
        "ingest_csv",
        csv_files.stream_text(site.spark, folder),
        process_batch,
        every,
    )


def retrain(
    site: Installation,
    arrivals: DataFrame,
    every: str | None = None,
    settings: ForestSettings = FOREST,
    limits: HealthLimits = LIMITS,
) -> StreamingQuery:
    """Append each micro-batch of customers as unprocessed and run the daily job. Rows must already have ids."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with alerting_on_failure(site):
            if batch_df.isEmpty():
                return
            site.customers.append(batch_df, batch_name)
        daily.run_daily(site, settings, limits)

    return start(
        site,
        "retrain",
        conform(arrivals).withColumn("is_processed", F.lit(0)),
        process_batch,
        every,
    )


def retrain_on_history(
    site: Installation, customers: DataFrame, settings: ForestSettings = FOREST
) -> None:
    """Replay a customer table through ``retrain``, one calendar month at a time, oldest first."""
    with_month_df = customers.withColumn(
        "month", F.expr("12 * year(created_at) + month(created_at)")
    )
    months = sorted(
        row["month"]
        for row in collect_at_most(
            with_month_df.select("month").distinct(), MAX_DAYS, "months"
        )
    )
    # Spark's file source ignores directories whose names start with an underscore, which hides the staging directory.
    source_dir = Folder(site.spark, site / "history")
    staging_dir = source_dir.claim("_waiting")
    make_small_file_writer(with_month_df).partitionBy("month").parquet(
        source_dir / staging_dir
    )
    stream_df = (
        site.spark.readStream.schema(customers.schema)
        .option("recursiveFileLookup", True)
        .parquet(source_dir.path)
    )
    for month in months:
        if not source_dir.exists(str(month)):
            source_dir.publish(f"{staging_dir}/month={month}", str(month))
        retrain(site, stream_df, settings=settings).awaitTermination()


def keep_training_window(
    site: Installation,
    arrivals: DataFrame,
    every: str | None = None,
    size: int = FOREST.window_size,
) -> StreamingQuery:
    """Maintain the ``training_window`` table: the ``size`` customers with the highest ids, ranked by ``recency``."""
    window_table = site.results("training_window")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        candidates_df = (
            window_table.read()
            .union(conform_to_schema(batch_df, window_table.columns, fill=True))
            .drop("recency")
        )
        first_id, count = find_window_start(candidates_df, size)
        if count:
            window_table.replace(
                get_top_n(
                    candidates_df.filter(f"id >= {first_id}"), ["id"], size, "recency"
                ),
                batch_name,
            )

    return start(site, "training_window", conform(arrivals), process_batch, every)


def keep_daily_risk(
    site: Installation, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Score new customers with the serving model and update ``daily_risk``. State is one row per day and market."""
    daily_risk_df = tallies.daily_risk(
        site.serving_model().score(arrivals.filter("market_id IS NOT NULL"))
    )
    table = site.results("daily_risk")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Checkpointing forces evaluation even if the batch was already written, so Spark still commits its state.
        table.append(checkpoint(batch_df), batch_name)

    return start(site, "daily_risk", daily_risk_df, process_batch, every, "update")
