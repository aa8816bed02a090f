"""Query plans that run each streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import schemas
from lapsewatch.features import TYPED_FEATURES_DDL
from lapsewatch.operators.registry import get_current_state
from lapsewatch.plans.common import (
    create_empty_installation,
    create_installation,
    output_schema,
)
from lapsewatch.plans.registry import VERSION_STATE_SCHEMA
from lapsewatch.plans.training import RUN_METRIC_FIELDS
from lapsewatch.sources.installation import open_tables
from lapsewatch.streaming import customers, registry, requests


@output_schema(
    f"file_id bigint, line_no bigint, {TYPED_FEATURES_DDL}, is_processed int"
)
def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded files into the customer table as they arrive, quarantining invalid lines."""
    installation = create_empty_installation(spark)
    customers.ingest_lines(
        installation, open_tables(spark, data_dir).stream("upload_lines")
    ).awaitTermination()
    return installation.customers.read()


@output_schema(
    f"""arrival_month date, model_version string, new_records bigint, trained_on_records bigint,
    total_records_scored bigint, global_min double, global_max double, {RUN_METRIC_FIELDS}"""
)
def stream_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit, calibrate and evaluate on each month's new customers in a fresh installation, and return the run log."""
    installation = create_empty_installation(spark)
    customers.retrain_on_history(installation, open_tables(spark, data_dir).customers)
    return installation.runs.read().selectExpr(
        "*", "trunc(date(arrived_through), 'month') AS arrival_month"
    )


@output_schema(schemas.RESULT_TABLES["training_window"])
def stream_training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the sliding training window of the most recent customers as new ones arrive."""
    installation = create_empty_installation(spark)
    customers.keep_training_window(
        installation, open_tables(spark, data_dir).stream("raw_customers")
    ).awaitTermination()
    return installation.results("training_window").read()


@output_schema(schemas.RESULT_TABLES["daily_risk"])
def stream_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate customer counts, anomaly counts and risk scores by day and market, including late data."""
    installation = create_installation(spark, data_dir)
    customers.keep_daily_risk(
        installation, installation.existing.stream("raw_customers")
    ).awaitTermination()
    return installation.results("daily_risk").read()


@output_schema(
    "request_id bigint, risk_score double, risk_tier string, anomaly_label int, summary string, model_version string"
)
def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and serve each single-customer request exactly once, as it arrives."""
    installation = create_installation(spark, data_dir)
    requests.answer(
        installation, installation.existing.stream("api_requests")
    ).awaitTermination()
    return installation.results("answers").read()


@output_schema(
    "request_id bigint, item_no int, model_version string, risk_score double, anomaly_label int"
)
def stream_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested customer with the model that was active when the request was received."""
    installation = create_installation(spark, data_dir)
    requests.score_as_received(
        installation, installation.existing.stream("api_requests")
    ).awaitTermination()
    return installation.results("request_scores").read()


@output_schema(schemas.RESULT_TABLES["request_quality"])
def stream_request_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each caller's accepted, invalid and malformed requests per day as they arrive."""
    installation = create_empty_installation(spark)
    requests.watch_quality(
        installation, open_tables(spark, data_dir).stream("api_requests")
    ).awaitTermination()
    return installation.results("request_quality").read()


@output_schema(VERSION_STATE_SCHEMA)
def stream_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply activation and update events to the registry, handling late and duplicate events."""
    installation = create_installation(spark, data_dir)
    registry.follow_changes(
        installation, installation.existing.stream("registry_changes")
    ).awaitTermination()
    return get_current_state(installation.registry.read())
