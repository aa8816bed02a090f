"""Model registry queries and updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.jobs import versions
from lapsewatch.operators import registry, run_history
from lapsewatch.plans.common import AS_OF, create_installation, output_schema
from lapsewatch.sources.installation import open_tables

_VERSION_FIELDS = "model_path string, trained_on_records bigint, notes string, training_date timestamp_ntz, is_active boolean"
VERSION_STATE_SCHEMA = f"model_version string, {_VERSION_FIELDS}"


@output_schema(
    f"model_version string, recency bigint, {_VERSION_FIELDS}, n_entries bigint"
)
def registry_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each model version, newest first. At most one version is active."""
    return registry.rank_by_recency(
        registry.get_current_state(open_tables(spark, data_dir).read("model_registry"))
    )


@output_schema(
    """n_entries bigint, n_versions bigint, latest_training_date timestamp_ntz, active_version string,
    active_records bigint, next_version string"""
)
def registry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the registry in a single row, including the next model version name."""
    return registry.summarise(open_tables(spark, data_dir).read("model_registry"))


@output_schema(VERSION_STATE_SCHEMA)
def activate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending activations, leaving only the most recently activated version active."""
    return _get_state_after_changes(spark, data_dir, "activate")


@output_schema(VERSION_STATE_SCHEMA)
def upsert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending updates as upserts: update existing versions and insert new ones as active."""
    return _get_state_after_changes(spark, data_dir, "update")


@output_schema(VERSION_STATE_SCHEMA)
def rollback_model(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Treat the active version as degraded, roll back to the latest eligible alternative and log an alert."""
    installation = create_installation(spark, data_dir)
    versions.roll_back(installation, now, "rollback")
    return registry.get_current_state(installation.registry.read())


@output_schema(
    """model_version string, revision bigint, source string, source_id bigint, model_path string,
    trained_on_records bigint, notes string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_active boolean"""
)
def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending changes and return each version's revisions with their validity intervals (SCD Type 2)."""
    installation = create_installation(spark, data_dir)
    versions.apply_changes(
        installation, installation.existing.read("registry_changes"), "calls"
    )
    return registry.build_revision_history(installation.registry.read())


@output_schema(
    """model_version string, n_entries bigint, n_runs bigint, n_degraded bigint, mean_ks_distance double,
    last_status string, n_alerts bigint, n_critical bigint"""
)
def version_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registry entries, run results and alerts by model version."""
    tables = open_tables(spark, data_dir)
    return run_history.build_version_scorecard(
        tables.read("model_registry"), tables.runs, tables.read("run_alerts")
    )


def _get_state_after_changes(
    spark: SparkSession, data_dir: str, change_type: str
) -> DataFrame:
    installation = create_installation(spark, data_dir)
    changes = installation.existing.read("registry_changes").filter(
        F.col("change_type") == change_type
    )
    versions.apply_changes(installation, changes, change_type)
    return registry.get_current_state(installation.registry.read())
