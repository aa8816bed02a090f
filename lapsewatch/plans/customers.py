"""Queries that load customers, validate them and mark them as processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features import TYPED_FEATURES_DDL
from lapsewatch.jobs import loading
from lapsewatch.operators import cohorts, uploads
from lapsewatch.operators.customers import PENDING, PROCESSED, apply_processed_marks
from lapsewatch.plans.common import (
    create_empty_installation,
    create_installation,
    output_schema,
)
from lapsewatch.schemas import RESULT_TABLES
from lapsewatch.sources.installation import open_tables
from lapsewatch.sources.tables import Tables


@output_schema(
    f"id bigint, file_id bigint, line_no bigint, {TYPED_FEATURES_DDL}, is_processed int"
)
def seed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV files into an empty customer table, as pending rows with ids starting at 1."""
    installation = create_empty_installation(spark)
    loading.seed(installation, open_tables(spark, data_dir).read("upload_lines"))
    return installation.customers.read()


@output_schema(f"id bigint, {TYPED_FEATURES_DDL}, is_processed int, is_new boolean")
def append_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploaded customers to the existing table, as pending rows with new ids."""
    installation = create_installation(spark, data_dir)
    loading.append_uploads(
        installation, installation.existing.read("upload_lines"), "uploads"
    )
    return installation.customers.read().selectExpr(
        "*", "file_id IS NOT NULL AS is_new"
    )


@output_schema(RESULT_TABLES["file_audits"])
def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit uploaded files for missing features and extra columns before loading."""
    return uploads.audit_files(open_tables(spark, data_dir).read("upload_lines"))


@output_schema(RESULT_TABLES["rejected_lines"])
def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every uploaded line that a load would drop, with the rejection reason."""
    parsed = uploads.parse_lines(open_tables(spark, data_dir).read("upload_lines"))
    quarantine = create_empty_installation(spark).results("rejected_lines")
    quarantine.append(parsed.rejected, "uploads")
    return quarantine.read()


@output_schema("id bigint, is_valid boolean, n_bad int, bad_features string")
def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every customer against the feature domains and ranges, and quarantine invalid rows."""
    return loading.quarantine_invalid(
        create_installation(spark, data_dir), "validation"
    )


@output_schema("id bigint, is_processed int, newly_marked boolean")
def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the customers listed in ``processed_marks`` as processed."""
    installation = create_installation(spark, data_dir)
    installation.customers.mark(_read_marked_ids(installation.existing), "marks")
    return installation.customers.read().selectExpr(
        "*", "arrived_pending AND is_processed = 1 AS newly_marked"
    )


@output_schema(f"id bigint, {TYPED_FEATURES_DDL}")
def scan_by_state(
    spark: SparkSession, data_dir: str, processed: bool = False
) -> DataFrame:
    """Apply ``processed_marks`` and return the customers pending a refit, or the rest if ``processed`` is set."""
    tables = open_tables(spark, data_dir)
    return apply_processed_marks(
        tables.customers, _read_marked_ids(tables).distinct()
    ).filter(PROCESSED if processed else PENDING)


@output_schema(f"cohort string, row_no bigint, {TYPED_FEATURES_DDL}")
def generate_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic stable and at-risk test cohorts, sized at 50% and 30% of the real customer count."""
    return cohorts.generate_normal_cohorts(
        spark, _get_cohort_sizes(open_tables(spark, data_dir))
    )


@output_schema(f"row_no bigint, kind string, {TYPED_FEATURES_DDL}")
def generate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic test cohort with four anomaly types, sized at 20% of the real customer count."""
    return cohorts.generate_anomaly_cohort(
        spark, _get_cohort_sizes(open_tables(spark, data_dir)).anomaly
    )


@output_schema(
    "cohort string, n_rows bigint, n_pending bigint, first_id bigint, last_id bigint"
)
def append_test_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all three test cohorts to the customer table, then count each cohort's stored rows by id range."""
    installation = create_installation(spark, data_dir)
    sizes = _get_cohort_sizes(installation.existing)
    first_id = installation.customers.next_id("id")
    loading.append_synthetic_cohorts(installation, sizes, "cohorts")
    cohort_expr = f"""CASE WHEN id < {first_id} THEN 'existing' WHEN id < {first_id + sizes.stable} THEN 'stable'
        WHEN id < {first_id + sizes.stable + sizes.at_risk} THEN 'at_risk' ELSE 'anomaly' END AS cohort"""
    agg_exprs = (
        "count(*) AS n_rows",
        f"count_if({PENDING}) AS n_pending",
        "min(id) AS first_id",
        "max(id) AS last_id",
    )
    return (
        installation.customers.read()
        .groupBy(F.expr(cohort_expr))
        .agg(*map(F.expr, agg_exprs))
    )


def _read_marked_ids(tables: Tables) -> DataFrame:
    return tables.read("processed_marks").selectExpr("customer_id AS id")


def _get_cohort_sizes(tables: Tables) -> cohorts.CohortSizes:
    return cohorts.CohortSizes.in_proportion_to(tables.customers.count())
