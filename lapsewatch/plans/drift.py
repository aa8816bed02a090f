"""Customer drift reports and comparisons of saved models (all by default, or those in ``versions``)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.errors import ModelNotFoundError
from lapsewatch.jobs import segments
from lapsewatch.operators import cohorts, comparisons, drift, uploads
from lapsewatch.operators.comparisons import report_by_model_group
from lapsewatch.operators.customers import PROCESSED
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.plans.common import create_installation, output_schema
from lapsewatch.session import checkpoint, run_concurrently, ensure_parallelism
from lapsewatch.sources.installation import open_tables
from lapsewatch.sources.tables import Tables


@output_schema(
    "feature string, ks_distance double, ks_band string, pending_mean double, processed_mean double"
)
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between pending and processed customers."""
    customers, model = open_tables(spark, data_dir).customers_and_model()
    return drift.compute_feature_drift(model.preparation.apply(customers))


@output_schema(
    """market_id bigint, n_pending bigint, n_processed bigint, ks_distance double, pending_anomaly_pct double,
    processed_anomaly_pct double"""
)
def market_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score drift between pending and processed customers in each market."""
    return drift.compute_market_drift(_load_scored_customers(spark, data_dir))


@output_schema(
    """arrival_date date, n_customers bigint, mean_score double, std_score double, anomaly_rate_pct double,
    ks_distance double"""
)
def daily_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the serving model's daily health metrics, grouping customers by arrival date."""
    return drift.compute_daily_drift(_load_scored_customers(spark, data_dir))


@output_schema("week_a date, week_b date, n_a bigint, n_b bigint, ks_distance double")
def approx_ks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compact score summary per arrival week and use the summaries to estimate pairwise KS distances."""
    return drift.estimate_weekly_ks_distances(
        segments.summarise_weekly_scores(create_installation(spark, data_dir), "weeks")
    )


@output_schema(
    """model_version string, lowest_score double, highest_score double, widened_min double, widened_max double,
    n_clipped bigint, fresh_cutoff double"""
)
def score_bounds(
    spark: SparkSession, data_dir: str, versions: Sequence[str] = ()
) -> DataFrame:
    """Check each saved model's score bounds and cutoff against the current customers."""
    customers, model_groups = _load_customers_and_models(
        open_tables(spark, data_dir), versions
    )
    return report_by_model_group(
        model_groups, lambda models: comparisons.check_score_bounds(customers, models)
    )


@output_schema(
    "version_a string, version_b string, n_customers bigint, ks_distance double"
)
def ks_distance(
    spark: SparkSession, data_dir: str, versions: Sequence[str] = ()
) -> DataFrame:
    """Compute pairwise KS distances between the saved models' score distributions on processed customers."""
    customers, model_groups = _load_customers_and_models(
        open_tables(spark, data_dir), versions, at_least=2
    )
    return comparisons.compute_model_ks_distances(
        customers.filter(PROCESSED), model_groups
    )


@output_schema(
    """model_version string, is_serving boolean, n_customers bigint, mean_score double, std_score double,
    anomaly_rate_pct double, rate_ok boolean, n_newly_flagged bigint, n_cleared bigint"""
)
def model_comparison(
    spark: SparkSession, data_dir: str, versions: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each saved model on processed customers to help choose which to activate."""
    tables = open_tables(spark, data_dir)
    (customers, model_groups), serving_model = (
        _load_customers_and_models(tables, versions),
        tables.serving_model(),
    )
    return report_by_model_group(
        model_groups,
        lambda models: comparisons.compare_with_serving(
            customers.filter(PROCESSED), models, serving_model
        ),
    )


@output_schema(
    "model_version string, from_tier string, to_tier string, n_customers bigint"
)
def tier_migration(
    spark: SparkSession, data_dir: str, versions: Sequence[str] = ()
) -> DataFrame:
    """Count the processed customers that would change tier if another saved model were activated."""
    tables = open_tables(spark, data_dir)
    serving_model = tables.serving_model()
    customers, model_groups = _load_customers_and_models(
        tables, versions, besides=serving_model.version
    )
    processed = customers.filter(PROCESSED)
    return report_by_model_group(
        model_groups,
        lambda models: comparisons.compute_tier_migration(
            processed, models, serving_model
        ),
    )


@output_schema(
    "model_version string, n_customers bigint, n_left bigint, auc double, n_anomalies bigint, n_left_anomalies bigint"
)
def churn_backtest(
    spark: SparkSession, data_dir: str, versions: Sequence[str] = ()
) -> DataFrame:
    """Backtest each saved model against the churn labels in the uploaded files, which no model was trained on."""
    tables = open_tables(spark, data_dir)
    lines = ensure_parallelism(tables.read("upload_lines"), "file_id", "line_no")
    parsed, model_groups = run_concurrently(
        spark,
        lambda: uploads.parse_lines(lines),
        lambda: _load_model_groups(tables, versions),
    )
    labelled = parsed.accepted.filter("outcome IN ('Yes', 'No')").selectExpr(
        "*", "outcome = 'Yes' AS gone"
    )
    return report_by_model_group(
        model_groups,
        lambda models: comparisons.backtest_models(labelled, "gone", models),
    )


@output_schema(
    "model_version string, cohort string, n_rows bigint, mean_score double, anomaly_share double, in_band_share double"
)
def score_test_cohorts(
    spark: SparkSession, data_dir: str, versions: Sequence[str] = ()
) -> DataFrame:
    """Check each saved model's scores on the stable, at-risk and anomaly test cohorts against the expected ranges."""
    tables = open_tables(spark, data_dir)
    sizes = cohorts.CohortSizes.in_proportion_to(tables.customers.count())
    anomaly_cohort = cohorts.generate_anomaly_cohort(
        spark, sizes.anomaly
    ).withColumnRenamed("kind", "cohort")
    customers = checkpoint(
        cohorts.generate_normal_cohorts(spark, sizes).unionByName(anomaly_cohort)
    )
    return report_by_model_group(
        _load_model_groups(tables, versions),
        lambda models: comparisons.evaluate_cohorts(customers, models),
    )


def _load_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, model = open_tables(spark, data_dir).customers_and_model()
    return model.score(customers)


def _load_model_groups(
    tables: Tables,
    versions: Sequence[str],
    at_least: int = 1,
    besides: str | None = None,
) -> Iterator[list[RiskModel]]:
    packages = tables.packages.only(versions) if versions else tables.packages
    selected_versions = [
        version for version in packages.versions() if version != besides
    ]
    if len(selected_versions) < at_least:
        raise ModelNotFoundError(
            f"it takes {at_least} saved models to compare, and there are {len(selected_versions)}"
        )
    return packages.in_groups(selected_versions)


def _load_customers_and_models(
    tables: Tables, versions: Sequence[str], **kwargs
) -> tuple[DataFrame, Iterator]:
    customers, model_groups = run_concurrently(
        tables.spark,
        lambda: tables.customers,
        lambda: _load_model_groups(tables, versions, **kwargs),
    )
    return ensure_parallelism(customers, "id"), model_groups
