"""Customer risk reports based on the serving model's scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.projection import PROJECTION_MONTHS
from lapsewatch.jobs import serving
from lapsewatch.operators import projections, reports
from lapsewatch.operators.customers import PROCESSED
from lapsewatch.operators.scoring import ExplainedModel
from lapsewatch.operators.tiers import assign_tiers
from lapsewatch.plans.common import create_installation, output_schema
from lapsewatch.schemas import THRESHOLDS
from lapsewatch.session import run_concurrently, ensure_parallelism
from lapsewatch.sources.installation import open_tables

_MONTH_COLUMNS = ", ".join(
    f"month_{month + 1} double" for month in range(PROJECTION_MONTHS)
)


@output_schema("section string, label string, n_customers bigint, figure double")
def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return its metrics: counts, tier shares, the score histogram and risk per contract."""
    return serving.publish_dashboard(
        create_installation(spark, data_dir), "dashboard"
    ).selectExpr("inline(figures)")


@output_schema(
    """id bigint, risk_rank int, contract string, tenure int, monthlycharges double, internetservice string,
    paymentmethod string, risk_score double, risk_tier string"""
)
def top_risk_customers(
    spark: SparkSession, data_dir: str, count: int = reports.TOP_CUSTOMERS
) -> DataFrame:
    """Return the top processed customers by adjusted risk, with the details needed for a retention call."""
    customers, model = open_tables(spark, data_dir).customers_and_model()
    scored = ExplainedModel.against(customers, model).explain(
        ensure_parallelism(customers.filter(PROCESSED), "id")
    )
    return reports.get_top_risk_customers(
        assign_tiers(scored, "adjusted_score", ["id"]).rows,
        customers,
        "adjusted_score",
        count,
    )


@output_schema(
    "market_id bigint, risk_rank int, id bigint, risk_score double, risk_tier string, summary string"
)
def market_top_risk(
    spark: SparkSession, data_dir: str, count: int = reports.TOP_CUSTOMERS
) -> DataFrame:
    """Return each market's top processed customers by base score, with their top three contributing features."""
    customers, model = open_tables(spark, data_dir).customers_and_model()
    scored, explained_model = run_concurrently(
        spark,
        lambda: assign_tiers(
            model.score(customers.filter(PROCESSED)), "base_score", ["id", "market_id"]
        ).rows,
        lambda: ExplainedModel.against(customers, model),
    )
    top_customers = reports.get_top_risk_by_market(scored, "base_score", count).drop(
        "base_score"
    )
    return reports.with_driver_summaries(
        top_customers, customers, explained_model, n_drivers=3
    )


@output_schema(f"market_id bigint, n_customers bigint, {THRESHOLDS}")
def market_tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's tier thresholds from the base scores of its processed customers."""
    customers, model = open_tables(spark, data_dir).customers_and_model()
    return reports.compute_market_thresholds(
        model.score(customers.filter(PROCESSED)), "base_score"
    )


@output_schema(
    """summed_over int, contract string, internetservice string, paymentmethod string, n_customers bigint,
    n_anomalies bigint, n_high_risk bigint, avg_risk double"""
)
def segment_risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk cube over contract, internet service and payment method; ``*`` marks a rolled-up dimension."""
    customers, model = open_tables(spark, data_dir).customers_and_model()
    scored = model.score(customers.filter(PROCESSED))
    return reports.build_segment_cube(
        assign_tiers(scored, "base_score", ["anomaly_label", *reports.SEGMENTS]).rows
    )


@output_schema("kind string, n_customers bigint, n_anomalies bigint, mean_score double")
def impossible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with inconsistent billing or service data, and how many of them the model flags."""
    customers, model = open_tables(spark, data_dir).customers_and_model()
    return reports.summarise_anomaly_kinds(model.score(customers))


@output_schema(
    """id bigint, risk_tier string, start_score double, current_score double, one_year_score double,
    two_year_score double, one_year_gain double, two_year_gain double"""
)
def retention_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk reduction from moving high-risk month-to-month customers to a one- or two-year contract."""
    customers, model = open_tables(spark, data_dir).customers_and_model()
    return projections.compute_retention_offers(
        assign_tiers(
            model.score(customers), "base_score", ["id", *projections.TERMS]
        ).rows
    )


@output_schema(f"id bigint, scenario string, risk_score double, {_MONTH_COLUMNS}")
def project_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer's adjusted risk over twelve months under the current, one-year and two-year contracts."""
    customers, model = open_tables(spark, data_dir).customers_and_model()
    scored = ExplainedModel.against(customers, model).explain(
        ensure_parallelism(customers, "id")
    )
    return projections.project_customers(scored, "adjusted_score")


@output_schema(
    "scenario string, month_no int, n_customers bigint, mean_score double, n_high_risk bigint"
)
def portfolio_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly risk for the whole customer base under the three contract scenarios."""
    customers, model = open_tables(spark, data_dir).customers_and_model()
    return projections.compute_portfolio_outlook(
        *assign_tiers(model.score(customers), "base_score", projections.TERMS)
    )
