"""Query plans for validating and serving API requests."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.literals import case_when, text, timestamp
from lapsewatch.jobs import serving
from lapsewatch.operators import projections
from lapsewatch.operators.requests import EXPLAIN, PREDICT, PREDICT_BATCH, Route
from lapsewatch.plans.common import create_installation, output_schema
from lapsewatch.schemas import COMPARISON_SIDE_FIELDS, PROJECTION
from lapsewatch.settings import TIER_ACTIONS
from lapsewatch.sources.installation import Installation

_SIDE_COLUMN_TYPES = dict(map(str.split, COMPARISON_SIDE_FIELDS.split(",")))
_COMPARISON_FIELDS = ", ".join(
    f"{name}_{side} {sql_type}"
    for side in "ab"
    for name, sql_type in _SIDE_COLUMN_TYPES.items()
)
_COMPARISON_EXPRESSIONS = [
    f"{side}.{name} AS {name}_{side}" for side in "ab" for name in _SIDE_COLUMN_TYPES
]
_ROUTE_KINDS = {
    PREDICT: "predict",
    PREDICT_BATCH: "predict_batch",
    EXPLAIN: "explain_requests",
}


@output_schema(
    "request_id bigint, route string, outcome string, n_customers int, bad_features string"
)
def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation outcome and any errors; store accepted customers and rejected request bodies."""
    installation = create_installation(spark, data_dir)
    return serving.ingest_request_batch(
        installation, installation.existing.read("api_requests"), "requests"
    )


@output_schema(
    """request_id bigint, risk_score double, risk_tier string, anomaly_label int, is_anomaly boolean, summary string,
    model_version string"""
)
def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted score, tier, anomaly label and top five drivers for each single-customer request."""
    return _answer_route_requests(spark, data_dir, PREDICT)


@output_schema(
    """request_id bigint, item_no int, batch_size int, risk_score double, risk_tier string, anomaly_label int,
    summary string, model_version string"""
)
def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base score, tier, anomaly label and top three drivers for each customer in the batch requests."""
    return _answer_route_requests(spark, data_dir, PREDICT_BATCH)


@output_schema(
    """request_id bigint, driver_rank int, feature string, shap_value double, direction string, risk_score double,
    risk_tier string"""
)
def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers for each explanation request, one per row, with the base score and tier."""
    return _answer_route_requests(spark, data_dir, EXPLAIN).selectExpr(
        "request_id", "risk_score", "risk_tier", "inline(drivers)"
    )


@output_schema(f"pair_id bigint, id_a bigint, id_b bigint, {_COMPARISON_FIELDS}")
def compare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the adjusted scores, tiers, anomaly flags and drivers of the two customers in each pair."""
    installation = create_installation(spark, data_dir)
    comparisons_df = serving.compare_pairs(
        installation, installation.existing.read("compare_pairs"), "pairs"
    )
    return comparisons_df.selectExpr("*", *_COMPARISON_EXPRESSIONS)


@output_schema(
    f"""comparison_id bigint, outcome string, bad_features_a string, bad_features_b string, model_version string,
    {_COMPARISON_FIELDS}"""
)
def compare_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the two customers supplied in each request and compare them if both are valid."""
    installation = create_installation(spark, data_dir)
    comparisons_df = serving.compare_supplied(
        installation, installation.existing.read("compare_requests"), "comparisons"
    )
    outcome_exprs = (
        "'accepted' AS outcome",
        "'' AS bad_features_a",
        "'' AS bad_features_b",
    )
    accepted_df = comparisons_df.selectExpr(
        "comparison_id", "model_version", *outcome_exprs, *_COMPARISON_EXPRESSIONS
    )
    return accepted_df.unionByName(
        installation.results("refused_comparisons").read(), allowMissingColumns=True
    )


@output_schema(PROJECTION)
def project_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each requested score over twelve months under the current, a one-year and a two-year contract."""
    installation = create_installation(spark, data_dir)
    return projections.project_timelines(
        serving.validate_projection_requests(
            installation, installation.existing.read("timeline_requests"), "all"
        )
    )


@output_schema(
    "kind string, request_id bigint, n_refusals int, n_answers int, top_score double, top_tier string"
)
def serve_inbox(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Process the scoring, pair and projection requests received before ``first_run_at``, then rerun on all requests.

    Return the stored rejection and response row counts for each request, with its highest score and tier.
    """
    installation = create_installation(spark, data_dir)
    for batch, condition in (
        ("early", f"received_at < {timestamp(first_run_at)}"),
        ("all", "true"),
    ):
        serving.process_inbox(
            installation, installation.existing, batch, condition, supplied=False
        )
    top_tier_expr = case_when(
        (f"any(array_contains(tiers, {text(tier)}))", text(tier))
        for tier in TIER_ACTIONS
    )
    return (
        _build_request_events(installation)
        .groupBy("kind", "request_id")
        .agg(
            F.expr("count(refused) AS n_refusals"),
            F.expr("count(scores) AS n_answers"),
            F.expr("max(array_max(scores)) AS top_score"),
            F.expr(f"{top_tier_expr} AS top_tier"),
        )
    )


def _build_request_events(installation: Installation) -> DataFrame:
    """Return one event per received request, rejection and response row; responses include ``scores`` and ``tiers``."""
    route_kind_expr = case_when(
        (f"route = {text(route.name)}", text(kind))
        for route, kind in _ROUTE_KINDS.items()
    )
    single_score_exprs = ("array(risk_score) AS scores", "array(risk_tier) AS tiers")
    pair_score_exprs = (
        "array(a.risk_score, b.risk_score) AS scores",
        "array(a.risk_tier, b.risk_tier) AS tiers",
    )
    event_sources = [
        (
            route_kind_expr,
            "api_requests",
            "refused_requests",
            "answers",
            single_score_exprs,
        ),
        (
            "'compare_customers'",
            "compare_pairs",
            "unmatched_pairs",
            "compared_pairs",
            pair_score_exprs,
        ),
        (
            "'project_risk'",
            "timeline_requests",
            "refused_timelines",
            "projections",
            ("array(steady_score) AS scores",),
        ),
    ]
    event_dfs = []
    for (
        kind_expr,
        request_table,
        quarantine_table,
        response_table,
        score_exprs,
    ) in event_sources:
        requests_df = installation.existing.read(request_table)
        key_exprs = (f"{kind_expr} AS kind", f"{requests_df.columns[0]} AS request_id")
        event_dfs += [
            requests_df.selectExpr(*key_exprs),
            installation.results(quarantine_table)
            .read()
            .selectExpr(*key_exprs, "true AS refused"),
            installation.results(response_table)
            .read()
            .selectExpr(*key_exprs, *score_exprs),
        ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs
    ).filter("kind IS NOT NULL")


def _answer_route_requests(
    spark: SparkSession, data_dir: str, route: Route
) -> DataFrame:
    installation = create_installation(spark, data_dir)
    return serving.process_requests(
        installation, installation.existing.read("api_requests"), route, "requests"
    )
