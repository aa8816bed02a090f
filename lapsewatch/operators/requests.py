"""Validate JSON scoring requests against the customer schema and build responses for the accepted ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.features import FEATURE_NAMES, FEATURES, Feature
from lapsewatch.functions import explanations, risk
from lapsewatch.functions.literals import text
from lapsewatch.functions.parsing import (
    parse_json_object,
    parse_json_array,
    pad_json_like_strings,
)
from lapsewatch.functions.validation import (
    parse_feature,
    is_valid,
    concat_matching_names,
)
from lapsewatch.operators.joins import broadcast_if_small, join_lookup_tables
from lapsewatch.operators.scoring import ExplainedModel, with_drivers
from lapsewatch.operators.tiers import with_tier
from lapsewatch.session import checkpoint, ensure_parallelism, estimate_task_count
from lapsewatch.settings import Tiers
from lapsewatch.wording import NO_EXPLANATION


@dataclass(frozen=True)
class Route:
    """Response settings for a request type: score column, driver count and the summary used if there are no drivers."""

    name: str
    score: str
    n_drivers: int
    fallback: str | None = ""


PREDICT = Route("predict", "adjusted_score", 5)
PREDICT_BATCH = Route("predict-batch", "base_score", 3, NO_EXPLANATION)
EXPLAIN = Route("explain", "base_score", 10, fallback=None)
ROUTES = {route.name: route for route in (PREDICT, PREDICT_BATCH, EXPLAIN)}

_COMPARISON_ROUTE = Route("compare", "adjusted_score", 10)
_COMPARISON_SUMMARY_DRIVERS = 3
_REQUEST_METADATA_COLUMNS = ("request_id", "received_at", "caller_id", "route")


def parse_and_validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``outcome``, ``n_customers`` and ``bad_features`` to each request. The input must be deduplicated.

    Accepted requests keep their parsed ``customers`` and rejected ones their ``body``. Checkpoint the result before
    filtering on the outcome; Spark would otherwise push the filter down and parse each body many times.

    Fields are parsed as strings. This is enough to validate JSON types too: only a JSON string can match a valid
    category, and only a JSON number or string can parse as a number.
    """
    is_batch = f"route = {text(PREDICT_BATCH.name)}"
    single_expr = (
        f"array(struct({', '.join(f'document.{name}' for name in FEATURE_NAMES)}))"
    )
    batch_expr = f"IF(startswith(document.customers, '['), {parse_json_array('document.customers', FEATURE_NAMES)}, NULL)"
    invalid_exprs = {
        feature.name: f"exists(customers, one -> {_is_invalid_expr(feature, 'one')})"
        for feature in FEATURES
    }
    return (
        requests.selectExpr(
            "*", f"IF({is_batch}, {pad_json_like_strings('body')}, body) AS json"
        )
        .selectExpr(
            "*",
            f"{parse_json_object('json', [*FEATURE_NAMES, 'customers'])} AS document",
        )
        .selectExpr(
            "*",
            f"CASE WHEN {is_batch} THEN {batch_expr} WHEN document IS NOT NULL THEN {single_expr} END AS customers",
        )
        .selectExpr(
            "*",
            f"IF(forall(customers, one -> one IS NOT NULL), {concat_matching_names(invalid_exprs)}, NULL) AS bad_features",
        )
        .selectExpr(
            *_REQUEST_METADATA_COLUMNS,
            "IF(bad_features IS NULL, 'malformed', IF(bad_features = '', 'accepted', 'invalid')) AS outcome",
            "IF(bad_features IS NULL, NULL, size(customers)) AS n_customers",
            "bad_features",
            "IF(bad_features = '', customers, NULL) AS customers",
            "IF(bad_features = '', NULL, body) AS body",
        )
    )


def parse_and_validate_comparisons(requests: DataFrame) -> DataFrame:
    """Add ``outcome``, ``bad_features_a`` and ``bad_features_b`` to each request comparing two supplied customers.

    As with ``parse_and_validate_requests``, accepted requests keep their ``customers``, and the result should be
    checkpointed.
    """
    fields = ("customer_a", "customer_b")
    pair_expr = f"array({', '.join(f'document.{field}' for field in fields)})"
    parsed_expr = f"transform({pair_expr}, side -> IF(startswith(side, '{{'), {parse_json_object('side', FEATURE_NAMES)}, NULL))"
    invalid_exprs = {
        feature.name: _is_invalid_expr(feature, "one") for feature in FEATURES
    }
    errors_expr = f"IF(forall(customers, one -> one IS NOT NULL), transform(customers, one -> {concat_matching_names(invalid_exprs)}), NULL)"
    return (
        requests.selectExpr("*", f"{pad_json_like_strings('body')} AS json")
        .selectExpr("*", f"{parse_json_object('json', fields)} AS document")
        .selectExpr("*", f"{parsed_expr} AS customers")
        .selectExpr("*", f"{errors_expr} AS faults")
        .selectExpr(
            "*",
            "IF(faults IS NULL, 'malformed', IF(faults = array('', ''), 'accepted', 'invalid')) outcome",
        )
        .selectExpr(
            "comparison_id",
            "received_at",
            "outcome",
            "faults[0] AS bad_features_a",
            "faults[1] AS bad_features_b",
            "IF(outcome = 'accepted', customers, NULL) AS customers",
            "IF(outcome = 'accepted', NULL, body) AS body",
        )
    )


def refused_requests(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("outcome != 'accepted'").drop("customers")


def explode_accepted_customers(validated_df: DataFrame) -> DataFrame:
    """Explode accepted requests into one typed row per customer, with a 1-based ``item_no`` and the ``batch_size``."""
    items = validated_df.selectExpr(
        *_REQUEST_METADATA_COLUMNS,
        "n_customers AS batch_size",
        "posexplode(customers) AS (place, one)",
    )
    return items.selectExpr(
        *_REQUEST_METADATA_COLUMNS,
        "place + 1 AS item_no",
        "batch_size",
        *_cast_feature_exprs("one"),
    )


def build_responses(
    validated_df: DataFrame, route: Route, explainer: ExplainedModel, tiers: Tiers
) -> DataFrame:
    """Score checkpointed, validated requests. Batches are repartitioned to spread a large one across tasks."""
    if route == PREDICT_BATCH:
        customers = explode_accepted_customers(validated_df).repartition(
            estimate_task_count(validated_df), "request_id", "item_no"
        )
    else:
        customers = ensure_parallelism(
            explode_accepted_customers(validated_df), "request_id"
        )
    return answer(customers, route, explainer, tiers)


def answer(
    customers: DataFrame, route: Route, explainer: ExplainedModel, tiers: Tiers
) -> DataFrame:
    """Add ``risk_score``, ``risk_tier``, ``is_anomaly``, ``drivers``, ``summary`` and ``model_version``."""
    scored_df = with_drivers(
        explainer.explain(customers), route.n_drivers, route.fallback or ""
    )
    return with_tier(scored_df, route.score, tiers).selectExpr(
        "*",
        f"{risk.risk_score(route.score)} AS risk_score",
        "anomaly_label = -1 AS is_anomaly",
        f"{text(explainer.model.version)} AS model_version",
    )


def explain_customer_pairs(
    pairs: DataFrame, customers: DataFrame, explainer: ExplainedModel, tiers: Tiers
) -> DataFrame:
    """Add the structs ``a`` and ``b`` to pairs of ``id_a`` and ``id_b``; a struct is null if its id is unmatched.

    Only customers referenced by a pair are explained, once each, regardless of how many pairs they appear in.
    """
    customer_ids = checkpoint(
        pairs.selectExpr("explode(array(id_a, id_b)) AS id").distinct()
    )
    matched_df = customers.join(
        broadcast_if_small(customer_ids), "id", "left_semi"
    ).repartition(estimate_task_count(customer_ids), "id")
    lookup_df = checkpoint(
        answer(matched_df, _COMPARISON_ROUTE, explainer, tiers).selectExpr(
            "id", _comparison_struct_expr()
        )
    )
    enriched_df = join_lookup_tables(
        pairs, [lookup_df.toDF("id_a", "a"), lookup_df.toDF("id_b", "b")], ["pair_id"]
    )
    return enriched_df.withColumn("model_version", F.lit(explainer.model.version))


def explain_supplied_pairs(
    validated_df: DataFrame, explainer: ExplainedModel, tiers: Tiers
) -> DataFrame:
    """Score checkpointed, validated comparisons, returning a row with structs ``a`` and ``b`` for each accepted one."""
    keys = ("comparison_id", "received_at")
    exploded_df = validated_df.selectExpr(
        *keys, "posexplode(customers) AS (place, one)"
    )
    customers = exploded_df.selectExpr(*keys, "place", *_cast_feature_exprs("one"))
    scored_df = answer(
        ensure_parallelism(customers, "comparison_id"),
        _COMPARISON_ROUTE,
        explainer,
        tiers,
    )
    sides = scored_df.selectExpr(
        *keys, "model_version", "place", f"{_comparison_struct_expr()} AS side"
    )
    return sides.groupBy(*keys, "model_version").agg(
        F.expr("min_by(side, place) a"), F.expr("max_by(side, place) b")
    )


def _comparison_struct_expr() -> str:
    summary = explanations.driver_summary(
        f"slice(drivers, 1, {_COMPARISON_SUMMARY_DRIVERS})"
    )
    names = "concat_ws(',', drivers.feature)"
    return f"struct(risk_score, risk_tier, is_anomaly, {names} drivers, {summary} summary, drivers AS ranked_drivers)"


def _is_invalid_expr(feature: Feature, struct_col: str) -> str:
    return f"NOT {is_valid(feature, parse_feature(feature, f'{struct_col}.{feature.name}'))}"


def _cast_feature_exprs(struct_col: str) -> list[str]:
    """Return expressions that cast a struct's string fields to typed feature columns."""
    return [
        f"{parse_feature(feature, f'{struct_col}.{feature.name}')} AS {feature.column}"
        for feature in FEATURES
    ]
