"""Daily streaming aggregates, each with a function that merges its stored changes into one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OUTCOMES = ("accepted", "invalid", "malformed")


def daily_risk(scored_df: DataFrame) -> DataFrame:
    """Aggregate counts and base scores by arrival date and market."""
    return scored_df.groupBy(
        F.expr("date(created_at) AS arrival_date"), "market_id"
    ).agg(
        F.expr("count(*) AS n_customers"),
        F.expr("count_if(anomaly_label = -1) AS n_anomalies"),
        F.expr("avg(base_score) AS mean_score"),
        F.expr("max(base_score) AS max_score"),
    )


def merge_daily_risk(updates: DataFrame) -> DataFrame:
    """Return the latest update per key. Counts only increase, so it is the one with the most customers."""
    latest = F.max(
        F.struct("n_customers", "n_anomalies", "mean_score", "max_score")
    ).alias("newest")
    return (
        updates.groupBy("arrival_date", "market_id")
        .agg(latest)
        .select("arrival_date", "market_id", "newest.*")
    )


def request_quality(validated_df: DataFrame) -> DataFrame:
    """Count requests by outcome, and customers in accepted requests, per day and caller."""
    return validated_df.groupBy(
        F.expr("date(received_at) AS request_date"), "caller_id"
    ).agg(
        *(
            F.expr(f"count_if(outcome = '{outcome}') AS n_{outcome}")
            for outcome in _OUTCOMES
        ),
        F.expr("sum(IF(outcome = 'accepted', n_customers, 0)) AS n_customers"),
    )


def merge_request_quality(additions: DataFrame) -> DataFrame:
    sum_aggs = (
        F.sum(name).alias(name) for name in additions.columns if name.startswith("n_")
    )
    return additions.groupBy("request_date", "caller_id").agg(*sum_aggs)
