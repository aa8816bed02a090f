"""Drift metrics between customer cohorts: by feature, market, day and week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import health, summaries
from lapsewatch.functions.explanations import feature_name
from lapsewatch.operators.customers import PENDING, PROCESSED
from lapsewatch.operators.distances import compute_ks_by_group
from lapsewatch.session import checkpoint, collect_at_most, create_local_df
from lapsewatch.settings import LIMITS, MAX_DAYS, HealthLimits

_SAMPLE_FILTERS = {"pending": PENDING, "processed": PROCESSED}


def compute_feature_drift(
    prepared_df: DataFrame, limits: HealthLimits = LIMITS
) -> DataFrame:
    """Compute the KS distance and means of pending versus processed customers for each prepared feature."""
    counts_df = (
        prepared_df.selectExpr(
            "is_processed", "posexplode_outer(prepared) AS (place, value)"
        )
        .groupBy("place", "value")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {sample}")
                for sample, condition in _SAMPLE_FILTERS.items()
            )
        )
    )
    mean_exprs = (
        F.expr(f"try_divide(sum(value * {sample}), sum({sample})) AS {sample}_mean")
        for sample in _SAMPLE_FILTERS
    )
    ks_df = compute_ks_by_group(
        counts_df, ["place"], "value", "pending", "processed", *mean_exprs
    ).filter("ks_distance IS NOT NULL")
    status_expr = health.ks_status("ks_distance", limits)
    return ks_df.selectExpr(
        f"{feature_name('place')} AS feature",
        f"{status_expr} AS ks_band",
        "* EXCEPT (place)",
    )


def compute_market_drift(scored_df: DataFrame) -> DataFrame:
    """Compute the base-score KS distance and anomaly rates of pending versus processed customers per market."""
    count_exprs, metric_exprs = [], []
    for sample, condition in _SAMPLE_FILTERS.items():
        count_exprs += [
            f"count_if({condition}) AS {sample}",
            f"count_if({condition} AND anomaly_label = -1) AS odd_{sample}",
        ]
        metric_exprs += [
            f"sum({sample}) AS n_{sample}",
            f"try_divide(100 * sum(odd_{sample}), sum({sample})) AS {sample}_anomaly_pct",
        ]
    counts_df = (
        scored_df.filter("market_id IS NOT NULL")
        .groupBy("market_id", "base_score")
        .agg(*map(F.expr, count_exprs))
    )
    return compute_ks_by_group(
        counts_df,
        ["market_id"],
        "base_score",
        "pending",
        "processed",
        *map(F.expr, metric_exprs),
    )


def compute_daily_drift(scored_df: DataFrame) -> DataFrame:
    """Compute base-score statistics per arrival date, with the KS distance to the previous date that has arrivals."""
    scores_df = checkpoint(
        scored_df.selectExpr(
            "date(created_at) AS arrival_date", "base_score", "anomaly_label"
        )
    )
    daily_stats_df = scores_df.groupBy("arrival_date").agg(
        F.expr("count(*) AS n_customers"),
        F.expr("avg(base_score) AS mean_score"),
        F.expr("stddev_pop(base_score) AS std_score"),
        F.expr("100 * count_if(anomaly_label = -1) / count(*) AS anomaly_rate_pct"),
    )
    daily_rows = sorted(
        collect_at_most(daily_stats_df, MAX_DAYS, "days with arrivals"),
        key=lambda row: row["arrival_date"],
    )
    calendar_df = create_local_df(
        scored_df.sparkSession,
        [{**row, "day_no": index} for index, row in enumerate(daily_rows)],
        f"{daily_stats_df.schema.toNullable().toDDL()}, day_no int",
    )
    # Emit each score twice: once for its own day's comparison and once as the next day's baseline.
    counts_df = (
        scores_df.join(F.broadcast(calendar_df), "arrival_date")
        .selectExpr(
            "base_score",
            "stack(2, day_no, true, day_no + 1, false) AS (day_no, is_own)",
        )
        .groupBy("day_no", "base_score")
        .agg(
            F.expr("count_if(is_own) AS own"), F.expr("count_if(NOT is_own) AS earlier")
        )
    )
    ks_df = compute_ks_by_group(counts_df, ["day_no"], "base_score", "own", "earlier")
    return (
        ks_df.join(F.broadcast(calendar_df), "day_no")
        .fillna(0.0, ["ks_distance"])
        .drop("day_no")
    )


def compute_weekly_summaries(scored_df: DataFrame) -> DataFrame:
    """Compute ``n_customers`` and a fixed number of base-score ``quantiles`` per arrival week, keyed by its Monday."""
    return scored_df.groupBy(F.expr("trunc(date(created_at), 'week') AS week")).agg(
        F.expr("count(*) AS n_customers"),
        F.expr(f"{summaries.quantiles('base_score')} AS quantiles"),
    )


def estimate_weekly_ks_distances(weekly_df: DataFrame) -> DataFrame:
    """Estimate the KS distance from each week to every later week. Cost depends only on the date range."""
    last_week = weekly_df.selectExpr("max(week)").scalar()
    earlier_df = weekly_df.selectExpr(
        "week AS week_a", "n_customers AS n_a", "quantiles AS a"
    ).withColumn("last", last_week)
    earlier_df = earlier_df.selectExpr(
        "*", "explode(sequence(week_a, last, INTERVAL 7 DAYS)) AS week_b"
    )
    later_df = weekly_df.selectExpr(
        "week AS week_b", "n_customers AS n_b", "quantiles AS b"
    )
    pairs_df = earlier_df.filter("week_b > week_a").join(later_df, "week_b")
    return pairs_df.selectExpr(
        "week_a",
        "week_b",
        "n_a",
        "n_b",
        f"{summaries.quantile_ks_distance('a', 'b')} AS ks_distance",
    )
