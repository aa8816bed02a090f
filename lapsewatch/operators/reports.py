"""Reports over scored customers: overview, rankings, segments and global feature importance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import NoCustomersError
from lapsewatch.features import (
    ADD_ON_COLUMNS,
    CONTRACTS,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
)
from lapsewatch.functions import explanations, risk
from lapsewatch.functions.literals import case_when, text, string_literals
from lapsewatch.functions.validation import coalesce_unknown
from lapsewatch.operators.customers import sample
from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.operators.ordered import with_running_totals, get_top_n
from lapsewatch.operators.percentiles import compute_percentiles_by_group
from lapsewatch.operators.scoring import ExplainedModel, with_drivers
from lapsewatch.operators.tiers import get_sample_partition_count
from lapsewatch.session import checkpoint, create_local_df, estimate_task_count
from lapsewatch.settings import TIER_ACTIONS, TIER_PERCENTILES

TOP_CUSTOMERS = 20
SEGMENTS = ("contract", "internetservice", "paymentmethod")

# Feature combinations that are impossible for a real customer. The first matching condition applies.
ANOMALY_CONDITIONS = {
    "billed_at_zero_tenure": "tenure = 0 AND totalcharges > 0",
    "never_billed": "tenure >= 72 AND monthlycharges = 0 AND totalcharges = 0",
    "charge_spike": "tenure = 1 AND totalcharges >= 500",
    "add_ons_without_internet": f"internetservice = 'No' AND 'Yes' IN ({', '.join(ADD_ON_COLUMNS)})",
}

_CALL_DETAIL_COLUMNS = (
    "contract",
    "tenure",
    "monthlycharges",
    "internetservice",
    "paymentmethod",
)
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SCORE_BUCKETS = tuple(f"{low}-{low + 10}" for low in range(0, 100, 10))

# A sampled importance must be within 5% + 0.002 at this many standard errors, or the sample is enlarged.
_IMPORTANCE_SAMPLE_SIZE = 20_000
_RELATIVE_ERROR = 0.05
_ABSOLUTE_ERROR = 0.002
_STANDARD_ERRORS = 5


def build_overview(
    tiered_df: DataFrame, score_col: str, n_total: int, n_processed: int
) -> DataFrame:
    """Compute customer counts, tier shares, a score histogram and mean risk per contract in a single pass."""
    bucket_expr = f"array({string_literals(_SCORE_BUCKETS)})[int(least(floor(100 * {score_col} / 10), {len(_SCORE_BUCKETS) - 1}))]"
    contract_expr = f"IF(contract IN ({string_literals(CONTRACTS)}), contract, NULL)"
    unpivoted_df = tiered_df.selectExpr(
        f"stack(3, 'tier', risk_tier, 'bucket', {bucket_expr}, 'contract', {contract_expr}) AS (section, label)",
        "1L AS n",
        f"{score_col} AS score",
    ).filter("label IS NOT NULL")
    seed_rows = [
        ("customers", "total", n_total),
        ("customers", "processed", n_processed),
    ]
    seed_rows += [("tier", name, 0) for name in TIER_ACTIONS] + [
        ("bucket", name, 0) for name in _SCORE_BUCKETS
    ]
    seed_df = create_local_df(
        tiered_df.sparkSession,
        [
            {"section": section, "label": label, "n": n}
            for section, label, n in seed_rows
        ],
        "section string, label string, n bigint, score double",
    )
    # Use integer arithmetic for exact half-up rounding.
    tier_share_expr = (
        f"(2000 * sum(n) + {n_processed}) DIV nullif({2 * n_processed}, 0) / 10"
    )
    metric_expr = f"CASE section WHEN 'tier' THEN {tier_share_expr} WHEN 'contract' THEN {risk.risk_score('avg(score)')} END"
    sections = unpivoted_df.unionByName(seed_df).groupBy("section", "label")
    return sections.agg(
        F.expr("sum(n) AS n_customers"), F.expr(f"{metric_expr} AS figure")
    )


def get_top_risk_customers(
    tiered_df: DataFrame, customers: DataFrame, score_col: str, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top ``n`` customers by displayed ``risk_score``, with ``risk_rank``. Ties go to the higher id.

    Retention call details are joined from ``customers`` for these rows only.
    """
    risk_df = tiered_df.selectExpr(
        "id", "risk_tier", f"{risk.risk_score(score_col)} AS risk_score"
    )
    top_df = get_top_n(risk_df, ["risk_score", "id"], n, "risk_rank")
    return (
        customers.select("id", *_CALL_DETAIL_COLUMNS)
        .join(F.broadcast(top_df), "id")
        .orderBy("risk_rank")
        .limit(n)
    )


def get_top_risk_by_market(
    scored_df: DataFrame, score_col: str, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top ``n`` customers per market, ranked as in ``get_top_risk_customers``.

    Up to the window group limit threshold, Spark keeps only ``n`` rows per market in each task before the shuffle.
    Above it, ranks are derived from running totals instead, which spreads a large market across tasks.
    """
    risk_df = scored_df.filter("market_id IS NOT NULL").selectExpr(
        "*", f"{risk.risk_score(score_col)} AS risk_score"
    )
    if n <= int(scored_df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranking_df = risk_df
        rank_expr = "row_number() OVER (PARTITION BY market_id ORDER BY risk_score DESC, id DESC)"
    else:
        ranking_df = with_running_totals(
            risk_df.withColumn("n", F.lit(1)),
            ["market_id"],
            ["risk_score", "id"],
            ["n"],
        )
        rank_expr = "n_total - n_upto + 1"
    return ranking_df.selectExpr(*risk_df.columns, f"{rank_expr} AS risk_rank").filter(
        f"risk_rank <= {n}"
    )


def with_driver_summaries(
    selected_df: DataFrame,
    customers: DataFrame,
    explainer: ExplainedModel,
    n_drivers: int,
) -> DataFrame:
    """Add the driver ``summary`` to the selected customer ids, computing explanations for those customers only."""
    selected_df = checkpoint(selected_df)
    features_df = customers.selectExpr("id", *FEATURE_COLUMNS).join(
        broadcast_if_small(selected_df), "id"
    )
    drivers_df = with_drivers(
        explainer.explain(
            features_df.repartition(estimate_task_count(selected_df), "id")
        ),
        n_drivers,
    )
    return drivers_df.select(*selected_df.columns, "summary")


def compute_market_thresholds(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Compute tier thresholds for each market."""
    percentiles = {
        f"{name.lower()}_threshold": percentile
        for name, percentile in TIER_PERCENTILES.items()
    }
    thresholds = compute_percentiles_by_group(
        scored_df.filter("market_id IS NOT NULL"), ["market_id"], score_col, percentiles
    )
    return thresholds.withColumnRenamed("n_rows", "n_customers")


def build_segment_cube(tiered_df: DataFrame) -> DataFrame:
    """Aggregate risk by every combination of ``SEGMENTS``.

    Customers are pre-aggregated at the finest grain to limit the cube's row expansion.
    """
    segment_totals = tiered_df.groupBy(
        *(F.expr(f"{coalesce_unknown(name)} AS {name}_value") for name in SEGMENTS)
    ).agg(
        F.expr("count(*) AS customers"),
        F.expr("count_if(anomaly_label = -1) AS anomalies"),
        F.expr("count_if(risk_tier IN ('High', 'Critical')) AS high_risk"),
        F.expr("sum(base_score) AS scores"),
    )
    cube = segment_totals.cube(*(f"{name}_value" for name in SEGMENTS)).agg(
        F.expr("int(grouping_id()) AS summed_over"),
        *(
            F.expr(f"sum({name}) AS n_{name}")
            for name in ("customers", "anomalies", "high_risk")
        ),
        F.expr("100 * (sum(scores) / sum(customers)) AS avg_risk"),
    )
    label_exprs = (f"coalesce({name}_value, '*') AS {name}" for name in SEGMENTS)
    return cube.selectExpr(
        "summed_over",
        *label_exprs,
        "n_customers",
        "n_anomalies",
        "n_high_risk",
        "avg_risk",
    )


def summarise_anomaly_kinds(scored_df: DataFrame) -> DataFrame:
    """Return the customer count, model-flagged count and mean score per anomaly kind, or ``other`` if none matches."""
    kind_expr = case_when(
        ((condition, text(name)) for name, condition in ANOMALY_CONDITIONS.items()),
        "'other'",
    )
    return scored_df.groupBy(F.expr(f"{kind_expr} AS kind")).agg(
        F.expr("count(*) AS n_customers"),
        F.expr("count_if(anomaly_label = -1) AS n_anomalies"),
        F.expr("avg(base_score) AS mean_score"),
    )


def compute_importance_by_tier(attributions_df: DataFrame) -> DataFrame:
    """Compute each feature's mean signed and absolute attribution per tier, and how often it is the top driver."""
    top_feature_expr = f"{explanations.top_features('attributions', 1)}[0].place"
    return (
        attributions_df.selectExpr(
            "risk_tier", "attributions", f"{top_feature_expr} AS leader"
        )
        .selectExpr(
            "risk_tier", "leader", "posexplode_outer(attributions) AS (place, value)"
        )
        .groupBy("risk_tier", "place")
        .agg(
            F.expr("avg(value) AS mean_attribution"),
            F.expr("avg(abs(value)) AS mean_abs_attribution"),
            F.expr("count_if(place = leader) AS n_leading"),
        )
        .selectExpr(
            f"{explanations.feature_name('place')} AS feature", "* EXCEPT (place)"
        )
    )


def estimate_feature_importance(
    customers: DataFrame,
    explainer: ExplainedModel,
    sample_size: int = _IMPORTANCE_SAMPLE_SIZE,
) -> DataFrame:
    """Rank features by estimated mean absolute attribution, growing the sample until the error is within tolerance."""
    n_customers = customers.count()
    if not n_customers:
        raise NoCustomersError("there are no customers to explain")
    while True:
        sample_df = sample(
            customers, sample_size / n_customers, "importance"
        ).repartition(get_sample_partition_count(customers, sample_size), "id")
        attributions = explainer.explain(sample_df).selectExpr(
            "posexplode(transform(attributions, v -> abs(v))) AS (place, v)"
        )
        deterministic_mean = F.expr("double(avg(CAST(v AS DECIMAL(18, 12))))")
        stats = sorted(
            attributions.groupBy("place")
            .agg(deterministic_mean, F.stddev_pop("v"), F.count("*"))
            .collect()
        )
        within_tolerance = (
            _STANDARD_ERRORS * stddev / math.sqrt(n)
            <= _RELATIVE_ERROR * mean + _ABSOLUTE_ERROR
            for _, mean, stddev, n in stats
        )
        if sample_size >= n_customers or (stats and all(within_tolerance)):
            break
        sample_size *= 4
    rows = [
        {
            "feature": FEATURE_NAMES[feature_index],
            "mean_abs_attribution": mean,
            "importance_rank": rank,
        }
        for rank, (feature_index, mean, *_) in enumerate(
            sorted(stats, key=lambda row: -row[1]), start=1
        )
    ]
    schema = "feature string, mean_abs_attribution double, importance_rank int"
    return create_local_df(customers.sparkSession, rows, schema).withColumn(
        "n_customers", F.lit(n_customers)
    )
