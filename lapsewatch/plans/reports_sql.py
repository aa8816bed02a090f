"""The base-score reports in DuckDB SQL."""

from lapsewatch.plans.common_sql import WITH_SERVING_TIERS

MARKET_TIER_THRESHOLDS = f"""{WITH_SERVING_TIERS}
SELECT market_id, count(*) AS n_customers, quantile_cont(base_score, 0.7) AS medium_threshold,
    quantile_cont(base_score, 0.9) AS high_threshold, quantile_cont(base_score, 0.98) AS critical_threshold
FROM scored WHERE is_processed = 1 AND market_id IS NOT NULL GROUP BY ALL"""

SEGMENT_RISK_CUBE = f"""{WITH_SERVING_TIERS},
segments AS (
    SELECT coalesce(contract, 'Unknown') AS c, coalesce(internetservice, 'Unknown') AS i,
        coalesce(paymentmethod, 'Unknown') AS p, is_anomaly, tier_no, base_score
    FROM tiered WHERE is_processed = 1)
SELECT grouping(c, i, p)::INT AS summed_over, coalesce(c, '*') AS contract, coalesce(i, '*') AS internetservice,
    coalesce(p, '*') AS paymentmethod, count(*) AS n_customers, count(*) FILTER (is_anomaly) AS n_anomalies,
    count(*) FILTER (tier_no >= 2) AS n_high_risk, 100 * avg(base_score) AS avg_risk
FROM segments GROUP BY CUBE (c, i, p) HAVING count(*) > 0"""

IMPOSSIBLE_CUSTOMERS = f"""{WITH_SERVING_TIERS}
SELECT CASE WHEN tenure = 0 AND totalcharges > 0 THEN 'billed_at_zero_tenure'
        WHEN tenure >= 72 AND monthlycharges = 0 AND totalcharges = 0 THEN 'never_billed'
        WHEN tenure = 1 AND totalcharges >= 500 THEN 'charge_spike'
        WHEN internetservice = 'No' AND list_contains(
            [onlinesecurity, onlinebackup, deviceprotection, techsupport, streamingtv, streamingmovies], 'Yes')
            THEN 'add_ons_without_internet'
        ELSE 'other' END AS kind,
    count(*) AS n_customers, count(*) FILTER (is_anomaly) AS n_anomalies, avg(base_score) AS mean_score
FROM scored GROUP BY ALL"""

_WITH_PROJECTED = f"""{WITH_SERVING_TIERS},
scenarios AS (
    SELECT *, unnest(['current', 'one_year', 'two_year']) AS scenario, unnest([contract, 'One year', 'Two year']) signed
    FROM tiered WHERE tenure BETWEEN 0 AND 120 AND monthlycharges BETWEEN 0 AND 500),
projected AS (
    SELECT id, scenario, 0 AS month_no, 100 * base_score AS score,
        CASE signed WHEN 'Month-to-month' THEN 0.9 WHEN 'One year' THEN -1.2 WHEN 'Two year' THEN -1.8 ELSE 0.5 END
            + greatest(0, (monthlycharges - 70) / 100) - least(0.04 * tenure, 1.5) AS step
    FROM scenarios
    UNION ALL
    SELECT id, scenario, month_no + 1, least(99, greatest(1, score + step)), step FROM projected WHERE month_no < 12)"""

RETENTION_OFFERS = f"""{_WITH_PROJECTED}
SELECT id, risk_tier, 100 * base_score AS start_score, max(score) FILTER (scenario = 'current') AS current_score,
    max(score) FILTER (scenario = 'one_year') AS one_year_score,
    max(score) FILTER (scenario = 'two_year') AS two_year_score,
    current_score - one_year_score AS one_year_gain, current_score - two_year_score AS two_year_gain
FROM projected JOIN tiered USING (id)
WHERE month_no = 12 AND tier_no >= 2 AND contract = 'Month-to-month' GROUP BY id, risk_tier, base_score"""

PORTFOLIO_OUTLOOK = f"""{_WITH_PROJECTED}
SELECT scenario, month_no, count(*) AS n_customers, avg(score) AS mean_score,
    count(*) FILTER (score >= 100 * starts[2]) AS n_high_risk
FROM projected JOIN tiered USING (id) WHERE month_no > 0 GROUP BY ALL"""
