"""The scorer queries in DuckDB SQL, omitting the forest and Shapley value columns that it cannot express."""

from lapsewatch.plans.common_sql import (
    KS_DISTANCES_CTE,
    WITH_SERVING_TIERS,
    finite_or_null,
)

SCORER_LABELS = f"""
{WITH_SERVING_TIERS}
SELECT id, IF(is_processed = 1, 'table', 'stream') AS scored_as, model_version,
    IF(is_anomaly, -1, 1) AS anomaly_label, is_anomaly
FROM scored"""


def _standardise_sql(name: str) -> str:
    return f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}_prepared"


PREPARED_ORDERS = f"""
WITH numbers AS (
    SELECT *, {finite_or_null("o_totalprice")} AS price, (o_orderdate::DATE - DATE '1970-01-01')::DOUBLE AS day FROM orders),
filled AS (
    SELECT o_orderkey,
        dense_rank() OVER (ORDER BY coalesce(o_orderstatus, 'Unknown')) - 1 AS o_orderstatus,
        coalesce(price, median(price) OVER (), 0) AS o_totalprice,
        coalesce(day, median(day) OVER (), 0) AS o_orderdate,
        dense_rank() OVER (ORDER BY coalesce(o_orderpriority, 'Unknown')) - 1 AS o_orderpriority
    FROM numbers)
SELECT o_orderkey, {", ".join(map(_standardise_sql, ("o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority")))}
FROM filled"""


def _encode_from_baseline_sql(name: str) -> str:
    value_expr = f"coalesce({name}, 'Unknown')"
    classes_subquery = (
        f"(SELECT list_sort(list(DISTINCT {value_expr})) FROM sides WHERE is_left)"
    )
    return f"coalesce(list_position({classes_subquery}, {value_expr}), 0) - 1"


def _impute_from_baseline_sql(name: str) -> str:
    return f"coalesce({name}, (SELECT median({name}) FROM sides WHERE is_left), 0)"


# Scaling is skipped because it preserves value order and so does not affect KS distances.
DRIFT_OF_ORDER_FEATURES = f"""
WITH numbers AS (
    SELECT *, {finite_or_null("o_totalprice")} AS price, (o_orderdate::DATE - DATE '1970-01-01')::DOUBLE AS day FROM orders),
sides AS (SELECT *, (day > max(day) OVER () - 365) IS NOT TRUE AS is_left FROM numbers),
samples AS (
    SELECT unnest(['o_orderstatus', 'o_totalprice', 'o_orderdate', 'o_orderpriority']) AS sample, is_left,
        unnest([{_encode_from_baseline_sql("o_orderstatus")}, {_impute_from_baseline_sql("price")}, {_impute_from_baseline_sql("day")},
            {_encode_from_baseline_sql("o_orderpriority")}]) AS value
    FROM sides),
{KS_DISTANCES_CTE}
SELECT sample AS name, ks_distance, count(*) FILTER (is_left) AS n_baseline, count(*) FILTER (NOT is_left) AS n_current
FROM samples JOIN distances USING (sample) WHERE ks_distance IS NOT NULL GROUP BY sample, ks_distance"""
