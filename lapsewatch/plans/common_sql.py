"""Common table expressions shared by the DuckDB reference implementations of the queries.

The SQL is written for readability rather than scale, and shares no formulas with the Spark code.
"""

from lapsewatch.features import FEATURE_COLUMNS, FEATURE_NAMES, FEATURES, Feature

FEATURE_COLUMNS_SQL = ", ".join(FEATURE_COLUMNS)
FEATURE_NAMES_SQL = str(list(FEATURE_NAMES))


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return finite_or_null(
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"
    )


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def cast_feature(feature: Feature, expr: str) -> str:
    if feature.is_category:
        return expr
    value = number(expr)
    return (
        f"CASE WHEN {value} = floor({value}) THEN TRY_CAST({value} AS INT) END"
        if feature.whole
        else value
    )


def is_invalid_expr(feature: Feature) -> str:
    rule = (
        f"IN {feature.domain}"
        if feature.is_category
        else "BETWEEN {} AND {}".format(*feature.limits)
    )
    return f"({feature.column} {rule}) IS NOT TRUE"


def expected_depth_expr(n: str) -> str:
    return f"CASE {n} WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE 2 * (ln({n} - 1) + 0.5772156649) - 2 * ({n} - 1) / {n} END"


def array_to_columns(array_expr: str) -> str:
    return ", ".join(
        f"{array_expr}[{index}] AS {column}"
        for index, column in enumerate(FEATURE_COLUMNS, start=1)
    )


def _prepared_value_expr(index: int, feature: Feature) -> str:
    stats = f"features[{index}]"
    category_index = f"coalesce(list_position({stats}.classes, coalesce({feature.column}, 'Unknown')), 0) - 1"
    value = (
        category_index
        if feature.is_category
        else f"coalesce({feature.column}, {stats}.median)"
    )
    return f"({value} - {stats}.mean) / {stats}.scale"


CUSTOMERS_CTE = f"""
customers AS (
    SELECT * REPLACE ({finite_or_null("monthlycharges")} AS monthlycharges, {number("totalcharges")} AS totalcharges)
    FROM raw_customers)"""

RUNS_CTE = f"""
runs AS (
    SELECT * REPLACE (
        {finite_or_null("mean_anomaly_score")} AS mean_anomaly_score, {finite_or_null("std_anomaly_score")} AS std_anomaly_score,
        {finite_or_null("anomaly_rate_pct")} AS anomaly_rate_pct, {finite_or_null("ks_distance")} AS ks_distance,
        {finite_or_null("trend_score")} AS trend_score)
    FROM model_metrics)"""

ACTIVE_ENTRY_CTE = """
active AS (SELECT * FROM model_registry WHERE is_active = 1 ORDER BY training_date DESC, entry_id DESC LIMIT 1)"""

ALL_MODELS_CTE = """
models AS (
    SELECT * REPLACE (coalesce(global_min, 0) AS global_min, coalesce(global_max, 1) AS global_max)
    FROM model_packages)"""

SERVING_MODEL_CTE = f"""{ACTIVE_ENTRY_CTE},
models AS (
    SELECT * REPLACE (coalesce(global_min, 0) AS global_min, coalesce(global_max, 1) AS global_max)
    FROM model_packages SEMI JOIN active USING (model_version))"""

# One prepared feature vector per customer and model.
PREPARED_CTE = f"""
prepared AS (
    SELECT id, model_version, [{", ".join(_prepared_value_expr(*pair) for pair in enumerate(FEATURES, start=1))}] AS x
    FROM customers, models)"""

SCORED_CTE = f"""{PREPARED_CTE},
nodes AS (SELECT model_version, unnest(nodes, recursive := true) FROM models),
cells AS (SELECT id, model_version, generate_subscripts(x, 1) - 1 AS feature, unnest(x) AS x FROM prepared),
walks AS (
    SELECT id, model_version, tree, 1 AS node, 0 AS depth FROM prepared JOIN nodes USING (model_version) WHERE node = 1
    UNION ALL
    SELECT id, model_version, tree, 2 * node + (x > threshold)::INT, depth + 1
    FROM walks JOIN nodes USING (model_version, tree, node) JOIN cells USING (id, model_version, feature)),
lengths AS (
    SELECT id, model_version,
        (sum(depth)::INT + sum(({expected_depth_expr("n_rows")})::DECIMAL(18, 15)))::DOUBLE / count(*) AS path_length
    FROM walks JOIN nodes USING (model_version, tree, node) WHERE feature = -1 GROUP BY ALL),
scored AS (
    SELECT customers.*, model_version, path_length, global_min, global_max,
        pow(2, -path_length / {expected_depth_expr("root_rows")}) AS anomaly_score,
        anomaly_score > cutoff AS is_anomaly,
        CASE WHEN global_min = global_max THEN 0.5
            ELSE least(1, greatest(0, (anomaly_score - global_min) / (global_max - global_min))) END AS base_score
    FROM lengths JOIN customers USING (id) JOIN models USING (model_version)
    JOIN (SELECT model_version, max(n_rows) AS root_rows FROM nodes GROUP BY ALL) USING (model_version))"""

TIERED_CTE = f"""{SCORED_CTE},
thresholds AS (
    SELECT model_version,
        coalesce(quantile_cont(base_score, [0.7, 0.9, 0.98]) FILTER (is_processed = 1), [0.25, 0.5, 0.75]) AS starts
    FROM scored GROUP BY ALL),
tiered AS (
    SELECT *, len([start FOR start IN starts IF base_score >= start - 1e-15]) AS tier_no,
        ['Low', 'Medium', 'High', 'Critical'][tier_no + 1] AS risk_tier
    FROM scored JOIN thresholds USING (model_version))"""

WITH_SERVING_TIERS = (
    f"WITH RECURSIVE {CUSTOMERS_CTE}, {SERVING_MODEL_CTE}, {TIERED_CTE}"
)
WITH_ALL_TIERS = f"WITH RECURSIVE {CUSTOMERS_CTE}, {ACTIVE_ENTRY_CTE}, {ALL_MODELS_CTE}, {TIERED_CTE}"

# KS distance per sample. Requires a relation samples(sample, is_left, value).
KS_DISTANCES_CTE = """
shares AS (
    SELECT sample,
        count(*) FILTER (is_left) OVER upto / nullif(count(*) FILTER (is_left) OVER whole, 0) AS left_share,
        count(*) FILTER (NOT is_left) OVER upto / nullif(count(*) FILTER (NOT is_left) OVER whole, 0) AS right_share
    FROM samples WINDOW whole AS (PARTITION BY sample), upto AS (PARTITION BY sample ORDER BY value)),
distances AS (SELECT sample, round(max(abs(left_share - right_share)), 14) AS ks_distance FROM shares GROUP BY ALL)"""


def _uploaded_value_expr(feature: Feature) -> str:
    field = f"nullif(fields[list_position(names, '{feature.name}')], '')"
    return f"{cast_feature(feature, field)} AS {feature.column}"


UPLOADED_CTE = f"""
split_lines AS (
    SELECT *, [
        CASE WHEN field LIKE '"%'
            THEN replace(regexp_extract(field, '^"(([^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"([^"]|"")*"?', '')
            ELSE field END
        FOR field IN regexp_extract_all(
            ',' || CASE WHEN line_no = 0 AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END,
            ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS fields
    FROM upload_lines),
headers AS (SELECT file_id, fields AS names FROM split_lines WHERE line_no = 0),
uploaded AS (
    SELECT file_id, line_no, line_text, fields[list_position(names, 'Churn')] AS outcome,
        {", ".join(map(_uploaded_value_expr, FEATURES))},
        CASE WHEN list_has_all(names, {FEATURE_NAMES_SQL}) IS NOT TRUE THEN 'bad_header'
            WHEN len(fields) != len(names) THEN 'field_count'
            WHEN totalcharges IS NULL THEN 'total_charges' END AS reason
    FROM split_lines LEFT JOIN headers USING (file_id) WHERE line_no != 0 AND line_text != '')"""


def _request_value_expr(feature: Feature) -> str:
    return f"""{cast_feature(feature, f"(members['{feature.name}'] ->> '$')")} AS {feature.column}"""


# Keep the last value for duplicate JSON keys; DuckDB's built-in lookup returns the first.
_JSON_MEMBERS_TEMPLATE = """map_from_entries([(name, json_extract({0}, '$.*')[-list_position(list_reverse(json_keys({0})), name)])
    FOR name IN list_distinct(json_keys({0}))])"""

REQUESTS_CTE = f"""
documents AS (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM api_requests),
listed AS (
    SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
        WHEN route = 'predict-batch' THEN {_JSON_MEMBERS_TEMPLATE.format("document")}['customers']
        ELSE json_array(document) END AS list
    FROM documents),
shaped AS (
    SELECT *, json_extract(list, '$[*]') AS items FROM listed
    WHERE json_type(list) = 'ARRAY' AND len([kind FOR kind IN json_type(list, '$[*]') IF kind != 'OBJECT']) = 0),
requested AS (
    SELECT request_id, received_at, item_no, {", ".join(map(_request_value_expr, FEATURES))}
    FROM (
        SELECT *, {_JSON_MEMBERS_TEMPLATE.format("item")} AS members
        FROM (SELECT *, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM shaped))),
faults AS (
    SELECT request_id, concat_ws(',',
        {", ".join(f"IF(bool_or({is_invalid_expr(feature)}), '{feature.name}', NULL)" for feature in FEATURES)}) AS names
    FROM requested GROUP BY ALL),
judged AS (
    SELECT documents.* EXCLUDE (body, document),
        CASE WHEN items IS NULL THEN 'malformed' WHEN names != '' THEN 'invalid' ELSE 'accepted' END AS outcome,
        len(items)::INT AS n_customers,
        CASE WHEN items IS NOT NULL THEN coalesce(names, '') END AS bad_features
    FROM documents LEFT JOIN shaped USING (request_id) LEFT JOIN faults USING (request_id))"""
