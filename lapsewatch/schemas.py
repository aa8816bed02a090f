"""Schemas for all input and output tables. Schema inference is never used."""

from lapsewatch.features import DOUBLE_FEATURES_DDL, TYPED_FEATURES_DDL
from lapsewatch.functions.explanations import DRIVERS_TYPE

# Input tables.

RAW_FEATURES = TYPED_FEATURES_DDL.replace("totalcharges double", "totalcharges string")
RAW_CUSTOMERS = f"id bigint, {RAW_FEATURES}, is_processed int, created_at timestamp_ntz, market_id bigint"
UPLOAD_LINES = "file_id bigint, line_no bigint, line_text string"
REQUEST_ENVELOPE = (
    "request_id bigint, received_at timestamp_ntz, caller_id bigint, route string"
)
API_REQUESTS = f"{REQUEST_ENVELOPE}, body string"
COMPARE_PAIRS = "pair_id bigint, id_a bigint, id_b bigint, received_at timestamp_ntz"
COMPARE_REQUESTS = "comparison_id bigint, received_at timestamp_ntz, body string"
TIMELINE_REQUESTS = """timeline_id bigint, churn_risk_score double, contract string, tenure int, monthly_charges double,
    received_at timestamp_ntz"""
PROCESSED_MARKS = "customer_id bigint, run_id bigint, marked_at timestamp_ntz"
MODEL_PACKAGES = """model_version string, cutoff double, global_min double, global_max double,
    features array<struct<name string, classes array<string>, median double, mean double, scale double>>,
    nodes array<struct<tree int, node int, feature int, threshold double, n_rows int>>"""
MODEL_REGISTRY = """entry_id bigint, model_version string, model_path string, trained_on_records bigint, is_active int,
    notes string, training_date timestamp_ntz"""
REGISTRY_CHANGES = """change_id bigint, change_type string, model_version string, model_path string,
    trained_on_records bigint, notes string, changed_at timestamp_ntz"""
MODEL_METRICS = """run_id bigint, model_version string, mean_anomaly_score double, std_anomaly_score double,
    anomaly_rate_pct double, ks_distance double, trend_score double, total_records_scored bigint, status string,
    logged_at timestamp_ntz"""
RUN_QUANTILES = "run_id bigint, score_quantiles array<double>"
RUN_ALERTS = """id bigint, alert_type string, message string, model_version string, severity string,
    created_at timestamp_ntz"""

INPUT_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "upload_lines": UPLOAD_LINES,
    "api_requests": API_REQUESTS,
    "compare_pairs": COMPARE_PAIRS,
    "compare_requests": COMPARE_REQUESTS,
    "timeline_requests": TIMELINE_REQUESTS,
    "processed_marks": PROCESSED_MARKS,
    "model_packages": MODEL_PACKAGES,
    "model_registry": MODEL_REGISTRY,
    "registry_changes": REGISTRY_CHANGES,
    "model_metrics": MODEL_METRICS,
    "run_quantiles": RUN_QUANTILES,
    "run_alerts": RUN_ALERTS,
}

# Saved model tables. A feature's ``codes`` duplicate the subset of its vocabulary held in memory for scoring.
# A model without a ``spec`` defaults to the customer features.

MODEL_SPEC = (
    "struct<id_column string, features array<string>, categories array<string>>"
)
MODEL_SUMMARY = f"""model_version string, cutoff double, global_min double, global_max double, n_nodes int,
    features array<struct<name string, mean double, scale double, median double, n_classes int,
        codes array<struct<category_value string, code int>>>>, spec {MODEL_SPEC}"""
MODEL_VOCABULARY = (
    "model_version string, feature string, category_value string, code int"
)
MODEL_NODES = "model_version string, tree int, node int, feature int, threshold double, n_rows int"

# A forest packed into a single struct, with node fields stored as parallel arrays.
FOREST_TYPE = """struct<tree array<smallint>, node array<smallint>, feature array<smallint>, threshold array<double>,
    n_rows array<smallint>>"""

# Tables managed by an installation.

# A customer's ``origin`` is 'loaded' or 'pulled', or null if the record was migrated or streamed in with its own id.
CUSTOMERS = f"""id bigint, file_id bigint, line_no bigint, {TYPED_FEATURES_DDL}, is_processed int,
    created_at timestamp_ntz, market_id bigint, origin string"""
SOURCE_LEDGER = """source_id bigint, id bigint, step int, change string, flag int, digest bigint, set_flag int,
    flag_delta bigint, digest_delta bigint, pull_no int, is_late boolean"""
FEATURE_MATRIX = f"id bigint, {DOUBLE_FEATURES_DDL}"
THRESHOLDS = "medium_threshold double, high_threshold double, critical_threshold double"
RUN_CHART_FIELDS = """run_id bigint, recency int, logged_at timestamp_ntz, mean_anomaly_score double,
    anomaly_rate_pct double, ks_distance double, status string"""

RUN_LOG = f"""{MODEL_METRICS}, global_min double, global_max double, new_records bigint, trained_on_records bigint,
    arrived_through timestamp_ntz, score_quantiles array<double>"""
ALERT_LOG = f"{RUN_ALERTS}, run_id bigint"
ENTRY_ORIGIN = "step bigint, change_type string, change_id bigint"
REGISTRY_LOG = f"{MODEL_REGISTRY}, {ENTRY_ORIGIN}"

# Per-customer fields of a comparison. Stored comparisons also include the driver values.
COMPARISON_SIDE_FIELDS = "risk_score double, risk_tier string, is_anomaly boolean, drivers string, summary string"
_COMPARISON_SIDE_TYPE = (
    f"struct<{COMPARISON_SIDE_FIELDS}, ranked_drivers {DRIVERS_TYPE}>"
)
_COMPARISON_FIELDS = (
    f"model_version string, a {_COMPARISON_SIDE_TYPE}, b {_COMPARISON_SIDE_TYPE}"
)
PROJECTION = "timeline_id bigint, scenario string, month_no int, steady_score double, score double"

RESULT_TABLES = {
    "file_audits": "file_id bigint, is_loadable boolean, missing_columns string, extra_columns string, n_lines bigint",
    "file_names": "file_id bigint, file_path string",
    "rejected_lines": "file_id bigint, line_no bigint, reason string, line_text string",
    "invalid_customers": f"id bigint, bad_features string, {TYPED_FEATURES_DDL}",
    "training_window": f"id bigint, recency int, {TYPED_FEATURES_DDL}",
    "tiers": f"model_version string, score string, processed_state bigint, n_calibrated bigint, {THRESHOLDS}",
    "adjusted_scores": "id bigint, contract string, adjusted_score double, base_score double",
    "backgrounds": "model_version string, background array<array<double>>",
    "request_verdicts": f"{REQUEST_ENVELOPE}, outcome string, n_customers int, bad_features string",
    "request_scores": """request_id bigint, received_at timestamp_ntz, item_no int, model_version string,
        risk_score double, anomaly_label int""",
    "refused_requests": f"{API_REQUESTS}, outcome string, bad_features string",
    "request_customers": f"{REQUEST_ENVELOPE}, item_no int, {TYPED_FEATURES_DDL}",
    "answers": f"""{REQUEST_ENVELOPE}, item_no int, batch_size int, model_version string, risk_score double,
        risk_tier string, anomaly_label int, is_anomaly boolean, summary string, drivers {DRIVERS_TYPE}""",
    "request_quality": """request_date date, caller_id bigint, n_accepted bigint, n_invalid bigint, n_malformed bigint,
        n_customers bigint""",
    "daily_risk": """arrival_date date, market_id bigint, n_customers bigint, n_anomalies bigint, mean_score double,
        max_score double""",
    "compared_pairs": f"{COMPARE_PAIRS}, {_COMPARISON_FIELDS}",
    "unmatched_pairs": f"{COMPARE_PAIRS}, unknown_sides string",
    "comparisons": f"comparison_id bigint, received_at timestamp_ntz, {_COMPARISON_FIELDS}",
    "refused_comparisons": f"{COMPARE_REQUESTS}, outcome string, bad_features_a string, bad_features_b string",
    "projections": f"{PROJECTION}, received_at timestamp_ntz",
    "refused_timelines": f"{TIMELINE_REQUESTS}, bad_fields string",
    "dashboards": f"""model_version string, {THRESHOLDS}, latest_status string, last_runs array<struct<{RUN_CHART_FIELDS}>>,
        figures array<struct<section string, label string, n_customers bigint, figure double>>""",
    "weekly_summaries": "model_version string, week date, n_customers bigint, quantiles array<double>",
    "market_forests": f"""market_id bigint, population bigint, cutoff double, global_min double, global_max double,
        prepared_by string, forest {FOREST_TYPE}""",
}
