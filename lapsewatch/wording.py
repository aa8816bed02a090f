"""Message constants for responses, registry notes and alerts. Downstream systems may match on the exact text."""

# Explanations.
SUMMARY_OPENING = "Risk driven by: "
NO_EXPLANATION = "Explanation not available."
INCREASES_RISK = "increases_risk"
DECREASES_RISK = "decreases_risk"

# Registry notes.
FULL_TRAINING_NOTES = "Initial train"
REFIT_NOTES = "Incremental update +{new_records} records"
ACTIVATION_NOTES = "Manually activated"
ROLLBACK_NOTES = "ROLLED BACK due to degradation"

# Alert messages. STATUS_ALERT takes version, status, KS distance, anomaly rate and trend.
STATUS_ALERT = "Model %s %s — KS=%s, anomaly_rate=%s%%, trend=%s"
ROLLBACK_ALERT = "Rolled back from {degraded} to {target} due to degradation"
FAILURE_ALERT = "Pipeline failed: {error}"
