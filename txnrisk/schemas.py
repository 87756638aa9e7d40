"""Column names and table schemas shared across the library."""

# A payment consists of 30 numeric features, listed in model input order, and a label.
PCA_FEATURES = tuple(f"v{i}" for i in range(1, 29))
FEATURES = ("time_s", *PCA_FEATURES, "amount")
LABEL = "class_label"
PAYMENT_COLUMNS = (*FEATURES, LABEL)

VALID = 0
FRAUD = 1

# Maps payment columns to their names in CSV headers and JSON messages.
EXTERNAL_COLUMN_NAMES = {
    "time_s": "Time",
    **{name: name.upper() for name in PCA_FEATURES},
    "amount": "Amount",
    LABEL: "Class",
}

# Maps metric columns to their keys in metrics reports.
METRIC_KEYS = {
    "accuracy": "accuracy",
    "weighted_f1": "f1_score",
    "weighted_precision": "precision",
    "weighted_recall": "recall",
    "roc_auc": "roc_auc",
}

ALERT_COLUMNS = (
    "alert_id",
    "time_s",
    "amount",
    "actual_class",
    "prediction",
    "probability",
    "risk_level",
    "logged_at",
)

PAYMENT_SCHEMA = ", ".join(f"{name} double" for name in FEATURES) + f", {LABEL} int"
TRANSACTION_SCHEMA = f"txn_id bigint, source_file string, {PAYMENT_SCHEMA}"
CSV_LINE_SCHEMA = "line_id bigint, source_file string, line_text string"
NUMBERED_CSV_LINE_SCHEMA = f"{CSV_LINE_SCHEMA}, line_no bigint"
MESSAGE_SCHEMA = (
    "message_id bigint, partition_no int, sent_at timestamp, payload binary"
)
REJECT_SCHEMA = (
    "message_id bigint, sent_at timestamp, reason string, bad_field string, "
    "payload_bytes bigint, payload binary"
)
ALERT_SCHEMA = (
    "alert_id bigint, time_s double, amount double, actual_class int, prediction int, "
    "probability double, risk_level string, logged_at timestamp"
)
HOLDOUT_SCORE_SCHEMA = (
    "case_id bigint, run_id bigint, model_name string, amount double, actual_class int, "
    "probability double"
)
METRIC_REPORT_SCHEMA = "report_id bigint, written_at timestamp, report_text string"
FOREST_NODE_SCHEMA = (
    "tree_id bigint, node_no int, feature_name string, split_at double, "
    "valid_weight double, fraud_weight double"
)


def build_metrics_schema(count_type: str) -> str:
    """Return the DDL schema of a single model's record in a metrics report."""
    metric_fields = ", ".join(f"{key} double" for key in METRIC_KEYS.values())
    confusion_fields = ", ".join(
        f"{cell} {count_type}" for cell in ("TP", "TN", "FP", "FN")
    )
    return f"model_name string, {metric_fields}, confusion_matrix struct<{confusion_fields}>"
