"""Parse and format metrics reports from past training runs, and adjust precision for prevalence.

Each report is a JSON array with one record per model. The input is a DataFrame with ``report_id``
and ``report_text`` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import json_text, metrics
from txnrisk.functions.numbers import finite_or_null, ratio_or_zero
from txnrisk.schemas import METRIC_KEYS, build_metrics_schema

# Display headings for the comparison table.
HEADINGS = {
    "model_name": "Model",
    "accuracy": "Accuracy",
    "weighted_f1": "F1 Score",
    "weighted_precision": "Precision",
    "weighted_recall": "Recall",
    "roc_auc": "ROC AUC",
}


def unreadable_reports(reports_df: DataFrame) -> DataFrame:
    """Return reports whose text is not a complete JSON array of objects."""
    return reports_df.filter(~_is_readable_report())


def report_entries(reports_df: DataFrame) -> DataFrame:
    """Explode each well-formed report into one row per record, with a 1-based ``entry_no``.

    Metrics and counts that are not finite, unquoted numbers become null.
    """
    schema = f"array<struct<{build_metrics_schema(count_type='double')}>>"
    records = F.when(
        _is_readable_report(), json_text.parse_json(F.col("report_text"), schema)
    )
    entries_df = reports_df.select(
        "report_id", F.posexplode(records).alias("place", "record")
    )
    record = F.col("record")
    return entries_df.select(
        "report_id",
        (F.col("place") + 1).alias("entry_no"),
        "record.model_name",
        *(
            finite_or_null(record.confusion_matrix[c.upper()]).alias(c)
            for c in metrics.CONFUSION_CELLS
        ),
        *(finite_or_null(record[key]).alias(name) for name, key in METRIC_KEYS.items()),
    )


def comparison_table(entries_df: DataFrame) -> DataFrame:
    """Format each entry's metrics as strings, rounded half up to four decimal places."""
    formatted_metrics = (
        F.when(F.col(name).isNotNull(), F.format_string("%.4f", name)).alias(name)
        for name in METRIC_KEYS
    )
    return entries_df.select("report_id", "entry_no", "model_name", *formatted_metrics)


def precision_at_prevalence(entries_df: DataFrame, prevalence: float) -> DataFrame:
    """Estimate precision at a given fraud rate from each entry's recall and false positive rate.

    A balanced test set has equal class counts; real traffic has fifty times more valid payments
    that can become false positives. Entries without a valid confusion matrix are dropped.
    """
    has_valid_counts = " and ".join(
        f"{c} >= 0 and {c} = rint({c})" for c in metrics.CONFUSION_CELLS
    )
    rates_df = entries_df.filter(
        f"{has_valid_counts} and tp + fn > 0 and tn + fp > 0"
    ).select(
        "report_id",
        "entry_no",
        "model_name",
        F.lit(prevalence).alias("prevalence"),
        metrics.fraud_recall(),
        ratio_or_zero("fp", F.expr("tn + fp")).alias("false_alarm_rate"),
        metrics.fraud_precision().alias("test_precision"),
    )
    tp_share = F.col("fraud_recall") * prevalence
    fp_share = F.col("false_alarm_rate") * (1 - prevalence)
    return rates_df.withColumn(
        "expected_precision", ratio_or_zero(tp_share, tp_share + fp_share)
    )


def _is_readable_report() -> Column:
    return json_text.is_json_array_of_objects(F.col("report_text"))
