"""Evaluate past training runs using their stored holdout scores and metrics reports."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.reporting import compare_reported_models
from txnrisk.operators import curves, evaluation, reports
from txnrisk.operators.sampling import count_classes
from txnrisk.sources.metrics_files import read_metrics, write_metrics
from txnrisk.sources.scratch import resolve_output_dir, short_lived
from txnrisk.sources.tables import read_table, table_path


def evaluate_holdout_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the full metrics record for each run and model, then read back and return the report."""
    path = f"{resolve_output_dir(spark, output)}/metrics"
    with short_lived():
        write_metrics(
            curves.model_metrics(_read_scores(spark, tables)), path, keys=["run_id"]
        )
    return read_metrics(spark, path)


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return curves.roc_curve(_read_scores(spark, tables))


def roc_auc_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.005, without sorting its scores."""
    return curves.approximate_roc_auc(_read_scores(spark, tables))


def average_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's average precision, which unlike ROC AUC reflects class imbalance."""
    return curves.average_precision(_read_scores(spark, tables))


def auc_confidence_interval(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 95% confidence interval for each ROC AUC to distinguish improvement from noise."""
    return curves.auc_confidence_interval(_read_scores(spark, tables))


def threshold_for_alarm_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Find the thresholds that maximize recall at false positive rates of 0.1%, 1% and 5%."""
    return curves.threshold_for_alarm_budget(_read_scores(spark, tables))


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's errors at thresholds in steps of 0.01 and flag the best by fraud F1."""
    return evaluation.threshold_sweep(_read_scores(spark, tables))


def risk_tier_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Report the review volume and detected fraud for each model and risk tier."""
    return evaluation.tier_yield(_read_scores(spark, tables))


def confusion_by_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each model's errors and their cost by payment amount."""
    return evaluation.confusion_by_amount(_read_scores(spark, tables))


def score_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compare scores with observed fraud rates, as balanced training data can skew calibration."""
    return evaluation.calibration_curve(_read_scores(spark, tables))


def paired_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare two classifiers with McNemar's test on the cases that both scored."""
    return evaluation.mcnemar_test(_read_scores(spark, tables))


def model_comparison_report(spark: SparkSession, tables: str) -> DataFrame:
    """Build a model comparison table from all metrics reports, to four decimal places."""
    return compare_reported_models(spark, table_path(tables, "metric_reports"))


def precision_at_true_prevalence(spark: SparkSession, tables: str) -> DataFrame:
    """Adjust the precision reported on balanced test sets to the historical fraud rate."""
    entries_df = reports.report_entries(read_table(spark, tables, "metric_reports"))
    class_counts = count_classes(read_table(spark, tables, "card_txns"))
    return reports.precision_at_prevalence(entries_df, class_counts.prevalence)


def _read_scores(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "holdout_scores")
