"""Model evaluation on test scores at fixed thresholds.

The input is a DataFrame with ``actual_class``, ``probability`` and the ``by`` columns, which
identify the model. Each report first aggregates to a bounded number of rows per model, so window
partitions stay small even if the data is skewed towards one model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import metrics
from txnrisk.functions.numbers import finite_or_null, grid_bucket, sum_where
from txnrisk.functions.risk import STANDARD_RULE, predicts_fraud, risk_level
from txnrisk.operators.sampling import is_fraud, is_labelled

MODEL_KEYS = ("run_id", "model_name")
LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"

# Inclusive upper bounds of the small and medium amount bands.
SMALL_AMOUNT = 10.0
MEDIUM_AMOUNT = STANDARD_RULE.amount_limit


def filter_usable_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability in [0, 1], and add ``is_fraud``."""
    is_usable = is_labelled("actual_class") & F.col("probability").between(0, 1)
    return scores.filter(is_usable).withColumn("is_fraud", is_fraud("actual_class"))


def tier_yield(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute each risk tier's fraud rate and its count and share of cases and frauds."""
    tiers = (
        filter_usable_scores(scores)
        .groupBy(*by, risk_level("probability").alias("risk_level"))
        .agg(F.count("*").alias("cases"), F.count_if("is_fraud").alias("frauds"))
    )
    model_window = Window.partitionBy(*by)
    return tiers.withColumns(
        {
            "fraud_rate": F.col("frauds") / F.col("cases"),
            "share_of_cases": F.col("cases") / F.sum("cases").over(model_window),
            "share_of_frauds": F.try_divide(
                "frauds", F.sum("frauds").over(model_window)
            ),
        }
    )


def confusion_by_amount(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute the confusion matrix and the missed (FN) and blocked (FP) amounts per amount band."""
    amount = finite_or_null("amount")
    band = (
        F.when(amount.isNull(), "unknown")
        .when(amount <= SMALL_AMOUNT, "small")
        .when(amount <= MEDIUM_AMOUNT, "medium")
        .otherwise("large")
    )
    actual_and_predicted = (F.col("is_fraud"), predicts_fraud("probability"))
    cell_conditions = metrics.confusion_cells(*actual_and_predicted)
    band_totals = (
        filter_usable_scores(scores)
        .groupBy(*by, band.alias("amount_band"))
        .agg(
            *metrics.confusion_counts(*actual_and_predicted),
            sum_where(cell_conditions["fn"], amount).alias("missed_amount"),
            sum_where(cell_conditions["fp"], amount).alias("blocked_amount"),
        )
    )
    amount_cols = ["missed_amount", "blocked_amount"]
    return band_totals.select(
        *by,
        "amount_band",
        *metrics.CONFUSION_CELLS,
        metrics.fraud_recall(),
        *amount_cols,
    )


def calibration_curve(
    scores: DataFrame, bins: int = 10, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute mean probability and fraud rate per bin, and expected calibration error per model."""
    bin_index = F.least(grid_bucket("probability", bins), F.lit(bins - 1))
    error = F.col("probability") - F.col("actual_class")
    bin_stats = (
        filter_usable_scores(scores)
        .groupBy(*by, bin_index.alias("bin_no"))
        .agg(
            F.count("*").alias("cases"),
            F.avg("probability").alias("mean_probability"),
            F.avg("actual_class").alias("fraud_rate"),
            F.avg(error * error).alias("squared_error"),
        )
    )
    model_window = Window.partitionBy(*by)
    weighted_error = F.abs(F.col("mean_probability") - F.col("fraud_rate")) * F.col(
        "cases"
    )
    calibration_error = F.sum(weighted_error).over(model_window) / F.sum("cases").over(
        model_window
    )
    return bin_stats.withColumn("calibration_error", calibration_error)


def threshold_sweep(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute the confusion matrix in 1% steps, predicting fraud at or above each threshold.

    ``is_best`` marks the threshold with the highest fraud F1; ties go to the higher threshold.
    """
    bucket_counts = (
        filter_usable_scores(scores)
        .groupBy(*by, grid_bucket("probability", 100).alias("percent"))
        .agg(
            F.count_if("is_fraud").alias("frauds"),
            F.count_if(~F.col("is_fraud")).alias("valid"),
        )
        .withColumn("cell", F.struct("frauds", "valid"))
    )
    # Each model has at most 101 buckets. The map lookup also yields rows for empty buckets.
    threshold_grid = (
        bucket_counts.groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("percent", "cell"))).alias(
                "cells"
            )
        )
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .select(
            *by,
            "threshold_pct",
            F.try_element_at("cells", "threshold_pct").alias("cell"),
        )
    )
    threshold_window = Window.partitionBy(*by).orderBy("threshold_pct")
    at_or_above_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    below_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    sweep = threshold_grid.select(
        *by,
        "threshold_pct",
        F.zeroifnull(F.sum("cell.frauds").over(at_or_above_window)).alias("tp"),
        F.zeroifnull(F.sum("cell.valid").over(below_window)).alias("tn"),
        F.zeroifnull(F.sum("cell.valid").over(at_or_above_window)).alias("fp"),
        F.zeroifnull(F.sum("cell.frauds").over(below_window)).alias("fn"),
    ).select("*", metrics.fraud_precision(), metrics.fraud_recall(), metrics.fraud_f1())
    f1_rank_window = Window.partitionBy(*by).orderBy(
        F.desc("fraud_f1"), F.desc("threshold_pct")
    )
    return sweep.withColumn("is_best", F.row_number().over(f1_rank_window) == 1)


def mcnemar_test(scores: DataFrame) -> DataFrame:
    """Compare the logistic regression and random forest in each run using McNemar's test.

    Only cases scored by both models are included, deduplicated by ``case_id``. A ``chi_square``
    above 3.84 means that one model is better at the 5% significance level.
    """
    is_correct = predicts_fraud("probability") == F.col("is_fraud")
    model_name = F.col("model_name")
    case_results = (
        filter_usable_scores(scores)
        .filter(model_name.isin(LOGISTIC, FOREST))
        .groupBy("run_id", "case_id")
        .agg(
            F.max(F.when(model_name == LOGISTIC, is_correct)).alias("logistic"),
            F.max(F.when(model_name == FOREST, is_correct)).alias("forest"),
        )
    )
    logistic_correct = F.col("logistic")
    forest_correct = F.col("forest")
    contingency_counts = (
        case_results.filter(logistic_correct.isNotNull() & forest_correct.isNotNull())
        .groupBy("run_id")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(logistic_correct & forest_correct).alias("both_right"),
            F.count_if(logistic_correct & ~forest_correct).alias("only_logistic"),
            F.count_if(~logistic_correct & forest_correct).alias("only_forest"),
            F.count_if(~logistic_correct & ~forest_correct).alias("both_wrong"),
        )
    )
    difference = F.expr("only_logistic - only_forest")
    discordant_pairs = F.expr("only_logistic + only_forest")
    return contingency_counts.withColumn(
        "chi_square", F.try_divide(F.pow(difference, 2), discordant_pairs)
    )
