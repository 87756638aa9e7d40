"""Ranking metrics for model evaluation: ROC and precision-recall.

The input schema is the same as in ``evaluation``. All exact metrics derive from ``score_curve``,
which aggregates tied scores before the shuffle and distributes each model's distinct scores
across many tasks. No pairwise join of cases is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import metrics
from txnrisk.functions.numbers import nested_literal, ratio_or_zero, sum_where
from txnrisk.functions.risk import predicts_fraud
from txnrisk.operators.evaluation import MODEL_KEYS, filter_usable_scores
from txnrisk.operators.ordering import with_running_totals
from txnrisk.operators.quantiles import approximate_quantiles

Z_95 = 1.96
ALARM_BUDGETS_PER_MILLE = (1, 10, 50)


def score_curve(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Return class counts for each model and distinct score (``threshold``).

    ``frauds`` and ``valid`` count the cases at that score, ``tp`` and ``fp`` count those at or
    above it, and ``total_frauds`` and ``total_valid`` are the per-model totals.
    """
    score_counts = (
        filter_usable_scores(scores)
        .groupBy(*by, F.col("probability").alias("threshold"))
        .agg(
            F.count_if("is_fraud").alias("frauds"),
            F.count_if(~F.col("is_fraud")).alias("valid"),
        )
    )
    curve = with_running_totals(
        score_counts, ["frauds", "valid"], [F.desc("threshold")], by
    )
    return curve.withColumnsRenamed({"running_frauds": "tp", "running_valid": "fp"})


def roc_curve(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute the full ROC and precision-recall curves. A rate is null if its class is absent."""
    return score_curve(scores, by).select(
        *by,
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "total_frauds").alias("true_positive_rate"),
        F.try_divide("fp", "total_valid").alias("false_positive_rate"),
        metrics.fraud_precision(),
    )


def model_metrics(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute each model's confusion matrix, weighted metrics and exact ROC AUC in one scan."""
    predicted_fraud = predicts_fraud("threshold")
    totals = (
        score_curve(scores, by)
        .groupBy(*by)
        .agg(
            sum_where(predicted_fraud, "frauds").alias("tp"),
            sum_where(~predicted_fraud, "valid").alias("tn"),
            sum_where(predicted_fraud, "valid").alias("fp"),
            sum_where(~predicted_fraud, "frauds").alias("fn"),
            _roc_auc().alias("roc_auc"),
        )
    )
    return totals.select(
        *by, *metrics.CONFUSION_CELLS, *metrics.weighted_scores(), "roc_auc"
    )


def average_precision(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute the area under the precision-recall curve and its ``lift`` over a random baseline."""
    precision_sum = F.sum(F.col("frauds") * (F.col("tp") / (F.col("tp") + F.col("fp"))))
    pr_metrics = (
        score_curve(scores, by)
        .groupBy(*by)
        .agg(
            F.sum(F.col("frauds") + F.col("valid")).alias("cases"),
            F.sum("frauds").alias("frauds"),
            F.try_divide(precision_sum, F.sum("frauds")).alias("average_precision"),
        )
    )
    fraud_rate = F.col("frauds") / F.col("cases")
    return pr_metrics.withColumn("lift", F.try_divide("average_precision", fraud_rate))


def auc_confidence_interval(
    scores: DataFrame, z: float = Z_95, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute the DeLong ROC AUC confidence interval for models with at least 2 cases per class."""
    variance = _variance_of_mean(
        "frauds", _valid_ranked_above(), "valid"
    ) + _variance_of_mean("valid", _frauds_ranked_below(), "frauds")
    estimates = (
        score_curve(scores, by)
        .filter("total_frauds >= 2 and total_valid >= 2")
        .groupBy(*by)
        .agg(
            F.sum("frauds").alias("frauds"),
            F.sum("valid").alias("valid_rows"),
            _roc_auc().alias("roc_auc"),
            F.sqrt(variance).alias("std_error"),
        )
    )
    auc = F.col("roc_auc")
    margin_of_error = z * F.col("std_error")
    return estimates.withColumns(
        {
            "lower_bound": F.greatest(auc - margin_of_error, F.lit(0.0)),
            "upper_bound": F.least(auc + margin_of_error, F.lit(1.0)),
        }
    )


def threshold_for_alarm_budget(
    scores: DataFrame,
    budgets_per_mille: Sequence[int] = ALARM_BUDGETS_PER_MILLE,
    by: Sequence[str] = MODEL_KEYS,
) -> DataFrame:
    """Find the lowest threshold whose false positive rate is within each budget.

    ``threshold`` is null if even the highest threshold exceeds the budget.
    """
    within_budget = F.expr("1000 * fp <= budget_per_mille * total_valid")
    true_positives = F.zeroifnull(F.max(F.when(within_budget, F.col("tp"))))
    return (
        score_curve(scores, by)
        .withColumn(
            "budget_per_mille",
            F.explode(nested_literal(list(budgets_per_mille), "array<int>")),
        )
        .groupBy(*by, "budget_per_mille")
        .agg(
            F.min(F.when(within_budget, F.col("threshold"))).alias("threshold"),
            true_positives.alias("tp"),
            F.zeroifnull(F.max(F.when(within_budget, F.col("fp")))).alias("fp"),
            ratio_or_zero(true_positives, F.max("total_frauds")).alias("fraud_recall"),
        )
    )


def approximate_roc_auc(
    scores: DataFrame, points: int = 1_000, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Estimate ROC AUC from ``points`` curve points, in one pass that shuffles only sketches.

    Each class is represented by evenly spaced quantiles of its scores, so the points follow the
    score distribution and both classes get the same number despite class imbalance. The error is
    at most ``2 / points`` plus twice the sketch's rank error.
    """
    points_per_class = points // 2
    quantile_levels = [(i + 0.5) / points_per_class for i in range(points_per_class)]
    usable_scores = filter_usable_scores(scores).select(*by, "is_fraud", "probability")
    quantiles = approximate_quantiles(
        usable_scores, ["probability"], quantile_levels, [*by, "is_fraud"]
    ).select(*by, "is_fraud", "finite_values", F.explode("quantiles").alias("score"))
    is_fraud = F.col("is_fraud")
    score_window = Window.partitionBy(*by).orderBy("score")
    cumulative_valid = F.count_if(~is_fraud).over(score_window)
    tied_valid = F.count_if(~is_fraud).over(score_window.rangeBetween(0, 0))
    ranked = quantiles.withColumn(
        "beaten", (cumulative_valid - tied_valid / 2) / points_per_class
    )
    estimates = ranked.groupBy(*by).agg(
        F.zeroifnull(F.max(F.when(is_fraud, F.col("finite_values")))).alias("frauds"),
        F.zeroifnull(F.max(F.when(~is_fraud, F.col("finite_values")))).alias(
            "valid_rows"
        ),
        F.avg(F.when(is_fraud, F.col("beaten"))).alias("roc_auc"),
    )
    return estimates.withColumn(
        "roc_auc", F.when(F.col("valid_rows") > 0, F.col("roc_auc"))
    )


def _valid_ranked_above() -> Column:
    """Count the valid cases scored above the current threshold, weighting ties by 0.5."""
    return F.col("fp") - F.col("valid") / 2


def _frauds_ranked_below() -> Column:
    """Count the fraud cases scored below the current threshold, weighting ties by 0.5."""
    return F.col("total_frauds") - F.col("tp") + F.col("frauds") / 2


def _roc_auc() -> Column:
    """Build an aggregate for the fraction of concordant (fraud, valid) pairs; null if no pairs."""
    pair_count = F.sum("frauds").cast("double") * F.sum("valid")
    return F.try_divide(
        pair_count - F.sum(F.col("frauds") * _valid_ranked_above()), pair_count
    )


def _variance_of_mean(
    count_col: str, discordant_count: Column, other_count_col: str
) -> Column:
    """Build an aggregate for the variance of one class's mean DeLong placement value."""
    n = F.sum(count_col)
    total = F.sum(F.col(count_col) * discordant_count)
    sum_of_squares = (
        F.sum(F.col(count_col) * discordant_count * discordant_count)
        - total * total / n
    )
    return (
        F.greatest(sum_of_squares, F.lit(0.0))
        / (n - 1)
        / n
        / F.pow(F.sum(other_count_col), 2)
    )
