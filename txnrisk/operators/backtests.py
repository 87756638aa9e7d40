"""Backtest models on historical payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.frames import broadcast_if_small
from txnrisk.functions import metrics
from txnrisk.functions.numbers import rounded_sort_key, grid_bucket, sum_where
from txnrisk.functions.risk import STANDARD_RULE, RiskRule, predicts_fraud, risk_level
from txnrisk.operators.sampling import class_count_aggregates, is_fraud, is_labelled
from txnrisk.operators.scoring import Model
from txnrisk.schemas import FRAUD, LABEL
from txnrisk.sources.scratch import materialize

SCORE_BINS = 20


def backtest_by_file(payments: DataFrame, model: Model) -> DataFrame:
    """Compute the confusion matrix and the caught and missed fraud amounts per source file."""
    is_flagged = predicts_fraud("probability")
    confusion_conditions = metrics.confusion_cells(is_fraud(), is_flagged)
    per_file_df = (
        _score_complete_payments(payments.filter(is_labelled()), model)
        .groupBy("source_file")
        .agg(
            *metrics.confusion_counts(is_fraud(), is_flagged),
            sum_where(confusion_conditions["tp"], "amount").alias("caught_amount"),
            sum_where(confusion_conditions["fn"], "amount").alias("missed_amount"),
        )
    )
    return per_file_df.select(
        "source_file",
        *metrics.CONFUSION_CELLS,
        metrics.fraud_precision(),
        metrics.fraud_recall(),
        "caught_amount",
        "missed_amount",
    )


def estimate_unlabelled_fraud(payments: DataFrame, model: Model) -> DataFrame:
    """Estimate the fraud count and amount among the unlabelled payments in each source file.

    Scores from balanced training are not calibrated probabilities, so each payment is weighted by
    the fraud rate of all labelled payments in its score bin. ``unrated_payments`` counts those in
    bins with no labelled payments.
    """
    is_unlabelled = ~is_labelled().eqNullSafe(True)
    bin_totals_df = materialize(
        _score_complete_payments(payments, model)
        .groupBy("source_file", grid_bucket("probability", SCORE_BINS).alias("bin_no"))
        .agg(
            *class_count_aggregates(),
            F.count_if(is_unlabelled).alias("unlabelled"),
            sum_where(is_unlabelled, "amount").alias("amount"),
        )
    )
    fraud_rate = F.try_divide(
        F.sum("fraud_rows"), F.sum("fraud_rows") + F.sum("valid_rows")
    )
    bin_rates_df = bin_totals_df.groupBy("bin_no").agg(fraud_rate.alias("rate"))
    rate = F.col("rate")
    return (
        bin_totals_df.join(broadcast_if_small(bin_rates_df, SCORE_BINS + 1), "bin_no")
        .groupBy("source_file")
        .agg(
            F.sum("fraud_rows").alias("known_frauds"),
            F.sum("unlabelled").alias("unlabelled_payments"),
            sum_where(rate.isNull(), "unlabelled").alias("unrated_payments"),
            F.zeroifnull(F.sum(rate * F.col("unlabelled"))).alias("expected_frauds"),
            F.zeroifnull(F.sum(rate * F.col("amount"))).alias("expected_amount"),
        )
    )


def tier_transitions(
    payments: DataFrame, forest: Model, rule: RiskRule = STANDARD_RULE
) -> DataFrame:
    """Aggregate payment count, amount and mean probability by rule tier and forest tier."""
    return (
        _score_complete_payments(payments, forest)
        .groupBy(
            rule.level(F.col(LABEL), F.col("amount")).alias("rule_level"),
            risk_level("probability").alias("forest_level"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("total_amount"),
            F.avg("probability").alias("mean_probability"),
        )
    )


def top_risk_payments_by_file(
    payments: DataFrame, model: Model, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest-scoring payments per source file, excluding known fraud.

    For ``top_n`` up to 1,000, Spark applies the limit within each task before the shuffle, so even
    a very large file sends only a few rows per task to the final ranking.
    """
    rank_window = Window.partitionBy("source_file").orderBy(
        rounded_sort_key("probability").desc(), "txn_id"
    )
    return (
        _score_complete_payments(
            payments.filter(~F.col(LABEL).eqNullSafe(FRAUD)), model
        )
        .withColumn("risk_rank", F.row_number().over(rank_window))
        .filter(F.col("risk_rank") <= top_n)
        .select("source_file", "risk_rank", "txn_id", "amount", "probability")
    )


def shadow_comparison(
    payments: DataFrame, serving_model: Model, candidate_model: Model
) -> DataFrame:
    """Aggregate payment count, known frauds and amount by serving tier and candidate tier."""
    return (
        candidate_model.score(
            _score_complete_payments(payments, serving_model), "candidate_probability"
        )
        .groupBy(
            risk_level("probability").alias("serving_level"),
            risk_level("candidate_probability").alias("candidate_level"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count_if(is_fraud()).alias("known_frauds"),
            F.sum("amount").alias("total_amount"),
        )
    )


def _score_complete_payments(payments: DataFrame, model: Model) -> DataFrame:
    return model.score(payments).filter(F.col("probability").isNotNull())
