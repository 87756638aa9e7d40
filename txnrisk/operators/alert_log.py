"""Reporting and cleanup for the full alert log. All dates and hours are in UTC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import metrics
from txnrisk.functions.clock import DAY, HOUR, period_index, period_start, utc_date
from txnrisk.functions.numbers import finite_or_null, ratio_or_zero
from txnrisk.functions.risk import (
    HIGH_RISK,
    MEDIUM_RISK,
    NORMAL,
    RISK_LEVELS,
    in_tier,
    risk_level,
    severity,
)
from txnrisk.operators.monitor import newest_first
from txnrisk.operators.ordering import with_global_row_number, with_trailing_sums
from txnrisk.operators.quantiles import approximate_quantiles
from txnrisk.operators.sampling import is_fraud, is_labelled
from txnrisk.schemas import ALERT_COLUMNS

# Deduplication key: the alert's content columns, excluding its ID and log timestamp.
ALERT_CONTENT = (
    "time_s",
    "amount",
    "actual_class",
    "prediction",
    "probability",
    "risk_level",
)
AMOUNT_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "max_amount": 1.0}


def review_queue(alerts: DataFrame) -> DataFrame:
    """Rank all high- and medium-risk alerts for review by tier, probability, then recency."""
    output_cols = ["risk_level", "probability", "amount", "logged_at"]
    flagged_df = alerts.filter(F.col("risk_level").isin(HIGH_RISK, MEDIUM_RISK))
    sort_keys = [
        severity("risk_level").desc(),
        finite_or_null("probability").desc_nulls_last(),
        *newest_first(),
    ]
    queue_df = with_global_row_number(
        flagged_df.select("alert_id", *output_cols).orderBy(*sort_keys), "queue_pos"
    )
    return queue_df.select("alert_id", "queue_pos", *output_cols)


def daily_tier_summary(alerts: DataFrame) -> DataFrame:
    """Aggregate alert and fraud counts, total amount and mean probability by day and tier.

    Totals across days or tiers are labelled ``ALL``, and unknown risk levels are grouped as
    ``OTHER``. Totals are rolled up from the daily aggregates, so each alert is aggregated once
    rather than four times.
    """
    tier = F.when(_has_known_level(), F.col("risk_level")).otherwise("OTHER")
    daily_df = alerts.groupBy(
        utc_date("logged_at").alias("log_day"), tier.alias("tier")
    ).agg(
        F.count("*").alias("alerts"),
        F.count_if(is_fraud("actual_class")).alias("frauds"),
        F.sum(finite_or_null("amount")).alias("amount"),
        F.sum(finite_or_null("probability")).alias("probability_sum"),
        F.count(finite_or_null("probability")).alias("probabilities"),
    )
    agg_exprs = [
        F.zeroifnull(F.sum("alerts")).alias("alerts"),
        F.zeroifnull(F.sum("frauds")).alias("frauds"),
        F.zeroifnull(F.sum("amount")).alias("total_amount"),
        F.try_divide(F.sum("probability_sum"), F.sum("probabilities")).alias(
            "mean_probability"
        ),
    ]
    # Compute the grand total separately so that it is present even when the log is empty.
    grouping_sets = daily_df.groupingSets(
        [["log_day", "tier"], ["log_day"], ["tier"]], "log_day", "tier"
    )
    totals_df = grouping_sets.agg(*agg_exprs).unionByName(
        daily_df.agg(*agg_exprs), allowMissingColumns=True
    )
    return totals_df.withColumn("log_day", F.col("log_day").cast("string")).fillna(
        "ALL"
    )


def daily_accuracy(alerts: DataFrame) -> DataFrame:
    """Compute daily classification metrics and rolling 7-day recall for the stored predictions."""
    daily_df = (
        alerts.filter(is_labelled("actual_class") & is_labelled("prediction"))
        .groupBy(period_index("logged_at", DAY).alias("day"))
        .agg(
            *metrics.confusion_counts(is_fraud("actual_class"), is_fraud("prediction"))
        )
    )
    return with_trailing_sums(
        daily_df, "day", metrics.CONFUSION_CELLS, nearest=0, farthest=6
    ).select(
        utc_date(period_start("day", DAY)).alias("log_date"),
        *metrics.CONFUSION_CELLS,
        metrics.accuracy(),
        metrics.fraud_precision(),
        metrics.fraud_recall(),
        ratio_or_zero("trailing_tp", F.expr("trailing_tp + trailing_fn")).alias(
            "recall_7d"
        ),
    )


def high_risk_spikes(
    alerts: DataFrame,
    factor: int = 3,
    min_high_alerts: int = 3,
    baseline_hours: int = 24,
) -> DataFrame:
    """Flag hours whose high-risk alert rate exceeds ``factor`` times the trailing baseline rate."""
    hourly_df = alerts.groupBy(period_index("logged_at", HOUR).alias("hour")).agg(
        F.count("*").alias("alerts"),
        F.count_if(in_tier(HIGH_RISK)).alias("high_alerts"),
    )
    with_baseline_df = with_trailing_sums(
        hourly_df, "hour", ["alerts", "high_alerts"], 1, baseline_hours
    ).select(
        period_start("hour", HOUR).alias("hour_start"),
        "alerts",
        "high_alerts",
        F.col("trailing_alerts").alias("base_alerts"),
        F.col("trailing_high_alerts").alias("base_high"),
    )
    # Cross-multiply as decimals to keep the comparison exact at the threshold and avoid overflow.
    current_scaled = F.col("high_alerts").cast("decimal(38, 0)") * F.col("base_alerts")
    baseline_scaled = F.col("base_high").cast("decimal(38, 0)") * F.col("alerts")
    is_spike = (F.col("high_alerts") >= min_high_alerts) & (
        current_scaled > baseline_scaled * factor
    )
    return with_baseline_df.withColumn("is_spike", is_spike)


def amount_quantiles(alerts: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of finite amounts by day and tier."""
    known_level_df = alerts.filter(_has_known_level()).select(
        utc_date("logged_at").alias("log_date"), "risk_level", "amount"
    )
    group_cols = ["log_date", "risk_level"]
    return approximate_quantiles(
        known_level_df, ["amount"], list(AMOUNT_QUANTILES.values()), group_cols
    ).select(
        *group_cols,
        F.col("finite_values").alias("alerts"),
        *(F.col("quantiles")[i].alias(name) for i, name in enumerate(AMOUNT_QUANTILES)),
    )


def find_inconsistent_alerts(alerts: DataFrame) -> DataFrame:
    """Return alerts whose probability, tier and prediction conflict, with the first failed check."""
    stored_severity = severity("risk_level")
    expected_severity = severity(risk_level("probability"))
    prediction_matches_tier = F.col("prediction").eqNullSafe(
        (~in_tier(NORMAL)).cast("int")
    )
    finding = (
        F.when(~F.col("probability").between(0, 1).eqNullSafe(True), "bad_probability")
        .when(stored_severity.isNull(), "unknown_level")
        .when(stored_severity < expected_severity, "tier_too_low")
        .when(stored_severity > expected_severity, "tier_too_high")
        .when(~prediction_matches_tier, "bad_prediction")
    )
    return alerts.select(
        "alert_id", finding.alias("finding"), "probability", "risk_level", "prediction"
    ).filter(F.col("finding").isNotNull())


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the earliest alert in each duplicate group, adding ``copies`` and ``last_logged_at``.

    Uses an aggregation rather than a window, so partial aggregation reduces even a very large
    group to one row per task.
    """
    grouped_df = alerts.groupBy(*ALERT_CONTENT).agg(
        F.min(F.struct("logged_at", "alert_id")).alias("first"),
        F.count("*").alias("copies"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return grouped_df.select("*", "first.*").select(
        *ALERT_COLUMNS, "copies", "last_logged_at"
    )


def _has_known_level() -> Column:
    return F.col("risk_level").isin(*RISK_LEVELS)
