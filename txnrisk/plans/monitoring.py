"""Live view queries and reports on the alert log. A missing log is treated as empty."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import alert_log, monitor, scoring
from txnrisk.operators.monitor_history import counts_history
from txnrisk.schemas import ALERT_COLUMNS
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.scratch import resolve_output_dir
from txnrisk.sources.tables import read_table, overwrite_parquet, table_path


def score_and_monitor_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score archived messages with the rule, store the alerts and count the latest by tier."""
    messages = read_table(spark, tables, "txn_messages", spread=True)
    store = AlertStore(spark, f"{resolve_output_dir(spark, output)}/alerts")
    store.merge(
        scoring.to_alerts(scoring.score_messages_with_rule(messages)), distinct_ids=True
    )
    return monitor.headline_counts(store.recent(monitor.VIEW_SIZE))


def latest_alerts(
    spark: SparkSession, tables: str, limit: int = monitor.DEFAULT_FETCH
) -> DataFrame:
    """Return the latest alerts, ranked by recency."""
    return monitor.latest_alerts(_read_recent_alerts(spark, tables, limit), limit)


def raw_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest 20 alerts with all columns, as a liveness check for the scorer."""
    return monitor.raw_feed(_read_recent_alerts(spark, tables, monitor.FEED_SIZE))


def monitor_tier_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count total, high-risk and medium-risk alerts among the latest 5,000 for the live view."""
    return monitor.headline_counts(
        _read_recent_alerts(spark, tables, monitor.VIEW_SIZE)
    )


def latest_high_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest 10 high-risk alerts within the live view."""
    return monitor.latest_high_risk(
        _read_recent_alerts(spark, tables, monitor.VIEW_SIZE)
    )


def probability_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest 100 probabilities for the live chart, oldest first."""
    return monitor.probability_series(
        _read_recent_alerts(spark, tables, monitor.SERIES_SIZE)
    )


def monitor_counts_history(spark: SparkSession, tables: str) -> DataFrame:
    """Reconstruct the live view's tier counts as of each minute in the alert log."""
    return counts_history(_read_alerts(spark, tables))


def review_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all flagged alerts by priority for analyst review."""
    return alert_log.review_queue(_read_alerts(spark, tables))


def daily_tier_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate alert counts and amounts by day and tier, with subtotals for both dimensions."""
    return alert_log.daily_tier_summary(_read_alerts(spark, tables))


def live_accuracy_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Compare stored predictions with true labels per day to detect model degradation."""
    return alert_log.daily_accuracy(_read_alerts(spark, tables))


def high_risk_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Flag hours whose high-risk rate exceeds three times that of the preceding 24 hours."""
    return alert_log.high_risk_spikes(_read_alerts(spark, tables))


def alert_amount_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate median and tail amounts per day and tier to assess the rule's amount threshold."""
    return alert_log.amount_quantiles(_read_alerts(spark, tables))


def alert_tier_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find stored alerts whose tier or prediction is inconsistent with their probability."""
    return alert_log.find_inconsistent_alerts(_read_alerts(spark, tables))


def collapse_replayed_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the log, dropping alerts replayed after scorer restarts."""
    deduplicated = alert_log.deduplicate_alerts(_read_alerts(spark, tables))
    return overwrite_parquet(
        deduplicated, f"{resolve_output_dir(spark, output)}/repaired_log"
    )


def _read_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return (
        AlertStore(spark, table_path(tables, "alert_log")).read().select(*ALERT_COLUMNS)
    )


def _read_recent_alerts(spark: SparkSession, tables: str, at_least: int) -> DataFrame:
    return AlertStore(spark, table_path(tables, "alert_log")).recent(at_least)
