"""Live monitoring view: counts, lists and a probability series over the latest alerts.

Alerts are sorted by ``logged_at`` descending. Ties are common and are broken by ``alert_id``
descending. All window functions run after the limit, on at most a few thousand rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.risk import HIGH_RISK, in_tier, tier_counts
from txnrisk.schemas import ALERT_SCHEMA, ALERT_COLUMNS

# Number of alerts shown in each section of the view.
DEFAULT_FETCH = 1_000
VIEW_SIZE = 5_000
HIGH_RISK_LIST_SIZE = 10
SERIES_SIZE = 100
FEED_SIZE = 20

# Maximum number of read tasks. Bounds the per-partition top-N results that one task must merge.
MERGED_TASKS = 256

LIVE_VIEW_SCHEMA = (
    f"{ALERT_SCHEMA}, recency int, in_feed boolean, series_pos int, high_rank int, "
    "total_alerts bigint, high_alerts bigint, medium_alerts bigint"
)


def newest_first() -> list[Column]:
    """Return the sort expressions that order alerts from newest to oldest."""
    return [F.desc("logged_at"), F.desc("alert_id")]


def take_latest(alerts: DataFrame, limit: int) -> DataFrame:
    """Return the latest alerts, using a per-partition top-N to avoid a global sort."""
    coalesced = alerts.select(*ALERT_COLUMNS).coalesce(MERGED_TASKS)
    return coalesced.orderBy(*newest_first()).limit(limit)


def latest_alerts(alerts: DataFrame, limit: int = DEFAULT_FETCH) -> DataFrame:
    """Return the latest alerts with a 1-based ``recency`` rank."""
    return take_latest(alerts, limit).withColumn("recency", _recency_rank())


def raw_feed(alerts: DataFrame) -> DataFrame:
    """Return the latest ``FEED_SIZE`` alerts of any tier, with all alert columns."""
    return latest_alerts(alerts, FEED_SIZE)


def headline_counts(alerts: DataFrame, view_size: int = VIEW_SIZE) -> DataFrame:
    """Return one row with the view's total, high-risk and medium-risk alert counts."""
    counts = (count.alias(name) for name, count in tier_counts().items())
    return take_latest(alerts, view_size).agg(*counts)


def latest_high_risk(
    alerts: DataFrame, limit: int = HIGH_RISK_LIST_SIZE, view_size: int = VIEW_SIZE
) -> DataFrame:
    """Return the latest high-risk alerts, considering only the latest ``view_size`` alerts."""
    high_risk_alerts = take_latest(
        take_latest(alerts, view_size).filter(in_tier(HIGH_RISK)), limit
    )
    return high_risk_alerts.select(
        _recency_rank().alias("high_rank"),
        "alert_id",
        "logged_at",
        "amount",
        "probability",
        "risk_level",
        "actual_class",
    )


def probability_series(alerts: DataFrame, length: int = SERIES_SIZE) -> DataFrame:
    """Return the probabilities of the latest alerts, indexed from 0 in chronological order."""
    series_pos = F.row_number().over(Window.orderBy("logged_at", "alert_id")) - 1
    return take_latest(alerts, length).select(
        series_pos.alias("series_pos"), "alert_id", "logged_at", "probability"
    )


def live_view(alerts: DataFrame, view_size: int = VIEW_SIZE) -> DataFrame:
    """Build the full view as ``LIVE_VIEW_SCHEMA``, tagging each alert with the sections it is in."""
    recency_window = Window.orderBy(*newest_first())
    running_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {name: count.over(full_window) for name, count in tier_counts().items()}
    ranked = take_latest(alerts, view_size).withColumns(
        {
            "recency": _recency_rank(),
            "high_rank": F.count_if(in_tier(HIGH_RISK)).over(running_window),
            **counts,
        }
    )
    recency = F.col("recency")
    high_rank = F.col("high_rank")
    series_pos = F.least("total_alerts", F.lit(SERIES_SIZE)) - recency
    in_high_risk_list = in_tier(HIGH_RISK) & (high_rank <= HIGH_RISK_LIST_SIZE)
    return ranked.select(
        *ALERT_COLUMNS,
        recency,
        (recency <= FEED_SIZE).alias("in_feed"),
        F.when(series_pos >= 0, series_pos).cast("int").alias("series_pos"),
        F.when(in_high_risk_list, high_rank).cast("int").alias("high_rank"),
        *counts,
    )


def _recency_rank() -> Column:
    return F.row_number().over(Window.orderBy(*newest_first()))
