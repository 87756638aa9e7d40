"""DuckDB reference SQL for the exact queries in ``monitoring``."""

from txnrisk.plans.common_sql import (
    RULE_SCORED_MESSAGES,
    TIER_COUNTS,
    TIER_OF_PROBABILITY,
    confusion_counts,
    safe_divide,
)

_LEVELS = "['NORMAL', 'MEDIUM RISK', 'HIGH RISK']"
_LOG_DATE = "CAST(timezone('UTC', logged_at) AS DATE)"

ALERTS_BY_RECENCY = """(
SELECT *, row_number() OVER (ORDER BY logged_at DESC, alert_id DESC)::INT AS recency
FROM alert_log)"""

NEWEST_MESSAGE_TIER_COUNTS = f"""
SELECT {TIER_COUNTS}
FROM (SELECT * FROM {RULE_SCORED_MESSAGES}
      ORDER BY date_trunc('second', sent_at) DESC, message_id DESC LIMIT 5000)"""

LATEST_ALERTS = f"SELECT * FROM {ALERTS_BY_RECENCY} WHERE recency <= 1000"

RAW_FEED = f"SELECT * FROM {ALERTS_BY_RECENCY} WHERE recency <= 20"

NEWEST_ALERT_TIER_COUNTS = (
    f"SELECT {TIER_COUNTS} FROM {ALERTS_BY_RECENCY} WHERE recency <= 5000"
)

LATEST_HIGH_RISK = f"""
SELECT row_number() OVER (ORDER BY recency)::INT AS high_rank,
       alert_id, logged_at, amount, probability, risk_level, actual_class
FROM {ALERTS_BY_RECENCY} WHERE recency <= 5000 AND risk_level = 'HIGH RISK'
QUALIFY high_rank <= 10"""

PROBABILITY_SERIES = f"""
SELECT (count(*) OVER () - recency)::INT AS series_pos, alert_id, logged_at, probability
FROM {ALERTS_BY_RECENCY} WHERE recency <= 100"""

TIER_COUNTS_PER_MINUTE = """
SELECT date_trunc('minute', logged_at) AS minute_start,
       count(*) OVER shown AS total_alerts,
       count(*) FILTER (risk_level = 'HIGH RISK') OVER shown AS high_alerts,
       count(*) FILTER (risk_level = 'MEDIUM RISK') OVER shown AS medium_alerts,
       min(logged_at) OVER shown AS oldest_at
FROM alert_log
WINDOW shown AS (ORDER BY logged_at, alert_id ROWS 4999 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY minute_start ORDER BY logged_at DESC, alert_id DESC) = 1"""

REVIEW_QUEUE = """
SELECT alert_id,
       row_number() OVER (
           ORDER BY risk_level,
                    CASE WHEN isfinite(probability) THEN probability END DESC NULLS LAST,
                    logged_at DESC, alert_id DESC
       ) AS queue_pos,
       risk_level, probability, amount, logged_at
FROM alert_log WHERE risk_level IN ('HIGH RISK', 'MEDIUM RISK')"""

DAILY_TIER_SUMMARY = f"""
SELECT coalesce(day, 'ALL') AS log_day, coalesce(level, 'ALL') AS tier, count(*) AS alerts,
       count(*) FILTER (actual_class = 1) AS frauds,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
       avg(probability) FILTER (isfinite(probability)) AS mean_probability
FROM (
    SELECT *, {_LOG_DATE}::VARCHAR AS day,
           CASE WHEN list_contains({_LEVELS}, risk_level) THEN risk_level ELSE 'OTHER' END AS level
    FROM alert_log
) GROUP BY CUBE (day, level)"""

DAILY_ACCURACY = f"""
SELECT *, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       {safe_divide("tp", "tp + fp")} AS fraud_precision, {safe_divide("tp", "tp + fn")} AS fraud_recall,
       {safe_divide("sum(tp) OVER week", "sum(tp + fn) OVER week")} AS recall_7d
FROM (
    SELECT {_LOG_DATE} AS log_date, {confusion_counts("actual_class = 1", "prediction = 1")}
    FROM alert_log WHERE actual_class IN (0, 1) AND prediction IN (0, 1) GROUP BY log_date
) WINDOW week AS (ORDER BY log_date RANGE INTERVAL 6 DAYS PRECEDING)"""

HIGH_RISK_SPIKES = """
SELECT *, high_alerts >= 3 AND base_alerts > 0
          AND high_alerts * base_alerts > 3 * base_high * alerts AS is_spike
FROM (
    SELECT to_timestamp(hour * 3600) AS hour_start, alerts, high_alerts,
           coalesce(sum(alerts) OVER day_before, 0)::BIGINT AS base_alerts,
           coalesce(sum(high_alerts) OVER day_before, 0)::BIGINT AS base_high
    FROM (
        SELECT floor(epoch(logged_at) / 3600) AS hour, count(*) AS alerts,
               count(*) FILTER (risk_level = 'HIGH RISK') AS high_alerts
        FROM alert_log GROUP BY hour
    ) WINDOW day_before AS (ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)"""

INCONSISTENT_ALERTS = f"""
SELECT alert_id,
       CASE WHEN (isfinite(probability) AND probability BETWEEN 0 AND 1) IS NOT TRUE
                THEN 'bad_probability'
            WHEN given IS NULL THEN 'unknown_level'
            WHEN given < due THEN 'tier_too_low'
            WHEN given > due THEN 'tier_too_high'
            WHEN prediction IS DISTINCT FROM (given > 1)::INT THEN 'bad_prediction' END AS finding,
       probability, risk_level, prediction
FROM (
    SELECT *, list_position({_LEVELS}, risk_level) AS given,
              list_position({_LEVELS}, {TIER_OF_PROBABILITY}) AS due
    FROM alert_log
) WHERE finding IS NOT NULL"""

DEDUPLICATED_ALERTS = """
SELECT *, count(*) OVER same AS copies, max(logged_at) OVER same AS last_logged_at
FROM alert_log
WINDOW same AS (PARTITION BY time_s, amount, actual_class, prediction, probability, risk_level)
QUALIFY row_number() OVER (same ORDER BY logged_at, alert_id) = 1"""
