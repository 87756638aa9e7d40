"""DuckDB reference SQL for the final output of the exact streaming jobs in ``live``."""

from txnrisk.plans.common_sql import (
    PARSED_MESSAGES,
    RULE_SCORED_MESSAGES,
    TIER_COUNTS,
    confusion_counts,
    scored_by_forest,
)
from txnrisk.plans.monitoring_sql import ALERTS_BY_RECENCY

_FOREST_SCORED_MESSAGES = scored_by_forest(PARSED_MESSAGES, "message_id")
_ALERT_SELECT_LIST = """
message_id AS alert_id, time_s, amount,
try_cast(CASE WHEN isfinite(class_label) THEN trunc(class_label) ELSE 0 END AS INT) AS actual_class,
prediction, probability, risk_level, date_trunc('second', sent_at) AS logged_at"""

RULE_ALERTS = f"SELECT {_ALERT_SELECT_LIST} FROM {RULE_SCORED_MESSAGES}"

FOREST_ALERTS = f"SELECT {_ALERT_SELECT_LIST} FROM {_FOREST_SCORED_MESSAGES}"

LIVE_VIEW = f"""
WITH shown AS (SELECT * FROM {ALERTS_BY_RECENCY} WHERE recency <= 5000),
series AS (
    SELECT alert_id, (count(*) OVER () - recency)::INT AS series_pos FROM shown WHERE recency <= 100
), listed AS (
    SELECT alert_id, row_number() OVER (ORDER BY recency)::INT AS high_rank
    FROM shown WHERE risk_level = 'HIGH RISK' QUALIFY high_rank <= 10
)
SELECT shown.*, recency <= 20 AS in_feed, series_pos, high_rank, count(*) OVER () AS total_alerts,
       count(*) FILTER (risk_level = 'HIGH RISK') OVER () AS high_alerts,
       count(*) FILTER (risk_level = 'MEDIUM RISK') OVER () AS medium_alerts
FROM shown LEFT JOIN series USING (alert_id) LEFT JOIN listed USING (alert_id)"""

PARTITION_TOTALS = f"""
SELECT partition_no, count(*) AS messages, count(*) - count(risk_level) AS rejected,
       count(*) FILTER (risk_level = 'HIGH RISK') AS high_alerts,
       count(*) FILTER (risk_level = 'MEDIUM RISK') AS medium_alerts,
       count(*) FILTER (risk_level = 'NORMAL') AS normal_alerts,
       max(message_id) AS last_message_id, max(sent_at) AS latest_sent_at
FROM txn_messages
LEFT JOIN (SELECT message_id, risk_level FROM {RULE_SCORED_MESSAGES}) USING (message_id)
GROUP BY partition_no"""

TIER_WINDOWS = f"""
SELECT to_timestamp((floor(epoch(sent_at) / 900) - back) * 900) AS window_start, {TIER_COUNTS},
       coalesce(sum(amount) FILTER (risk_level <> 'NORMAL'), 0) AS flagged_amount
FROM (SELECT *, unnest(range(4)) AS back FROM {RULE_SCORED_MESSAGES}) GROUP BY window_start"""

HOURLY_FOREST_ACCURACY = f"""
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
       {confusion_counts("class_label = 1", "prediction = 1")}, (tp + tn) / count(*) AS accuracy
FROM {_FOREST_SCORED_MESSAGES} WHERE class_label IN (0, 1) GROUP BY hour_start"""

DISTINCT_PAYLOADS = """
SELECT min(message_id) AS first_message_id, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at, count(*) AS copies
FROM txn_messages WHERE octet_length(payload) > 0 GROUP BY payload"""
