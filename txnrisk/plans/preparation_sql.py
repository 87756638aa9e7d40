"""DuckDB reference SQL for the exact queries in ``preparation``."""

from txnrisk.plans.common_sql import (
    ALL_FEATURES_FINITE,
    FEATURE_LIST,
    FEATURE_NAMES,
    PARSED_MESSAGES,
)
from txnrisk.schemas import FEATURES, LABEL

_FEATURE_VALUES = (
    f"unnest({FEATURE_NAMES}) AS feature_name, unnest([{FEATURE_LIST}]) AS value"
)
_CLASS_COUNTS = """
count(*) FILTER (class_label = 1) AS fraud_rows,
count(*) FILTER (class_label = 0) AS valid_rows,
count(*) FILTER ((class_label IN (0, 1)) IS NOT TRUE) AS other_rows"""

CLASS_BALANCE = f"""
SELECT *, fraud_rows / nullif(fraud_rows + valid_rows, 0) AS fraud_share,
       CASE WHEN least(fraud_rows, valid_rows) > 0 THEN least(1, fraud_rows / valid_rows) END
           AS keep_rate
FROM (
    SELECT 'file' AS scope, source_file, {_CLASS_COUNTS} FROM card_txns GROUP BY source_file
    UNION ALL
    SELECT 'all', '*', {_CLASS_COUNTS} FROM card_txns
)"""

FEATURE_VECTORS = f"""
SELECT txn_id, class_label,
       CASE WHEN {ALL_FEATURES_FINITE} THEN [{FEATURE_LIST}] END AS features,
       list_sum(bad)::INT AS bad_values,
       {FEATURE_NAMES}[list_position(bad, 1)] AS first_bad
FROM (SELECT *, [(isfinite(x) IS NOT TRUE)::INT FOR x IN [{FEATURE_LIST}]] AS bad FROM card_txns)"""

FEATURE_PROFILE = f"""
SELECT feature_name, class_label, count(x) AS finite_values, count(*) - count(x) AS missing_values,
       avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value, max(x) AS max_value
FROM (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS x
    FROM (SELECT class_label, {_FEATURE_VALUES} FROM card_txns WHERE class_label IN (0, 1))
) GROUP BY feature_name, class_label"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT * FROM (
        SELECT false AS is_live, {_FEATURE_VALUES} FROM card_txns
        UNION ALL
        SELECT true, {_FEATURE_VALUES} FROM {PARSED_MESSAGES}
    ) WHERE isfinite(value)
), cuts AS (
    SELECT feature_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature_name, list_sort(list(value)) AS sorted
          FROM sides WHERE NOT is_live GROUP BY feature_name)
), binned AS (
    SELECT feature_name, is_live, coalesce(len([e FOR e IN edges IF e < value]), 0) AS bin_no
    FROM sides LEFT JOIN cuts USING (feature_name)
), counts AS (
    SELECT feature_name, count(*) FILTER (NOT is_live) AS history, count(*) FILTER (is_live) AS live
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM (SELECT unnest({FEATURE_NAMES}) feature_name))
    LEFT JOIN binned USING (feature_name, bin_no)
    GROUP BY feature_name, bin_no
), shares AS (
    SELECT *, (history + 0.5::DOUBLE) / (sum(history) OVER feature + 5) AS before,
              (live + 0.5::DOUBLE) / (sum(live) OVER feature + 5) AS now
    FROM counts WINDOW feature AS (PARTITION BY feature_name)
)
SELECT feature_name, sum(history)::BIGINT AS history_values, sum(live)::BIGINT AS live_values,
       CASE WHEN least(sum(history), sum(live)) > 0 THEN sum((now - before) * ln(now / before)) END
           AS stability_index
FROM shares GROUP BY feature_name"""

_CORRELATION_COLUMNS = [*FEATURES, LABEL]

PAIRWISE_CORRELATIONS = f"""
WITH cells AS (
    SELECT txn_id, place, cells[place] AS value
    FROM (SELECT txn_id, [{FEATURE_LIST}, CASE WHEN class_label IN (0, 1) THEN class_label END]
          AS cells FROM card_txns), range(1, 32) places(place)
    WHERE isfinite(cells[place])
), measured AS (
    SELECT a.place AS a, b.place AS b, count(*) AS pair_rows,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b ON a.txn_id = b.txn_id AND a.place < b.place GROUP BY a.place, b.place
)
SELECT {_CORRELATION_COLUMNS}[a] AS column_a, {_CORRELATION_COLUMNS}[b] AS column_b,
       coalesce(pair_rows, 0) AS pair_rows, correlation
FROM (SELECT a, b FROM range(1, 32) firsts(a), range(1, 32) seconds(b) WHERE a < b)
LEFT JOIN measured USING (a, b)"""
