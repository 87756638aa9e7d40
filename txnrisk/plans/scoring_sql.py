"""DuckDB reference SQL for the queries in ``scoring``."""

from txnrisk.plans.common_sql import (
    FEATURE_NAMES,
    TIER_BY_RULE,
    confusion_counts,
    forest_traversal_cte,
    scored_by_forest,
    scored_by_rule,
    safe_divide,
)

_RULE_SCORES = scored_by_rule("card_txns")
_FOREST_SCORES = scored_by_forest("card_txns", "txn_id")

RULE_PREDICTIONS = f"""
SELECT txn_id, time_s, amount, class_label AS actual_class, prediction, probability, risk_level
FROM {_RULE_SCORES}"""

FOREST_PREDICTIONS = f"""
SELECT txn_id, probability, prediction, risk_level
FROM card_txns LEFT JOIN {_FOREST_SCORES} USING (txn_id)"""

FOREST_ERRORS_PER_FILE = f"""
SELECT source_file, {confusion_counts("class_label = 1", "prediction = 1")},
       {safe_divide("tp", "tp + fp")} AS fraud_precision, {safe_divide("tp", "tp + fn")} AS fraud_recall,
       coalesce(sum(amount) FILTER (class_label = 1 AND prediction = 1), 0) AS caught_amount,
       coalesce(sum(amount) FILTER (class_label = 1 AND prediction = 0), 0) AS missed_amount
FROM {_FOREST_SCORES} WHERE class_label IN (0, 1) GROUP BY source_file"""

UNLABELLED_FRAUD_PER_FILE = f"""
SELECT source_file, count(*) FILTER (class_label = 1) AS known_frauds,
       count(*) FILTER (unlabelled) AS unlabelled_payments,
       count(*) FILTER (unlabelled AND rate IS NULL) AS unrated_payments,
       coalesce(sum(rate) FILTER (unlabelled), 0) AS expected_frauds,
       coalesce(sum(rate * amount) FILTER (unlabelled), 0) AS expected_amount
FROM (
    SELECT *, avg(class_label) FILTER (NOT unlabelled) OVER (PARTITION BY bin_no) AS rate
    FROM (
        SELECT *, (class_label IN (0, 1)) IS NOT TRUE AS unlabelled,
               len([k FOR k IN range(1, 21) IF k / 20 <= probability]) AS bin_no
        FROM {_FOREST_SCORES}
    )
) GROUP BY source_file"""

TIER_TRANSITIONS = f"""
SELECT {TIER_BY_RULE} AS rule_level, risk_level AS forest_level, count(*) AS payments,
       sum(amount) AS total_amount, avg(probability) AS mean_probability
FROM {_FOREST_SCORES} GROUP BY rule_level, forest_level"""

RISKIEST_PER_FILE = f"""
SELECT source_file,
       row_number() OVER (PARTITION BY source_file ORDER BY round(probability, 9) DESC, txn_id)::INT
           AS risk_rank,
       txn_id, amount, probability
FROM {_FOREST_SCORES} WHERE class_label IS DISTINCT FROM 1 QUALIFY risk_rank <= 10"""

HIGH_RISK_TOP_FEATURES = f"""
{forest_traversal_cte("card_txns", "txn_id")}, credits AS (
    SELECT txn_id, credited AS top_feature,
           sum(gain) / (SELECT count(DISTINCT tree_id) FROM nodes) AS credit
    FROM walk GROUP BY txn_id, credited
)
SELECT txn_id, probability, top_feature, coalesce(credit, 0) AS contribution
FROM (
    SELECT *, unnest({FEATURE_NAMES}) AS top_feature, unnest(range(30)) AS place
    FROM chances WHERE probability >= 0.8
) LEFT JOIN credits USING (txn_id, top_feature)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY round(contribution, 9) DESC, place) = 1"""

RESCORED_PREDICTIONS = f"""
SELECT txn_id, CASE WHEN forest.probability IS NULL THEN 'rule' ELSE 'forest' END AS scorer,
       coalesce(forest.probability, fallback.probability) AS probability,
       coalesce(forest.risk_level, fallback.risk_level) AS risk_level,
       CASE WHEN forest.probability IS NOT NULL THEN fallback.risk_level END AS previous_level
FROM {_RULE_SCORES} fallback LEFT JOIN {_FOREST_SCORES} forest USING (txn_id)"""
