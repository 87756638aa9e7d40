"""DuckDB reference SQL for the exact queries in ``evaluation``."""

from txnrisk.plans.common_sql import TIER_OF_PROBABILITY, confusion_counts, safe_divide

_SCORES = """(
SELECT *, actual_class = 1 AS is_fraud FROM holdout_scores
WHERE actual_class IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability))"""
_MODEL_WINDOW = "model AS (PARTITION BY run_id, model_name)"
_DEFAULT_THRESHOLD_CONFUSION = confusion_counts("is_fraud", "probability > 0.5")

# Each score with the cumulative TP and FP counts at or above it, and its DeLong placement value:
# the fraction of the opposite class that it is correctly ranked against.
_RANKED_SCORES = f"""(
SELECT *, CASE WHEN is_fraud THEN 1 - (fp - tied_valid / 2) / nullif(all_valid, 0)
               ELSE (tp - tied_frauds / 2) / nullif(all_frauds, 0) END AS placement
FROM (
    SELECT *, count(*) FILTER (is_fraud) OVER down AS tp,
              count(*) FILTER (NOT is_fraud) OVER down AS fp,
              count(*) FILTER (is_fraud) OVER tie AS tied_frauds,
              count(*) FILTER (NOT is_fraud) OVER tie AS tied_valid,
              count(*) FILTER (is_fraud) OVER model AS all_frauds,
              count(*) FILTER (NOT is_fraud) OVER model AS all_valid
    FROM {_SCORES}
    WINDOW {_MODEL_WINDOW}, down AS (model ORDER BY probability DESC),
           tie AS (PARTITION BY run_id, model_name, probability)
))"""

MODEL_METRICS = f"""
SELECT run_id, model_name, tp, tn, fp, fn, (tp + tn) / n AS accuracy,
       (tp + fn) / n * {safe_divide("2 * tp", "2 * tp + fp + fn")}
           + (tn + fp) / n * {safe_divide("2 * tn", "2 * tn + fp + fn")} AS weighted_f1,
       (tp + fn) / n * {safe_divide("tp", "tp + fp")}
           + (tn + fp) / n * {safe_divide("tn", "tn + fn")} AS weighted_precision,
       (tp + tn) / n AS weighted_recall, roc_auc
FROM (
    SELECT run_id, model_name, count(*) AS n, {_DEFAULT_THRESHOLD_CONFUSION},
           avg(placement) FILTER (is_fraud) AS roc_auc
    FROM {_RANKED_SCORES} GROUP BY run_id, model_name
)"""

ROC_CURVE = f"""
SELECT DISTINCT run_id, model_name, probability AS threshold, tp, fp,
       tp / nullif(all_frauds, 0) AS true_positive_rate,
       fp / nullif(all_valid, 0) AS false_positive_rate, tp / (tp + fp) AS fraud_precision
FROM {_RANKED_SCORES}"""

AVERAGE_PRECISION = f"""
SELECT run_id, model_name, count(*) AS cases, count(*) FILTER (is_fraud) AS frauds,
       avg(tp / (tp + fp)) FILTER (is_fraud) AS average_precision,
       average_precision / (frauds / cases) AS lift
FROM {_RANKED_SCORES} GROUP BY run_id, model_name"""

AUC_INTERVALS = f"""
SELECT run_id, model_name, count(*) FILTER (is_fraud) AS frauds,
       count(*) FILTER (NOT is_fraud) AS valid_rows, avg(placement) FILTER (is_fraud) AS roc_auc,
       sqrt(var_samp(placement) FILTER (is_fraud) / frauds
            + var_samp(placement) FILTER (NOT is_fraud) / valid_rows) AS std_error,
       greatest(roc_auc - 1.96 * std_error, 0) AS lower_bound,
       least(roc_auc + 1.96 * std_error, 1) AS upper_bound
FROM {_RANKED_SCORES} WHERE least(all_frauds, all_valid) >= 2 GROUP BY run_id, model_name"""

ALARM_BUDGET_THRESHOLDS = f"""
SELECT run_id, model_name, budget_per_mille, threshold,
       count(*) FILTER (is_fraud AND probability >= threshold) AS tp,
       count(*) FILTER (NOT is_fraud AND probability >= threshold) AS fp,
       {safe_divide("tp", "count(*) FILTER (is_fraud)")} AS fraud_recall
FROM (
    SELECT * EXCLUDE (tp, fp), min(probability) FILTER (1000 * fp <= budget_per_mille * all_valid)
               OVER (PARTITION BY run_id, model_name, budget_per_mille) AS threshold
    FROM (SELECT *, unnest([1, 10, 50]) AS budget_per_mille FROM {_RANKED_SCORES})
) GROUP BY run_id, model_name, budget_per_mille, threshold"""

THRESHOLD_SWEEP = f"""
SELECT *, row_number() OVER (model ORDER BY fraud_f1 DESC, threshold_pct DESC) = 1 AS is_best
FROM (
    SELECT run_id, model_name, threshold_pct,
           {confusion_counts("is_fraud", "probability >= threshold_pct / 100")},
           {safe_divide("tp", "tp + fp")} AS fraud_precision, {safe_divide("tp", "tp + fn")} AS fraud_recall,
           {safe_divide("2 * tp", "2 * tp + fp + fn")} AS fraud_f1
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM {_SCORES})
    GROUP BY run_id, model_name, threshold_pct
) WINDOW {_MODEL_WINDOW}"""

TIER_YIELD = f"""
SELECT *, frauds / cases AS fraud_rate, cases / sum(cases) OVER model AS share_of_cases,
       frauds / nullif(sum(frauds) OVER model, 0) AS share_of_frauds
FROM (
    SELECT run_id, model_name, {TIER_OF_PROBABILITY} AS risk_level, count(*) AS cases,
           count(*) FILTER (is_fraud) AS frauds
    FROM {_SCORES} GROUP BY run_id, model_name, risk_level
) WINDOW {_MODEL_WINDOW}"""

ERRORS_BY_AMOUNT = f"""
SELECT run_id, model_name,
       CASE WHEN money IS NULL THEN 'unknown' WHEN money <= 10 THEN 'small'
            WHEN money <= 800 THEN 'medium' ELSE 'large' END AS amount_band,
       {_DEFAULT_THRESHOLD_CONFUSION}, {safe_divide("tp", "tp + fn")} AS fraud_recall,
       coalesce(sum(money) FILTER (is_fraud AND probability <= 0.5), 0) AS missed_amount,
       coalesce(sum(money) FILTER (NOT is_fraud AND probability > 0.5), 0) AS blocked_amount
FROM (SELECT *, CASE WHEN isfinite(amount) THEN amount END AS money FROM {_SCORES})
GROUP BY run_id, model_name, amount_band"""

CALIBRATION = f"""
SELECT *, sum(cases * abs(mean_probability - fraud_rate)) OVER model / sum(cases) OVER model
              AS calibration_error
FROM (
    SELECT run_id, model_name, bin_no, count(*) AS cases, avg(probability) AS mean_probability,
           avg(actual_class) AS fraud_rate, avg(pow(probability - actual_class, 2)) AS squared_error
    FROM (SELECT *, len([k FOR k IN range(1, 10) IF k / 10 <= probability])::INT AS bin_no
          FROM {_SCORES})
    GROUP BY run_id, model_name, bin_no
) WINDOW {_MODEL_WINDOW}"""

MCNEMAR_TEST = f"""
WITH answers AS (
    SELECT DISTINCT run_id, case_id, model_name, (probability > 0.5) = is_fraud AS is_right
    FROM {_SCORES}
)
SELECT run_id, count(*) AS pairs,
       count(*) FILTER (logistic.is_right AND forest.is_right) AS both_right,
       count(*) FILTER (logistic.is_right AND NOT forest.is_right) AS only_logistic,
       count(*) FILTER (NOT logistic.is_right AND forest.is_right) AS only_forest,
       count(*) FILTER (NOT logistic.is_right AND NOT forest.is_right) AS both_wrong,
       pow(only_logistic - only_forest, 2) / nullif(only_logistic + only_forest, 0) AS chi_square
FROM answers logistic JOIN answers forest USING (run_id, case_id)
WHERE logistic.model_name = 'Logistic Regression' AND forest.model_name = 'Random Forest'
GROUP BY run_id"""

_REPORT_ENTRIES = """(
SELECT *, entry ->> '$.model_name' AS model_name
FROM (
    SELECT report_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
    FROM (SELECT report_id, try(json_extract(report_text, '$[*]')) AS entries FROM metric_reports)
    WHERE list_bool_and([json_type(e) = 'OBJECT' FOR e IN entries])
))"""


def _json_number(path: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(entry, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN try_cast(entry ->> '$.{path}' AS {sql_type}) END"""


def _format_four_decimals(key: str) -> str:
    return f"round({_json_number(key, 'DECIMAL(38, 25)')}, 4)::DECIMAL(18, 4)::VARCHAR"


def _confusion_cell(name: str) -> str:
    return f"{_json_number(f'confusion_matrix.{name.upper()}', 'DOUBLE')} AS {name}"


REPORTED_SCORES = f"""
SELECT report_id, entry_no, model_name, {_format_four_decimals("accuracy")} AS accuracy,
       {_format_four_decimals("f1_score")} AS weighted_f1,
       {_format_four_decimals("precision")} AS weighted_precision,
       {_format_four_decimals("recall")} AS weighted_recall, {_format_four_decimals("roc_auc")} AS roc_auc
FROM {_REPORT_ENTRIES}"""

PRECISION_AT_PREVALENCE = f"""
SELECT report_id, entry_no, model_name, p AS prevalence, r AS fraud_recall, f AS false_alarm_rate,
       {safe_divide("tp", "tp + fp")} AS test_precision,
       {safe_divide("r * p", "r * p + f * (1 - p)")} AS expected_precision
FROM (
    SELECT *, tp / (tp + fn) AS r, fp / (tn + fp) AS f,
           (SELECT coalesce(avg(class_label), 0) FROM card_txns WHERE class_label IN (0, 1)) AS p
    FROM (SELECT *, {_confusion_cell("tp")}, {_confusion_cell("tn")}, {_confusion_cell("fp")}, {_confusion_cell("fn")} FROM {_REPORT_ENTRIES})
    WHERE tp + fn > 0 AND tn + fp > 0
      AND list_bool_and([isfinite(n) AND n >= 0 AND n = floor(n) FOR n IN [tp, tn, fp, fn]])
)"""
