"""Hand-computed results on test data with ties, boundary scores, gaps and empty classes."""

import json
import math
from datetime import date

import pytest

from tests.building import (
    NAN,
    at,
    make_message_rows,
    make_message_json,
    make_transaction,
    write_tables,
)
from tests.comparing import assert_same_rows
from txnrisk.plans import evaluation, monitoring, preparation, scoring

HIGH = "HIGH RISK"
MEDIUM = "MEDIUM RISK"
NORMAL = "NORMAL"
FOREST = "Random Forest"
LOGISTIC = "Logistic Regression"
HOUR, DAY = 3_600, 86_400

# A single tree that scores 0.8 for v1 <= -1, 0.5 for -1 < v1 <= 0, and 0.1 for v1 > 0.
TREE = [
    (1, 1, "v1", 0.0, 1.0, 1.0),
    (1, 2, "v1", -1.0, 1.0, 1.0),
    (1, 3, None, None, 9.0, 1.0),
    (1, 4, None, None, 1.0, 4.0),
    (1, 5, None, None, 1.0, 1.0),
]
PAYMENTS = [
    make_transaction(1, "a", v1=-1.0, amount=10.0, class_label=1),
    make_transaction(2, "a", v1=0.0, amount=20.0, class_label=1),
    make_transaction(3, "a", v1=-3.0, amount=800.0),
    make_transaction(4, "a", v1=-1.0, amount=900.0, class_label=None),
    make_transaction(5, "b", v1=1.0, amount=5.0),
    make_transaction(6, "b", v1=NAN),
]
SCORES = [
    (1, 1, FOREST, 10.0, 1, 0.8),
    (2, 1, FOREST, 800.0, 1, 0.5),
    (3, 1, FOREST, 20.0, 0, 0.5),
    (4, 1, FOREST, None, 0, 0.1),
    (5, 1, FOREST, 1.0, 2, 0.9),
    (6, 1, FOREST, 1.0, 1, NAN),
    (1, 2, FOREST, 900.0, 0, 1.0),
    (1, 2, LOGISTIC, 900.0, 0, 0.5),
    (1, 3, FOREST, 1.0, 1, 0.6),
    *[(1, 3, LOGISTIC, 1.0, 1, 0.6)] * 2,
]
ALERTS = [
    (1, 1.0, 10.0, 0, 0, 0.1, NORMAL, at(0)),
    (2, 2.0, 20.0, 1, 1, 0.8, HIGH, at(DAY + 1)),
    (3, 2.0, 20.0, 1, 1, 0.8, HIGH, at(DAY)),
    (4, 3.0, NAN, 0, 1, NAN, HIGH, at(DAY)),
    (5, 4.0, -5.0, 1, 0, 0.5, NORMAL, at(7 * DAY)),
    (6, 5.0, 900.0, 0, 0, 0.5, MEDIUM, at(8 * DAY)),
    (7, 6.0, 1.0, 2, 1, 0.9, "high risk", at(8 * DAY)),
]
MESSAGES = make_message_rows(
    [
        make_message_json(V1="-1", Class="1", Amount="30"),
        make_message_json(V1="0", Class="1", Amount="1"),
        make_message_json(V1=None, Amount="800.5"),
        make_message_json(V1=None, Amount="800", Class="1.5"),
        "broken",
    ]
)
CONFUSION_MATRICES = [
    {"TP": 3, "TN": 9, "FP": 1, "FN": 1},
    {"TP": 0, "TN": 1, "FP": 0, "FN": 1},
]
REPORTS = [
    (
        1,
        at(0),
        json.dumps([{"confusion_matrix": matrix} for matrix in CONFUSION_MATRICES]),
    )
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = write_tables(
        tmp_path_factory.mktemp("worked"),
        card_txns=PAYMENTS,
        holdout_scores=SCORES,
        alert_log=ALERTS,
        txn_messages=MESSAGES,
        metric_reports=REPORTS,
        forest_nodes=TREE,
    )
    return lambda query: query(spark, tables)


def filter_forest_runs(df, run_ids: str = "1, 2"):
    return df.filter(f"model_name = '{FOREST}' and run_id in ({run_ids})").drop(
        "model_name"
    )


def test_threshold_sweep(run):
    sweep_df = filter_forest_runs(run(evaluation.threshold_sweep), "1").drop("run_id")
    assert_same_rows(
        sweep_df.filter("is_best or threshold_pct in (50, 51, 81)"),
        [
            (50, 2, 1, 1, 0, 2 / 3, 1.0, 0.8, True),
            (51, 1, 2, 0, 1, 1.0, 0.5, 2 / 3, False),
            (81, 0, 2, 0, 2, 0.0, 0.0, 0.0, False),
        ],
    )


def test_score_calibration(run):
    assert_same_rows(
        filter_forest_runs(run(evaluation.score_calibration)),
        [
            (1, 1, 1, 0.1, 0.0, 0.01, 0.075),
            (1, 5, 2, 0.5, 0.5, 0.25, 0.075),
            (1, 8, 1, 0.8, 1.0, 0.04, 0.075),
            (2, 9, 1, 1.0, 0.0, 1.0, 1.0),
        ],
    )


def test_average_precision(run):
    expected = [(1, 4, 2, 5 / 6, 5 / 3), (2, 1, 0, None, None)]
    assert_same_rows(filter_forest_runs(run(evaluation.average_precision)), expected)


def test_threshold_for_alarm_budget(run):
    expected = [(1, budget, 0.8, 1, 0, 0.5) for budget in (1, 10, 50)]
    expected += [(2, budget, None, 0, 0, 0.0) for budget in (1, 10, 50)]
    assert_same_rows(
        filter_forest_runs(run(evaluation.threshold_for_alarm_budget)), expected
    )


def test_paired_model_comparison(run):
    expected = [(2, 1, 0, 1, 0, 0, 1.0), (3, 1, 1, 0, 0, 0, None)]
    assert_same_rows(run(evaluation.paired_model_comparison), expected)


def test_confusion_by_amount(run):
    assert_same_rows(
        filter_forest_runs(run(evaluation.confusion_by_amount)),
        [
            (1, "small", 1, 0, 0, 0, 1.0, 0.0, 0.0),
            (1, "medium", 0, 1, 0, 1, 0.0, 800.0, 0.0),
            (1, "unknown", 0, 1, 0, 0, 0.0, 0.0, 0.0),
            (2, "large", 0, 0, 1, 0, 0.0, 0.0, 900.0),
        ],
    )


def test_risk_tier_yield(run):
    assert_same_rows(
        filter_forest_runs(run(evaluation.risk_tier_yield)),
        [
            (1, HIGH, 1, 1, 1.0, 0.25, 0.5),
            (1, MEDIUM, 2, 1, 0.5, 0.5, 0.5),
            (1, NORMAL, 1, 0, 0.0, 0.25, 0.0),
            (2, HIGH, 1, 0, 0.0, 1.0, None),
        ],
    )


def test_precision_at_true_prevalence(run):
    expected = [
        (1, 1, None, 0.4, 0.75, 0.1, 0.75, 0.3 / 0.36),
        (1, 2, None, 0.4, *[0.0] * 4),
    ]
    assert_same_rows(run(evaluation.precision_at_true_prevalence), expected)


def test_high_risk_spikes(run):
    assert_same_rows(
        run(monitoring.high_risk_spikes),
        [
            (at(0), 1, 0, 0, 0, False),
            (at(DAY), 3, 3, 1, 0, True),
            (at(7 * DAY), 1, 0, 0, 0, False),
            (at(8 * DAY), 2, 0, 1, 0, False),
        ],
    )


def test_alert_tier_audit(run):
    assert_same_rows(
        run(monitoring.alert_tier_audit).select("alert_id", "finding"),
        [
            (4, "bad_probability"),
            (5, "tier_too_low"),
            (6, "bad_prediction"),
            (7, "unknown_level"),
        ],
    )


def test_live_accuracy_daily(run):
    assert_same_rows(
        run(monitoring.live_accuracy_daily),
        [
            (date(2025, 3, 1), 0, 1, 0, 0, 1.0, 0.0, 0.0, 0.0),
            (date(2025, 3, 2), 2, 0, 1, 0, 2 / 3, 2 / 3, 1.0, 1.0),
            (date(2025, 3, 8), 0, 0, 0, 1, 0.0, 0.0, 0.0, 2 / 3),
            (date(2025, 3, 9), 0, 1, 0, 0, 1.0, 0.0, 0.0, 0.0),
        ],
    )


def test_daily_tier_summary(run):
    assert_same_rows(
        run(monitoring.daily_tier_summary).filter("log_day in ('2025-03-02', 'ALL')"),
        [
            ("2025-03-02", HIGH, 3, 2, 40.0, 0.8),
            ("2025-03-02", "ALL", 3, 2, 40.0, 0.8),
            ("ALL", HIGH, 3, 2, 40.0, 0.8),
            ("ALL", MEDIUM, 1, 0, 900.0, 0.5),
            ("ALL", NORMAL, 2, 1, 5.0, 0.3),
            ("ALL", "OTHER", 1, 0, 1.0, 0.9),
            ("ALL", "ALL", 7, 3, 946.0, 0.6),
        ],
    )


def test_collapse_replayed_alerts(run):
    deduplicated_df = run(monitoring.collapse_replayed_alerts)
    assert_same_rows(
        deduplicated_df.filter("copies > 1"), [(*ALERTS[2], 2, at(DAY + 1))]
    )
    assert deduplicated_df.count() == 6


def test_review_queue(run):
    queue_df = run(monitoring.review_queue).select("queue_pos", "alert_id")
    assert_same_rows(queue_df, list(enumerate([2, 3, 4, 6], 1)))


def test_probability_series(run):
    series_df = run(monitoring.probability_series).select("series_pos", "alert_id")
    assert_same_rows(series_df, list(enumerate([1, 3, 4, 2, 5, 6, 7])))


def test_feature_drift(run):
    # (history, live) counts per bin, for bin edges -3, -3, -1, -1, -1, -1, 0, 0, 1.
    bin_counts = [(1, 0), (2, 1), (1, 1), (1, 0)] + [(0, 0)] * 6
    proportions = [
        ((history + 0.5) / 10, (live + 0.5) / 7) for history, live in bin_counts
    ]
    psi = sum(
        (live - history) * math.log(live / history) for history, live in proportions
    )
    drift_df = run(preparation.feature_drift).filter("feature_name = 'v1'")
    assert_same_rows(drift_df, [("v1", 5, 2, psi)])


def test_feature_profile(run):
    assert_same_rows(
        run(preparation.feature_profile).filter("feature_name = 'v1'"),
        [
            ("v1", 1, 2, 0, -0.5, 0.5**0.5, -1.0, 0.0),
            ("v1", 0, 2, 1, -1.0, 8**0.5, -3.0, 1.0),
        ],
    )


def test_feature_correlations(run):
    predicate = "column_a = 'v1' and column_b in ('v2', 'class_label')"
    expected = [("v1", "v2", 5, None), ("v1", "class_label", 4, 0.5 / 8.75**0.5)]
    assert_same_rows(run(preparation.feature_correlations).filter(predicate), expected)


def test_class_balance(run):
    assert_same_rows(
        run(preparation.class_balance),
        [
            ("file", "a", 2, 1, 1, 2 / 3, 1.0),
            ("file", "b", 0, 2, 0, 0.0, None),
            ("all", "*", 2, 3, 1, 0.4, 2 / 3),
        ],
    )


def test_forest_backtest_by_file(run):
    expected = [("a", 1, 0, 1, 1, 0.5, 0.5, 10.0, 20.0), ("b", 0, 1, 0, 0, *[0.0] * 4)]
    assert_same_rows(run(scoring.forest_backtest_by_file), expected)


def test_rule_versus_forest(run):
    assert_same_rows(
        run(scoring.rule_versus_forest),
        [
            (HIGH, HIGH, 1, 10.0, 0.8),
            (HIGH, MEDIUM, 1, 20.0, 0.5),
            (MEDIUM, HIGH, 1, 900.0, 0.8),
            (NORMAL, HIGH, 1, 800.0, 0.8),
            (NORMAL, NORMAL, 1, 5.0, 0.1),
        ],
    )


def test_riskiest_per_file(run):
    expected = [("a", 1, 3, 800.0, 0.8), ("a", 2, 4, 900.0, 0.8), ("b", 1, 5, 5.0, 0.1)]
    assert_same_rows(run(scoring.riskiest_per_file), expected)
