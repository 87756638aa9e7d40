"""Compare sketch-based and exact results on inputs large enough to make the sketches lossy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_tuples
from txnrisk.functions.clock import utc_date
from txnrisk.operators import alert_log, curves, features
from txnrisk.operators.quantiles import ExactQuantiles, exact_quantiles
from txnrisk.plans import evaluation, monitoring, preparation
from txnrisk.sources.tables import read_table

COLUMNS = {
    "spread": "exp(randn(1) * 5)",
    "tied": "if(id % 3 = 0, 1D, rint(randn(2) * 4))",
    "gaps": "element_at(array(null, double('NaN'), double('-Infinity'), id), int(id % 4) + 1)",
    "nothing": "double(null)",
}


@pytest.fixture(scope="module")
def values(spark):
    return spark.range(200_000).selectExpr(
        *(f"{sql} as {name}" for name, sql in COLUMNS.items())
    )


@pytest.fixture(scope="module")
def sorted_values(values) -> dict[str, np.ndarray]:
    values_pdf = values.toArrow().to_pandas()
    return {
        name: np.sort(values_pdf[name][np.isfinite(values_pdf[name])])
        for name in COLUMNS
    }


def assert_is_quantile(
    value: float, probability: float, sorted_array: np.ndarray
) -> None:
    lower_rank, upper_rank = (
        np.searchsorted(sorted_array, value, side) for side in ("left", "right")
    )
    tolerance = len(sorted_array) / 1000 + 1
    assert (
        lower_rank < upper_rank
        and lower_rank - tolerance
        <= probability * len(sorted_array)
        <= upper_rank + tolerance
    )


def test_bin_edges_are_within_rank_error_bound(values, sorted_values):
    edges = features.bin_edges(values, features=list(COLUMNS)).collect()
    assert len(edges) == 3 * 31
    for row in edges:
        assert row.finite_values == len(sorted_values[row.feature_name])
        assert_is_quantile(row.edge, row.edge_no / 32, sorted_values[row.feature_name])


def test_bin_edges_cover_all_transaction_features(spark, odd_tables):
    transactions_pdf = read_table(spark, odd_tables, "card_txns").toPandas()
    edges = preparation.feature_bin_edges_approx(spark, odd_tables).collect()
    assert len(edges) == 30 * 31
    for row in edges:
        column = transactions_pdf[row.feature_name]
        assert_is_quantile(
            row.edge, row.edge_no / 32, np.sort(column[np.isfinite(column)])
        )


@pytest.mark.parametrize("margin", [0.001, 0.0])
def test_quantiles_are_exact_even_outside_initial_bounds(values, sorted_values, margin):
    def reference_quantiles(sorted_array):
        size = len(sorted_array)
        edges = [
            sorted_array[math.ceil(k * size / 10) - 1] for k in range(1, 10) if size
        ]
        return ExactQuantiles(
            size, tuple(edges), tuple(np.searchsorted(sorted_array, edges, "right"))
        )

    expected = {
        name: reference_quantiles(sorted_array)
        for name, sorted_array in sorted_values.items()
    }
    assert exact_quantiles(values, list(COLUMNS), 10, margin) == expected


def test_amount_quantiles_have_exact_count_and_maximum(values, sorted_values):
    alerts_df = values.selectExpr(
        "spread amount", "'NORMAL' risk_level", "timestamp(0) logged_at"
    )
    row = alert_log.amount_quantiles(alerts_df).first()
    amounts = sorted_values["spread"]
    assert (row.alerts, row.max_amount) == (len(amounts), amounts[-1])
    for value, probability in [(row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)]:
        assert_is_quantile(value, probability, amounts)


def test_amount_quantiles_group_by_utc_date_and_valid_risk_level(spark, odd_tables):
    expected_df = (
        read_table(spark, odd_tables, "alert_log")
        .where(
            "abs(amount) < 1e300 and risk_level in ('NORMAL', 'MEDIUM RISK', 'HIGH RISK')"
        )
        .groupBy(utc_date("logged_at"), "risk_level")
        .agg(F.count("*"), F.max("amount"))
    )
    actual_df = monitoring.alert_amount_quantiles_approx(spark, odd_tables)
    assert sorted(to_tuples(actual_df.drop("p50", "p95", "p99"))) == sorted(
        to_tuples(expected_df)
    )


def test_frequent_amounts_with_high_cardinality_input(spark):
    amount_expr = """
        case when id % 1000 < 300 then 1D when id % 1000 < 305 then 0D
             when id % 1000 < 310 then double('-0.0') when id % 1000 < 314 then 7D
             else id + 0.5D end"""
    df = spark.range(300_000).selectExpr(
        f"{amount_expr} as amount", "int(id < 2000) as class_label"
    )
    actual = features.frequent_amounts(df).collect()
    assert sorted(row[:2] for row in actual) == [(0, 0.0), (0, 1.0), (1, 0.0), (1, 1.0)]
    for row in actual:
        assert row.class_rows == (2_000 if row.class_label else 298_000)
        exact_count = row.class_rows * (0.3 if row.amount else 0.01)
        assert (
            abs(row.estimated_rows - exact_count)
            <= row.class_rows * features.COUNT_ERROR
        )


def test_approximate_auc_matches_exact_across_score_distributions(spark):
    distributions_expr = """
        stack(4, 'even', 1 / (1 + exp(-z)), 'near 0', exp(z) * 1e-200,
                 'near 1', 1 - exp(-z) * 1e-9, 'tied', if(z > 0.7, 0.5D, 0D))"""
    scores_df = (
        spark.range(60_000)
        .selectExpr(
            "int(id % 50 = 0) as actual_class", "randn(3) + int(id % 50 = 0) as z"
        )
        .selectExpr(
            "1 as run_id",
            "actual_class",
            f"{distributions_expr} as (model_name, probability)",
        )
    )
    exact, estimate = (
        dict(metric_fn(scores_df).select("model_name", "roc_auc").collect())
        for metric_fn in (curves.model_metrics, curves.approximate_roc_auc)
    )
    assert estimate == pytest.approx(exact, abs=0.004)


def test_approximate_auc_matches_exact_on_edge_case_scores(spark, odd_tables):
    exact = evaluation.evaluate_holdout_scores(spark, odd_tables).collect()
    estimates = {
        row[:2]: row[2:]
        for row in evaluation.roc_auc_approx(spark, odd_tables).collect()
    }
    assert len(estimates) == len(exact)
    for row in exact:
        expected = (row.tp + row.fn, row.tn + row.fp, row.roc_auc)
        assert estimates[row[:2]] == pytest.approx(expected, abs=0.004)
