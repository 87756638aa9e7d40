"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest
from pyspark.sql import DataFrame

from txnrisk.models.experiments import Experiment
from txnrisk.operators import exports, features, scoring
from txnrisk.operators.sampling import Sampler
from txnrisk.plans import evaluation, ingest, monitoring, preparation
from txnrisk.plans import scoring as scoring_plans
from txnrisk.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


NARROW_TRANSFORMS = [
    ingest.decode_messages,
    preparation.assemble_features,
    preparation.inject_fraud_pattern,
    preparation.label_exact_share,
    preparation.split_then_balance,
    preparation.undersample_valid_rows,
    scoring_plans.forest_alert_reasons,
    scoring_plans.forest_score_batch,
    scoring_plans.rule_score_batch,
    monitoring.alert_tier_audit,
]


@pytest.mark.parametrize("query", NARROW_TRANSFORMS, ids=lambda query: query.__name__)
def test_narrow_transforms_avoid_shuffles_and_stay_under_jit_limit(
    spark, tables, plan_of, query
):
    result_df = query(spark, tables)
    assert not re.search("Exchange|Join|Python", plan_of(result_df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result_df, "codegen"))
    assert max(map(int, method_sizes)) < 8_000


def test_filter_does_not_duplicate_json_parsing(spark, tables, plan_of):
    scored_df = scoring.score_messages_with_rule(
        read_table(spark, tables, "txn_messages")
    )
    plan = plan_of(
        scoring.to_alerts(scored_df).filter("amount > 5 and risk_level = 'NORMAL'")
    )
    assert plan.count("from_json(StructField(Time,DoubleType") == 1
    assert "V1" not in plan


def test_filters_do_not_inline_wide_derived_columns(spark, tables, plan_of):
    decoded_df = ingest.decode_messages(spark, tables).filter("null_fields = 0")
    plan = plan_of(features.assemble_features(decoded_df).filter("bad_values = 0"))
    assert all(len(line) < 300 for line in plan.splitlines() if " Filter " in line)


def test_lines_are_undersampled_before_parsing(spark, tables, plan_of):
    sampler = Sampler("line_id")
    candidates_df = exports.training_candidates(read_table(spark, tables, "csv_lines"))
    plan = plan_of(
        Experiment(candidates_df, sampler).rows.filter(sampler.in_balanced(0.04))
    )
    assert plan.index("xxhash64") > plan.rindex("from_csv")


def test_latest_alerts_avoid_global_sort_and_prune_columns(spark, tables, plan_of):
    plan = plan_of(monitoring.monitor_tier_counts(spark, tables), "formatted")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert (
        "ReadSchema: struct<alert_id:bigint,risk_level:string,logged_at:timestamp>"
        in plan
    )


def test_ranking_applies_partial_group_limit_before_shuffle(spark, tables, plan_of):
    plan = plan_of(scoring_plans.riskiest_per_file(spark, tables))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_score_windows_are_partitioned_by_section(spark, tables, plan_of):
    plan_lines = plan_of(evaluation.roc_curve(spark, tables)).splitlines()
    score_windows = [
        line for line in plan_lines if "Window" in line and "threshold" in line
    ]
    assert score_windows and all("_section" in line for line in score_windows)


def test_score_filters_are_pushed_down_to_scan(spark, tables, plan_of):
    plan = plan_of(evaluation.risk_tier_yield(spark, tables), "formatted")
    assert re.search(
        r"PushedFilters:.*In\(actual_class.*GreaterThanOrEqual\(probability", plan
    )
    assert "case_id" not in plan
