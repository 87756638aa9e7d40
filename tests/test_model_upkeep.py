"""Tests for calibrating and replacing the serving forest. The small datasets are synthetic."""

import json
import random

import pytest

from tests.building import (
    FIELD_NAMES,
    create_df,
    make_message_rows,
    make_payment,
    write_tables,
)
from tests.comparing import assert_same_rows
from txnrisk.models import calibration
from txnrisk.models.node_forest import NodeForest
from txnrisk.models.store import ModelStore
from txnrisk.plans import scoring, training


def calibrate(spark, rows: list[tuple]):
    scored_df = create_df(spark, rows, "score double, class_label int")
    mapping = calibration.fit_calibration(scored_df, "score")
    return calibration.apply_calibration(scored_df, mapping, "score", "chance")


def test_calibration_pools_decreasing_rates_without_interpolating(spark):
    labelled = [
        (0.2, 0, 0.0),
        (0.4, 1, 1 / 3),
        (0.5, 0, 1 / 3),
        (0.5, 0, 1 / 3),
        (0.8, 1, 1.0),
    ]
    unlabelled = [
        (0.0, None, 0.0),
        (0.399, 2, 0.0),
        (0.799, None, 1 / 3),
        (1.0, -1, 1.0),
    ]
    assert_same_rows(calibrate(spark, labelled + unlabelled), labelled + unlabelled)
    assert_same_rows(
        calibrate(spark, unlabelled), [(*row[:2], None) for row in unlabelled]
    )


def test_calibrated_probabilities_match_reference_isotonic_regression(spark, tables):
    scores_pdf = (
        scoring.calibrate_forest_scores(spark, tables)
        .where("class_label in (0, 1)")
        .toPandas()
    )
    pools = []
    for _, labels in scores_pdf.groupby("raw_probability").class_label:
        fraud_count, size = labels.sum(), len(labels)
        while pools and pools[-1][0] / pools[-1][1] >= fraud_count / size:
            fraud_count, size = (
                current + previous
                for current, previous in zip((fraud_count, size), pools.pop())
            )
        pools.append((fraud_count, size))
    expected = [fraud_count / size for fraud_count, size in pools for _ in range(size)]
    actual = scores_pdf.sort_values("raw_probability").calibrated_probability
    assert actual.tolist() == pytest.approx(expected)


@pytest.mark.parametrize(
    ("feature", "messages", "expected"),
    [
        ("v1", 54, (72, 10, 5, 1.0, 1.0, False)),
        ("time_s", 54, (72, 10, 5, 0.5, 1.0, True)),
        ("time_s", 4, (52, 0, 0, None, None, False)),
    ],
)
def test_candidate_is_promoted_only_if_it_outperforms_serving_model(
    spark, tmp_path, feature, messages, expected
):
    rng = random.Random(5)
    leaves = [(1, 2, None, None, 0.0, 1.0), (1, 3, None, None, 1.0, 0.0)]
    payloads = [
        json.dumps(dict(zip(FIELD_NAMES, make_payment(rng, n % 2))))
        for n in range(messages)
    ]
    tables = write_tables(
        tmp_path,
        card_txns=[(n, "a.csv", *make_payment(rng, int(n < 50))) for n in range(300)],
        txn_messages=make_message_rows(
            [*payloads, "{}", json.dumps(dict(zip(FIELD_NAMES, make_payment(rng, 2))))]
        ),
        forest_nodes=[(1, 1, feature, -2.5, 1.0, 1.0), *leaves],
    )
    decision_df = training.retrain_and_promote(spark, tables, str(tmp_path / "out"))
    assert_same_rows(decision_df, [expected])
    assert_same_rows(
        spark.read.json(f"{tmp_path}/out/decision", decision_df.schema), [expected]
    )
    serving_model = ModelStore(spark, f"{tmp_path}/out/forest").load()
    assert isinstance(serving_model, NodeForest) != expected[-1]
