import json
import random
from statistics import fmean, variance

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows
from txnrisk import schemas
from txnrisk.jobs.reporting import compare_reported_models
from txnrisk.operators import curves
from txnrisk.sources.metrics_files import read_metrics, write_metrics


def create_scores_df(
    spark, cases: list[tuple[int, float]], model_name: str = "Random Forest"
):
    rows = [
        (i, 1, model_name, 1.0, label, score) for i, (label, score) in enumerate(cases)
    ]
    return create_df(spark, rows, schemas.HOLDOUT_SCORE_SCHEMA)


def make_confusion_matrix_cases(
    tp: int, tn: int, fp: int, fn: int
) -> list[tuple[int, float]]:
    return [(1, 0.9)] * tp + [(0, 0.1)] * tn + [(0, 0.9)] * fp + [(1, 0.5)] * fn


@pytest.fixture(scope="module")
def tied_cases() -> list[tuple[int, float]]:
    rng = random.Random(6)
    labels = [int(rng.random() < 0.3) for _ in range(300)]
    return [(label, round(rng.betavariate(2 + 2 * label, 3), 1)) for label in labels]


@pytest.mark.parametrize(
    ("matrix", "accuracy", "f1", "precision"),
    [
        ((87, 96, 5, 11), 0.9195979899497487, 0.9194881289036274, 0.9210589722280643),
        ((85, 101, 0, 13), 0.9346733668341709, 0.9343280131755487, 0.9421228951776426),
        ((0, 3, 0, 1), 0.75, 0.75 * 6 / 7, 0.75 * 0.75),
    ],
)
def test_weighted_metrics_for_known_confusion_matrices(
    spark, matrix, accuracy, f1, precision
):
    row = curves.model_metrics(
        create_scores_df(spark, make_confusion_matrix_cases(*matrix))
    ).first()
    assert row[2:10] == pytest.approx(
        (*matrix, accuracy, f1, precision, accuracy), abs=1e-15
    )


def test_metrics_match_spark_ml_evaluators(spark, tied_cases):
    scores_df = create_scores_df(spark, tied_cases)
    actual = curves.model_metrics(scores_df).first()
    predictions_df = scores_df.select(
        F.col("actual_class").alias("label"),
        F.col("probability").alias("rawPrediction"),
        (F.col("probability") > 0.5).cast("double").alias("prediction"),
    )
    metric_names = ["accuracy", "f1", "weightedPrecision", "weightedRecall"]
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(predictions_df)
        for name in metric_names
    ]
    expected.append(BinaryClassificationEvaluator(numBins=0).evaluate(predictions_df))
    assert list(actual[6:]) == pytest.approx(expected, abs=1e-12)


def test_auc_and_standard_error_match_pairwise_reference(spark, tied_cases):
    pos_scores = [score for label, score in tied_cases if label]
    neg_scores = [score for label, score in tied_cases if not label]
    concordance = [
        [(pos > neg) + (pos == neg) / 2 for neg in neg_scores] for pos in pos_scores
    ]
    pos_placements = list(map(fmean, concordance))
    neg_placements = list(map(fmean, zip(*concordance)))
    std_error = (
        variance(pos_placements) / len(pos_scores)
        + variance(neg_placements) / len(neg_scores)
    ) ** 0.5

    row = curves.auc_confidence_interval(create_scores_df(spark, tied_cases)).first()
    assert (row.roc_auc, row.std_error) == pytest.approx(
        (fmean(pos_placements), std_error), abs=1e-12
    )


def test_metrics_report_overwrites_and_round_trips_as_nested_json(spark, tmp_path):
    path = str(tmp_path / "metrics")
    write_metrics(
        curves.model_metrics(create_scores_df(spark, [(1, 0.2)], "Old")), path
    )
    scores_df = create_scores_df(spark, make_confusion_matrix_cases(3, 4, 1, 0)).union(
        create_scores_df(spark, [(0, 0.1)], "Ünï")
    )
    metrics_df = curves.model_metrics(scores_df)
    write_metrics(metrics_df, path, keys=["run_id"])

    lines = "".join(
        file.read_text() for file in tmp_path.glob("metrics/part-*")
    ).splitlines()
    record = next(
        r for r in map(json.loads, lines) if r["model_name"] == "Random Forest"
    )
    assert (
        list(record)[1:-1]
        == "model_name accuracy f1_score precision recall roc_auc".split()
    )
    assert record["confusion_matrix"] == {"TP": 3, "TN": 4, "FP": 1, "FN": 0}
    assert_same_rows(read_metrics(spark, path), metrics_df)
    assert_same_rows(
        compare_reported_models(spark, path).select(
            "model_name", "accuracy", "roc_auc"
        ),
        [("Random Forest", "0.8750", "0.9000"), ("Ünï", "1.0000", None)],
    )


def test_comparison_warns_of_unreadable_and_missing_reports(spark, tmp_path, caplog):
    report_json = json.dumps([{"model_name": "A", "accuracy": 0.12345}], indent=4)
    (tmp_path / "whole.json").write_text(report_json)
    # Simulate a truncated report.
    (tmp_path / "cut.json").write_text(report_json[:-9])

    comparison_df = compare_reported_models(spark, str(tmp_path))
    assert_same_rows(
        comparison_df.select("entry_no", "model_name", "accuracy"), [(1, "A", "0.1235")]
    )
    assert "Skipped 1 unreadable" in caplog.text and "cut.json" in caplog.text

    empty_df = compare_reported_models(spark, str(tmp_path / "absent"))
    assert empty_df.isEmpty() and empty_df.dtypes == comparison_df.dtypes
    assert "There is no metrics report" in caplog.text
