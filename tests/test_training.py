import random

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier

from tests.building import (
    HEADER,
    NAN,
    make_csv_line,
    create_df,
    make_payment,
    make_transaction,
)
from tests.comparing import assert_same_rows
from txnrisk import schemas
from txnrisk.functions.metrics import CONFUSION_CELLS
from txnrisk.functions.numbers import all_finite
from txnrisk.jobs.training import train_by_position
from txnrisk.models import inspection
from txnrisk.models.classifiers import fit, logistic_regression, random_forest
from txnrisk.models.experiments import Experiment
from txnrisk.models.node_forest import NodeForest
from txnrisk.models.store import ModelStore
from txnrisk.operators.features import feature_columns
from txnrisk.operators.sampling import EmptyClassError, Sampler
from txnrisk.plans import training
from txnrisk.sources.metrics_files import read_metrics
from txnrisk.sources.tables import read_table

FEATURES = list(schemas.FEATURES)


@pytest.fixture(scope="module")
def usable(spark, tables) -> pd.DataFrame:
    pdf = read_table(spark, tables, "card_txns").toPandas().set_index("txn_id")
    return pdf[np.isfinite(pdf[FEATURES]).all(axis=1) & pdf.class_label.isin([0, 1])]


def auc(labels: pd.Series, scores: pd.Series) -> float:
    n_fraud = (labels == 1).sum()
    n_valid = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_fraud * (n_fraud + 1) / 2) / (
        n_fraud * n_valid
    )


def with_intercept(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[FEATURES]])


def log_loss(design: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    return np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).mean()


def compute_min_log_loss(design: np.ndarray, labels: np.ndarray) -> float:
    """Minimize log loss by Newton's method with step halving, on an orthonormal feature basis."""
    basis = np.linalg.qr(design)[0]
    weights = np.zeros(basis.shape[1])
    for _ in range(60):
        probs = np.exp(-np.logaddexp(0, -basis @ weights))
        hessian = (basis.T * probs * (1 - probs)) @ basis
        step = np.linalg.lstsq(hessian, basis.T @ (labels - probs))[0]
        candidates = [weights + step / 2**halvings for halvings in range(12)]
        weights = min([weights, *candidates], key=lambda w: log_loss(basis, labels, w))
    return log_loss(basis, labels, weights)


def test_training_from_files_end_to_end(spark, tmp_path, caplog):
    rng = random.Random(8)
    good_lines = [
        ",".join(map(str, make_payment(rng, int(n < 150)))) for n in range(1_000)
    ]
    # Synthetic invalid lines that should be quarantined.
    bad_lines = [
        HEADER,
        "",
        make_csv_line(V2=""),
        make_csv_line(V2="1e999"),
        make_csv_line(Class="0.5"),
        "1,2,1",
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join(bad_lines + good_lines + good_lines[:10])
    )
    output = str(tmp_path / "out")

    with caplog.at_level("INFO", "txnrisk"):
        inputs = [str(tmp_path / "absent.csv"), str(tmp_path / "export.csv")]
        results_df = train_by_position(spark, inputs, output)

    logistic, forest = results_df.orderBy("model_name").collect()
    assert (logistic.model_name, forest.model_name) == (
        "Logistic Regression",
        "Random Forest",
    )
    for row in (logistic, forest):
        assert (row.fraud_rows, row.valid_rows) == (160, 850)
        assert row.roc_auc > 0.99 and row.accuracy > 0.95
        n_sampled_valid = (
            row.train_rows + sum(row[cell] for cell in CONFUSION_CELLS) - 160
        )
        assert (
            f"850 valid rows to 160 fraud and {n_sampled_valid} valid rows"
            in caplog.text
        )
    quarantined_rows = spark.read.parquet(f"{output}/unusable_lines").collect()
    assert sorted(row.line_text for row in quarantined_rows) == sorted(bad_lines)
    report_df = read_metrics(spark, f"{output}/metrics").drop("run_id")
    assert_same_rows(report_df, results_df.select(*report_df.columns))

    assembler, model = PipelineModel.load(f"{output}/forest/version=1").stages
    assert assembler.getInputCols() == FEATURES
    assert (model.getNumTrees, model.getMaxDepth(), model.getMaxBins()) == (20, 5, 32)


@pytest.mark.parametrize("lines", [[HEADER], [HEADER, make_csv_line()]])
def test_training_raises_without_fraud_rows(spark, tmp_path, lines):
    (tmp_path / "export.csv").write_text("\n".join(lines))
    with pytest.raises(EmptyClassError, match="0 fraud"):
        train_by_position(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"))


def test_logistic_scores_are_linear_in_log_odds_and_meet_min_auc(spark, tables, usable):
    scored_pdf = (
        training.logistic_fit_and_score(spark, tables).toPandas().set_index("txn_id")
    )
    assert sorted(scored_pdf.index) == sorted(usable.index)
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    test_pdf = scored_pdf[scored_pdf.side == "test"]
    assert auc(test_pdf.class_label, test_pdf.probability) > 0.8

    probs = scored_pdf.probability[scored_pdf.probability.between(1e-6, 1 - 1e-6)]
    design = with_intercept(usable.loc[probs.index])
    log_odds = np.log(probs / (1 - probs))
    assert np.abs(design @ np.linalg.lstsq(design, log_odds)[0] - log_odds).max() < 1e-6


def test_reloaded_forest_matches_original_and_meets_min_auc(spark, tables, usable):
    scored_pdf = training.forest_fit_save_and_score(spark, tables).toPandas()
    assert sorted(scored_pdf.txn_id) == sorted(usable.index)
    assert (
        scored_pdf.probability - scored_pdf.reloaded_probability
    ).abs().max() <= 1e-12
    assert set(scored_pdf[scored_pdf.side == "dropped"].class_label) == {0}
    test_pdf = scored_pdf[scored_pdf.side == "test"]
    assert auc(test_pdf.class_label, test_pdf.probability) > 0.8


@pytest.mark.parametrize(
    "classifier", [logistic_regression, random_forest, DecisionTreeClassifier]
)
def test_scores_match_spark_ml(spark, tables, tmp_path, classifier):
    history_df = read_table(spark, tables, "card_txns")
    model = fit(classifier(), Experiment(history_df).rows)
    finite_df = history_df.where(all_finite(FEATURES))
    model.save(str(tmp_path / "model"))
    expected = (
        PipelineModel.load(str(tmp_path / "model")).transform(finite_df).collect()
    )
    actual = model.score(history_df).select("txn_id", "probability")
    assert actual.count() == history_df.count()
    assert_same_rows(
        actual.dropna(), [(row.txn_id, float(row.probability[1])) for row in expected]
    )


def test_exported_node_scores_match_source_forest(spark, tables):
    history_df = read_table(spark, tables, "card_txns")
    forest = Experiment(history_df).fit_forest()
    node_forest = NodeForest(training.export_forest_nodes(spark, tables))
    scored_pdf = node_forest.score(forest.score(history_df), "exported").toPandas()
    assert scored_pdf.exported.isna().equals(scored_pdf.probability.isna())
    assert (scored_pdf.exported - scored_pdf.probability).abs().max() <= 1e-12


def test_max_nodes_is_configurable(spark, tables):
    with pytest.raises(ValueError, match="more than 10 nodes"):
        NodeForest(read_table(spark, tables, "forest_nodes"), max_nodes=10)


def test_fit_raises_on_nan_feature(spark):
    rows = [
        make_transaction(1, class_label=1),
        make_transaction(2),
        make_transaction(3, v4=NAN),
    ]
    with pytest.raises(Exception, match="NaN"):
        fit(logistic_regression(), create_df(spark, rows, schemas.TRANSACTION_SCHEMA))


def test_seeded_fit_is_independent_of_partitioning(spark, tables):
    history_df = read_table(spark, tables, "card_txns")
    ranked_df = training.forest_feature_importance(spark, tables)
    assert_same_rows(
        inspection.forest_importance(Experiment(history_df.repartition(5))), ranked_df
    )

    rows = ranked_df.orderBy("importance_rank").collect()
    importances = [row.importance for row in rows]
    assert [row.importance_rank for row in rows] == list(range(1, 31))
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert {row.feature_name for row in rows[:3]} == {"v1", "v2", "v3"}


def test_large_fit_is_independent_of_file_count_and_parallelism(
    spark, tmp_path, monkeypatch
):
    df = spark.range(90_000).selectExpr(
        "id as txn_id",
        "int(id % 4 = 0) as class_label",
        *(f"hash(id, {n}) / 1e9 + class_label * {n / 4} as x{n}" for n in (1, 2, 3)),
    )

    def evaluate(files: int, cores: int) -> list:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        df.repartition(files).write.parquet(path := str(tmp_path / str(files)))
        experiment = Experiment(spark.read.parquet(path), features=["x1", "x2", "x3"])
        metrics_df = experiment.compare_at_true_prevalence(
            {"Small Forest": random_forest(4, 3)}
        )
        return sorted(metrics_df.collect())

    baseline = evaluate(files=1, cores=2)
    assert min(row.train_rows for row in baseline) > 30_000 and baseline == evaluate(
        files=9, cores=4
    )


@pytest.mark.parametrize("case", ["history", "separable", "huge amounts"])
def test_coefficients_minimize_log_loss(spark, usable, case):
    pdf = usable.reset_index().astype({"class_label": int})
    if case == "separable":
        pdf = pdf.assign(class_label=(pdf.v1 + pdf.v5 < -2).astype(int), v9=3.0)[:600]
    if case == "huge amounts":
        pdf.loc[pdf.class_label == 1, "amount"] += 300
        pdf.loc[pdf.class_label.idxmax(), "amount"] = 1e9
    coef_pdf = inspection.logistic_coefficients(
        Experiment(spark.createDataFrame(pdf))
    ).toPandas()

    weights = (
        coef_pdf.set_index("term").coefficient[["intercept", *FEATURES]].to_numpy()
    )
    design = with_intercept(pdf)
    labels = pdf.class_label.to_numpy()
    assert set(coef_pdf.train_rows) == {len(pdf)}
    assert (coef_pdf.log_loss - log_loss(design, labels, weights)).abs().max() <= 1e-9
    assert coef_pdf.log_loss[0] <= compute_min_log_loss(design, labels) + 1e-5


def test_undersampling_is_evaluated_on_shared_unsampled_holdout(spark, tables, usable):
    pdf = training.compare_at_true_prevalence(spark, tables).toPandas()
    test_counts = pdf[list(CONFUSION_CELLS)].sum(axis=1)
    full_pdf, sampled_pdf = (
        pdf[pdf.training == name] for name in ("all", "undersampled")
    )
    assert (
        len(pdf) == 4
        and set(pdf.usable_rows) == {len(usable)}
        and test_counts.nunique() == 1
    )
    assert set(full_pdf.train_rows) == {len(usable) - test_counts[0]}
    assert (sampled_pdf.train_rows < 2.5 * usable.class_label.sum()).all()
    assert (pdf.fraud_recall == pdf.tp / (pdf.tp + pdf.fn)).all()
    assert (pdf.roc_auc > 0.8).all()


def test_every_row_is_tested_in_exactly_one_fold(spark, tables, usable):
    metrics_pdf = training.cross_validate_models(spark, tables).toPandas()
    assert len(metrics_pdf) == 10 and (metrics_pdf.roc_auc > 0.8).all()
    for _, folds in metrics_pdf.groupby("model_name"):
        assert sorted(folds.fold_no) == [1, 2, 3, 4, 5]
        assert folds.test_rows.sum() == len(usable)
        assert folds.test_frauds.sum() == usable.class_label.sum()
        assert folds.mean_auc.tolist() == pytest.approx([folds.roc_auc.mean()] * 5)


def test_no_test_row_leaks_into_training(spark):
    noise_df = spark.range(1_200).selectExpr(
        "id as row_key",
        "rand(1) * 172800 as time_s",
        "rand(2) as x",
        "int(id % 2) as class_label",
    )
    features = feature_columns(noise_df, exclude=["row_key", "class_label"])
    experiment = Experiment(noise_df, Sampler("row_key"), features)
    overfit_classifiers = {
        "Deep Tree": DecisionTreeClassifier(maxDepth=14, maxBins=256)
    }
    for metrics_df in (
        experiment.cross_validate(2, overfit_classifiers),
        experiment.out_of_time(classifiers=overfit_classifiers),
        experiment.compare_at_true_prevalence(overfit_classifiers),
        experiment.test_balanced(experiment.fit_balanced(overfit_classifiers)),
    ):
        assert all(0.38 < row.roc_auc < 0.62 for row in metrics_df.collect())


def test_tuning_saves_the_best_forest(spark, tables, usable, tmp_path):
    rows = training.tune_forest(spark, tables, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == [
        (t, d) for t in (20, 40) for d in (3, 5, 8)
    ]
    assert all(row.usable_rows == len(usable) and row.roc_auc > 0.8 for row in rows)
    best = min(rows, key=lambda row: (-row.roc_auc, row.num_trees, row.max_depth))
    assert [row for row in rows if row.is_best] == [best]
    saved_model = ModelStore(spark, str(tmp_path / "forest")).load().classifier
    assert (saved_model.getNumTrees, saved_model.getMaxDepth()) == best[:2]


def test_out_of_time_trains_on_the_first_day_only(spark, tables, usable):
    train_pdf = usable[usable.time_s < 86_400]
    test_pdf = usable[usable.time_s >= 86_400]
    for row in training.out_of_time_backtest(spark, tables).collect():
        assert row[1:4] == (
            train_pdf.class_label.sum(),
            len(test_pdf),
            test_pdf.class_label.sum(),
        )
        assert row.roc_auc > 0.8


def test_empty_test_set_yields_zero_counts(spark, tables):
    df = Experiment(read_table(spark, tables, "card_txns")).out_of_time(cut_at=1e12)
    assert_same_rows(
        df.select("test_rows", "fraud_recall", "roc_auc"), [(0, 0.0, None)] * 2
    )
