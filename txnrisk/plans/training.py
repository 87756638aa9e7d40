"""Train, compare and tune classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.jobs.promoting import promote_if_better
from txnrisk.jobs.training import deploy_forest, train_by_position, train_from_exports
from txnrisk.models import export, inspection
from txnrisk.models.classifiers import logistic_regression
from txnrisk.models.experiments import Experiment
from txnrisk.models.store import ModelStore, load_model
from txnrisk.operators.backtests import shadow_comparison
from txnrisk.operators.evaluation import FOREST, LOGISTIC
from txnrisk.operators.messages import decode_messages
from txnrisk.operators.scoring import score_with_model
from txnrisk.schemas import LABEL
from txnrisk.sources.scratch import resolve_output_dir
from txnrisk.sources.tables import read_table, table_path


def train_models_from_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run offline training on the exports: compare both classifiers and save the forest."""
    return train_by_position(
        spark, table_path(tables, "csv_lines"), resolve_output_dir(spark, output)
    )


def train_on_header_columns(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train both classifiers on the exports' common columns and score every usable row."""
    output_dir = resolve_output_dir(spark, output)
    fitted, _ = train_from_exports(spark, table_path(tables, "csv_lines"), output_dir)
    logistic = fitted.models[LOGISTIC]
    forest = fitted.models[FOREST]
    scored = forest.score(
        logistic.score(fitted.rows, "logistic_probability"), "forest_probability"
    )
    feature_count = F.lit(len(forest.features)).alias("feature_count")
    return scored.select(
        "line_id",
        LABEL,
        feature_count,
        "side",
        "logistic_probability",
        "forest_probability",
    )


def retrain_and_promote(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Retrain with live traffic; promote the new forest if it is better on the latest payments."""
    return promote_if_better(
        read_table(spark, tables, "card_txns"),
        read_table(spark, tables, "txn_messages", spread=True),
        load_model(spark, table_path(tables, "forest_nodes")),
        resolve_output_dir(spark, output),
    )


def logistic_fit_and_score(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the logistic regression on balanced history, then score every usable payment."""
    fitted = _build_experiment(spark, tables).fit_balanced(
        {LOGISTIC: logistic_regression()}
    )
    scored = score_with_model(fitted.rows, fitted.models[LOGISTIC])
    return scored.select("txn_id", LABEL, "side", "probability", "prediction")


def forest_fit_save_and_score(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save the forest, then score with it and its reloaded copy; scores must match."""
    path = f"{resolve_output_dir(spark, output)}/forest"
    fitted = deploy_forest(read_table(spark, tables, "card_txns", spread=True), path)
    scored = score_with_model(fitted.rows, fitted.models[FOREST])
    rescored = ModelStore(spark, path).load().score(scored, "reloaded_probability")
    return rescored.select(
        "txn_id", LABEL, "side", "probability", "reloaded_probability", "prediction"
    )


def export_forest_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a forest on balanced history and return a node table to replace ``forest_nodes``."""
    return export.node_table(spark, _build_experiment(spark, tables).fit_forest())


def shadow_score_candidate(spark: SparkSession, tables: str) -> DataFrame:
    """Shadow-score archived messages to compare a candidate forest with the serving model."""
    serving_model = load_model(spark, table_path(tables, "forest_nodes"))
    candidate_model = _build_experiment(spark, tables).fit_forest()
    payments = decode_messages(read_table(spark, tables, "txn_messages", spread=True))
    return shadow_comparison(payments, serving_model, candidate_model)


def logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return each feature's fraud log-odds coefficient, fitted on the full history."""
    return inspection.logistic_coefficients(_build_experiment(spark, tables))


def forest_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a forest and rank its features by importance."""
    return inspection.forest_importance(_build_experiment(spark, tables))


def compare_at_true_prevalence(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the trade-offs of undersampling on a holdout set with the true fraud rate."""
    return _build_experiment(spark, tables, spread=True).compare_at_true_prevalence()


def cross_validate_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compare both classifiers with 5-fold cross-validation, so each fraud row is tested once."""
    return _build_experiment(spark, tables, spread=True).cross_validate()


def tune_forest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Evaluate six forest hyperparameter settings around the defaults and deploy the best model."""
    trials, best_model = _build_experiment(spark, tables, spread=True).tune_forest()
    ModelStore(spark, f"{resolve_output_dir(spark, output)}/forest").save(best_model)
    return trials


def out_of_time_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the first day and test on later payments to simulate production use."""
    return _build_experiment(spark, tables, spread=True).out_of_time()


def _build_experiment(
    spark: SparkSession, tables: str, spread: bool = False
) -> Experiment:
    return Experiment(read_table(spark, tables, "card_txns", spread))
