"""Batch scoring of the payment history with the fallback rule and the saved random forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.jobs.rescoring import rescore_with_forest
from txnrisk.models import calibration
from txnrisk.models.node_forest import NodeForest
from txnrisk.models.store import load_node_forest
from txnrisk.operators import backtests
from txnrisk.operators.scoring import score_with_model, score_with_rule
from txnrisk.schemas import LABEL
from txnrisk.sources.scratch import materialize, resolve_output_dir
from txnrisk.sources.tables import read_table, overwrite_parquet, table_path


def rule_score_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Score historical payments with the same rule as the live scorer."""
    scored = score_with_rule(_read_history(spark, tables)).withColumnRenamed(
        LABEL, "actual_class"
    )
    return scored.select(
        "txn_id",
        "time_s",
        "amount",
        "actual_class",
        "prediction",
        "probability",
        "risk_level",
    )


def forest_score_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Score historical payments with the saved forest; rows with missing features get nulls."""
    scored = score_with_model(_read_history(spark, tables), _load_forest(spark, tables))
    return scored.select("txn_id", "probability", "prediction", "risk_level")


def forest_backtest_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Report the saved forest's detected and missed fraud counts and amounts per export."""
    return backtests.backtest_by_file(
        _read_history(spark, tables), _load_forest(spark, tables)
    )


def unlabelled_fraud_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate fraud among each export's unlabelled payments to prioritise labelling."""
    return backtests.estimate_unlabelled_fraud(
        _read_history(spark, tables), _load_forest(spark, tables)
    )


def rule_versus_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the tier transitions that replacing the rule with the saved forest would cause."""
    return backtests.tier_transitions(
        _read_history(spark, tables), _load_forest(spark, tables)
    )


def riskiest_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 payments by fraud probability per export, excluding known fraud."""
    return backtests.top_risk_payments_by_file(
        _read_history(spark, tables), _load_forest(spark, tables)
    )


def forest_alert_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top contributing feature of each high-risk payment for analyst review."""
    explanations = _load_forest(spark, tables).explain(_read_history(spark, tables))
    return explanations.select("txn_id", "probability", "top_feature", "contribution")


def rescore_alerts_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store the rule's predictions, then upsert the forest's for every payment it can score."""
    path = f"{resolve_output_dir(spark, output)}/verdicts"
    return rescore_with_forest(
        _read_history(spark, tables), _load_forest(spark, tables), path
    )


def calibrate_forest_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit, save and apply a probability calibration for the saved forest's scores."""
    score_col = "raw_probability"
    df = (
        _load_forest(spark, tables)
        .score(_read_history(spark, tables), score_col)
        .dropna(subset=[score_col])
    )
    scored = materialize(
        df.select("txn_id", LABEL, F.round(score_col, 9).alias(score_col))
    )
    path = f"{resolve_output_dir(spark, output)}/calibration"
    mapping = overwrite_parquet(calibration.fit_calibration(scored, score_col), path)
    return calibration.apply_calibration(
        scored, mapping, score_col, "calibrated_probability"
    )


def _read_history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "card_txns")


def _load_forest(spark: SparkSession, tables: str) -> NodeForest:
    return load_node_forest(spark, table_path(tables, "forest_nodes"))
