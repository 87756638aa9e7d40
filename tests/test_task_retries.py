"""Tests for correct results when tasks fail mid-run and are retried, as on executor loss."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows
from txnrisk.models.experiments import Experiment
from txnrisk.models.inspection import forest_importance
from txnrisk.operators import curves, synthetic
from txnrisk.operators.ordering import with_global_row_number
from txnrisk.operators.sampling import Sampler
from txnrisk.schemas import ALERT_COLUMNS
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.tables import read_table


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task was lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_row_numbers_stay_contiguous_on_retry(spark):
    shuffled_df = spark.range(50_000).orderBy(*Sampler("id").shuffled_order())
    assert_same_rows(
        with_global_row_number(fail_first_task_attempt(shuffled_df), "place"),
        with_global_row_number(shuffled_df, "place"),
    )


def test_running_counts_stay_exact_on_retry(spark, tables):
    scores_df = read_table(spark, tables, "holdout_scores")
    assert_same_rows(
        curves.roc_curve(fail_first_task_attempt(scores_df.repartition(3))),
        curves.roc_curve(scores_df),
    )


def test_alerts_are_not_duplicated_on_retry(spark, tables, tmp_path):
    alerts_df = read_table(spark, tables, "alert_log")
    store = AlertStore(spark, str(tmp_path))
    store.append("only", fail_first_task_attempt(alerts_df.repartition(3)))
    assert_same_rows(store.read().select(*ALERT_COLUMNS), alerts_df)


def test_sampling_and_forest_training_are_deterministic_on_retry(spark, tables):
    history_df = read_table(spark, tables, "card_txns")
    input_dfs = (fail_first_task_attempt(history_df.repartition(3)), history_df)
    assert_same_rows(*(synthetic.label_exact_fraction(df, 0.1) for df in input_dfs))
    assert_same_rows(*(forest_importance(Experiment(df)) for df in input_dfs))
