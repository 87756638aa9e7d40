"""Retrain on historical and live data, and promote the new random forest only if it is better."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import create_small_df
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.models.experiments import Experiment
from txnrisk.models.store import ModelStore
from txnrisk.operators.curves import model_metrics
from txnrisk.operators.messages import parse_messages
from txnrisk.operators.ordering import with_global_row_number
from txnrisk.operators.sampling import Sampler, count_classes, is_labelled
from txnrisk.operators.scoring import Model, is_accepted
from txnrisk.schemas import FEATURES, LABEL
from txnrisk.sources import filesystem
from txnrisk.sources.scratch import materialize, short_lived

# The latest 1 / HOLDOUT_DIVISOR of the valid, labelled messages form the holdout set.
HOLDOUT_DIVISOR = 5
DECISION_SCHEMA = (
    "train_frauds bigint, test_rows bigint, test_frauds bigint, stored_auc double, "
    "candidate_auc double, promoted boolean"
)


def promote_if_better(
    history_df: DataFrame,
    messages_df: DataFrame,
    stored_model: Model,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare a newly trained forest with the stored model and return the promotion decision.

    Both models are evaluated on the latest labelled messages; the candidate is trained on the
    remaining data. The candidate is deployed atomically to ``<output>/forest`` if its ROC AUC is
    higher, and the stored model otherwise. The decision follows ``DECISION_SCHEMA`` and overwrites
    ``<output>/decision``.
    """
    spark = history_df.sparkSession
    with short_lived():
        valid_df = parse_messages(messages_df).filter(is_accepted() & is_labelled())
        traffic_df = materialize(
            valid_df.select(
                "sent_at", "message_id", *FEATURES, F.col(LABEL).cast("int")
            )
        )
        is_holdout = _is_in_latest_n(traffic_df, traffic_df.count() // HOLDOUT_DIVISOR)
        test_df = traffic_df.filter(is_holdout)
        earlier_df = traffic_df.filter(~is_holdout)
        train_df = _select_keyed_features(history_df, "txn_id").union(
            _select_keyed_features(earlier_df, "message_id")
        )

        experiment = Experiment(train_df, Sampler("key", seed))
        train_counts = count_classes(experiment.rows)
        candidate_model = experiment.fit_forest(train_counts)
        test_counts = count_classes(test_df)
        stored_auc, candidate_auc = _compute_roc_aucs(
            test_df, stored_model, candidate_model
        )

    promoted = candidate_auc is not None and candidate_auc > stored_auc
    ModelStore(spark, f"{output}/forest").save(
        candidate_model if promoted else stored_model
    )
    record = {
        "train_frauds": train_counts.fraud_rows,
        "test_rows": test_counts.total,
        "test_frauds": test_counts.fraud_rows,
        "stored_auc": stored_auc,
        "candidate_auc": candidate_auc,
        "promoted": promoted,
    }
    decision_df = create_small_df(spark, [record], DECISION_SCHEMA)
    with filesystem.replacing(spark, f"{output}/decision") as staging:
        decision_df.write.json(staging.path, ignoreNullFields=False)
    return decision_df


def _is_in_latest_n(traffic_df: DataFrame, n: int) -> Column:
    if not n:
        return F.lit(False)
    timestamps_df = traffic_df.select(
        F.unix_micros("sent_at").alias("micros"), "message_id"
    )
    ranked_df = with_global_row_number(
        timestamps_df.orderBy(F.desc("micros"), F.desc("message_id")), "place"
    )
    cutoff = ranked_df.filter(F.col("place") == n).first()
    micros = F.unix_micros("sent_at")
    message_id = F.col("message_id")
    return (micros > cutoff.micros) | (micros == cutoff.micros) & (
        message_id >= cutoff.message_id
    )


def _select_keyed_features(payments_df: DataFrame, id_column: str) -> DataFrame:
    key = F.concat(F.lit(id_column), F.col(id_column).cast("string"))
    return payments_df.select(key.alias("key"), *FEATURES, LABEL)


def _compute_roc_aucs(
    test_df: DataFrame, stored_model: Model, candidate_model: Model
) -> list[float | None]:
    """Return both models' ROC AUCs, rounding scores so floating-point error does not break ties."""
    scored_df = candidate_model.score(
        stored_model.score(test_df, "stored"), "candidate"
    )
    probabilities = F.array(F.round("stored", 9), F.round("candidate", 9))
    predictions_df = scored_df.select(
        F.col(LABEL).alias("actual_class"),
        F.posexplode(probabilities).alias("model_no", "probability"),
    )
    auc_by_model = dict(
        model_metrics(predictions_df, ["model_no"])
        .select("model_no", "roc_auc")
        .collect()
    )
    return [auc_by_model.get(0), auc_by_model.get(1)]
