"""Score payments and messages with the fallback rule or a model.

A verdict consists of a ``probability``, a ``prediction`` of 0 or 1 and a ``risk_level``. Scoring is
row-wise, stateless and needs no shuffle, so the same functions work for batch and streaming.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numbers import finite_or_zero
from txnrisk.functions.risk import (
    NORMAL,
    STANDARD_RULE,
    RiskRule,
    predicts_fraud,
    risk_level,
)
from txnrisk.operators.messages import INCOMPLETE, parse_messages
from txnrisk.schemas import FEATURES, LABEL

RULE_INPUTS = ("time_s", "amount", LABEL)
VERDICT_SCHEMA = "txn_id bigint, scorer string, probability double, risk_level string, previous_level string"


class Model(Protocol):
    """Interface for models that estimate fraud probability from a payment's features."""

    features: Sequence[str]

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the fraud probability, which is null unless all of the row's features are finite."""

    def save(self, path: str) -> None:
        """Write the model to a directory that does not exist yet."""


def score_with_rule(
    payments_df: DataFrame, rule: RiskRule = STANDARD_RULE
) -> DataFrame:
    """Score payments with the rule, first filling a missing time, amount or label with 0."""
    return _apply_rule(
        payments_df.withColumns({c: finite_or_zero(c) for c in RULE_INPUTS}), rule
    )


def score_with_model(payments_df: DataFrame, model: Model) -> DataFrame:
    """Score payments with a model. All verdict columns are null if a feature is missing."""
    return model.score(payments_df).withColumns(
        {
            "prediction": predicts_fraud("probability").cast("int"),
            "risk_level": risk_level("probability"),
        }
    )


def score_messages_with_rule(
    messages_df: DataFrame, rule: RiskRule = STANDARD_RULE
) -> DataFrame:
    """Score all messages with the rule. A verdict is valid only where ``reason`` is null.

    Only the rule's three input fields are parsed; missing, null and NaN values default to 0. Values
    that overflow a double stay infinite: an infinite amount gets its tier's highest score, and an
    infinite time, whose modulo is undefined, gets the lowest.
    """
    parsed_df = parse_messages(messages_df, required=RULE_INPUTS, optional=())
    is_malformed = F.col("reason") != INCOMPLETE
    error_cols = {
        name: F.when(is_malformed, F.col(name)) for name in ("reason", "bad_field")
    }
    filled_cols = {
        name: F.nanvl(F.zeroifnull(name), F.lit(0.0)) for name in RULE_INPUTS
    }
    return _apply_rule(parsed_df.withColumns(error_cols | filled_cols), rule)


def score_messages_with_model(messages_df: DataFrame, model: Model) -> DataFrame:
    """Score all messages with a model. A verdict is valid only where ``reason`` is null.

    All the model's features must be present. The label is optional and never affects the score.
    """
    if unsupported := [name for name in model.features if name not in FEATURES]:
        raise ValueError(
            f"The model needs columns that are not read from messages: {unsupported}"
        )
    optional_fields = [name for name in RULE_INPUTS if name not in model.features]
    return score_with_model(
        parse_messages(messages_df, model.features, optional_fields), model
    )


def is_accepted() -> Column:
    """Return a predicate for scored messages that have no rejection reason."""
    return F.col("reason").isNull()


def to_alerts(
    scored_df: DataFrame, timestamp_col: Column | str = "sent_at"
) -> DataFrame:
    """Return one alert per accepted message, matching ``schemas.ALERT_SCHEMA``.

    Alerts reuse the message ID and, by default, its event time, so a replay gives the same alert.
    Pass ``current_timestamp()`` as ``timestamp_col`` to record processing time instead.
    """
    return scored_df.filter(is_accepted()).select(
        F.col("message_id").alias("alert_id"),
        "time_s",
        "amount",
        finite_or_zero(LABEL).try_cast("int").alias("actual_class"),
        "prediction",
        "probability",
        "risk_level",
        F.date_trunc("second", timestamp_col).alias("logged_at"),
    )


def to_verdicts(scored_df: DataFrame, scorer: str) -> DataFrame:
    """Project transactions with a non-null probability to ``VERDICT_SCHEMA``."""
    return scored_df.filter(F.col("probability").isNotNull()).select(
        "txn_id",
        F.lit(scorer).alias("scorer"),
        "probability",
        "risk_level",
        F.lit(None).cast("string").alias("previous_level"),
    )


def upsert_verdicts(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert verdicts on ``txn_id``, which must be unique in both inputs.

    ``previous_level`` holds the risk level from the most recent different scorer, so the upsert is
    idempotent.
    """

    def to_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("txn_id", F.struct(*df.drop("txn_id").columns).alias(alias))

    old, new = F.col("old"), F.col("new")
    previous_level = F.when(old.scorer == new.scorer, old.previous_level).otherwise(
        old.risk_level
    )
    current = F.coalesce(new.withField("previous_level", previous_level), old)
    joined_df = to_struct(target_df, "old").join(
        to_struct(updates_df, "new"), "txn_id", "full"
    )
    return joined_df.select("txn_id", current.alias("verdict")).select(
        "txn_id", "verdict.*"
    )


def _apply_rule(filled_df: DataFrame, rule: RiskRule) -> DataFrame:
    level = F.col("risk_level")
    amount = F.col("amount")
    return filled_df.withColumn(
        "risk_level", rule.level(F.col(LABEL), amount)
    ).withColumns(
        {
            "probability": rule.probability(level, amount, finite_or_zero("time_s")),
            "prediction": (level != NORMAL).cast("int"),
        }
    )
