"""Risk tiers and the fallback rule that assigns them without a model."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.numbers import as_column
from txnrisk.schemas import FRAUD

# Risk tiers in ascending order, and the probability thresholds for medium and high risk.
NORMAL = "NORMAL"
MEDIUM_RISK = "MEDIUM RISK"
HIGH_RISK = "HIGH RISK"
RISK_LEVELS = (NORMAL, MEDIUM_RISK, HIGH_RISK)
MEDIUM_RISK_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.8

# A model predicts fraud strictly above this probability.
DECISION_THRESHOLD = 0.5


def risk_level(
    probability: Column | str,
    medium_threshold: float = MEDIUM_RISK_THRESHOLD,
    high_threshold: float = HIGH_RISK_THRESHOLD,
) -> Column:
    """Map a fraud probability to a risk tier. Lower bounds are inclusive; null stays null."""
    probability = as_column(probability)
    return (
        F.when(probability >= high_threshold, HIGH_RISK)
        .when(probability >= medium_threshold, MEDIUM_RISK)
        .when(probability.isNotNull(), NORMAL)
    )


def severity(level: Column | str) -> Column:
    """Map the risk tiers to 0, 1 and 2 in ascending order, and any other value to null."""
    level = as_column(level)
    return (
        F.when(level == NORMAL, 0)
        .when(level == MEDIUM_RISK, 1)
        .when(level == HIGH_RISK, 2)
    )


def predicts_fraud(
    probability: Column | str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Check whether a fraud probability exceeds the decision threshold."""
    return as_column(probability) > threshold


def in_tier(level: str) -> Column:
    """Check whether ``risk_level`` exactly matches a tier, including case and whitespace."""
    return F.col("risk_level") == level


def tier_counts() -> dict[str, Column]:
    """Return named aggregates for the total, high-risk and medium-risk alert counts."""
    return {
        "total_alerts": F.count("*"),
        "high_alerts": F.count_if(in_tier(HIGH_RISK)),
        "medium_alerts": F.count_if(in_tier(MEDIUM_RISK)),
    }


@dataclass(frozen=True)
class CappedLinearScore:
    """A score that starts at ``base`` and gains ``1 / scale`` per unit, up to ``max_gain``."""

    base: float
    scale: float
    max_gain: float

    def at(self, value: Column) -> Column:
        """Compute the score for a value."""
        return self.base + F.least(value / self.scale, F.lit(self.max_gain))


@dataclass(frozen=True)
class RiskRule:
    """Fallback rule that rates known fraud high risk, large payments medium and the rest normal.

    The rule reads the ground-truth label, so it exercises alerting and monitoring but does not
    detect fraud. Inputs must not be null or NaN, and the time must be finite.
    """

    # Default rule parameters.
    amount_limit: float = 800.0
    high: CappedLinearScore = CappedLinearScore(
        base=0.95, scale=50_000.0, max_gain=0.04
    )
    medium: CappedLinearScore = CappedLinearScore(
        base=0.55, scale=10_000.0, max_gain=0.20
    )
    normal: CappedLinearScore = CappedLinearScore(
        base=0.01, scale=1_000.0, max_gain=0.1
    )
    time_cycle: float = 100.0
    max_probability: float = 0.999

    def level(self, label: Column, amount: Column) -> Column:
        """Return the risk tier of a payment."""
        return (
            F.when(label == FRAUD, HIGH_RISK)
            .when(amount > self.amount_limit, MEDIUM_RISK)
            .otherwise(NORMAL)
        )

    def probability(self, level: Column, amount: Column, time_s: Column) -> Column:
        """Score a payment within its tier, by amount if it is flagged and by time otherwise."""
        score = (
            F.when(
                level == NORMAL, self.normal.at(F.pmod(time_s, F.lit(self.time_cycle)))
            )
            .when(level == MEDIUM_RISK, self.medium.at(amount))
            .otherwise(self.high.at(amount))
        )
        return F.least(score, F.lit(self.max_probability))


STANDARD_RULE = RiskRule()
