"""Synthetic payments with injected fraud, for testing models and alerts without real card data."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import with_columns_evaluated_once
from txnrisk.functions.draws import DEFAULT_SEED, random_bits, standard_normal, uniform
from txnrisk.operators.sampling import is_fraud
from txnrisk.schemas import LABEL, PCA_FEATURES, PAYMENT_COLUMNS

# Synthetic payments span two days and have lognormally distributed amounts.
PERIOD_SECONDS = 172_800
LOG_AMOUNT_MEAN = 2.0
LOG_AMOUNT_STD_DEV = 1.5
FRAUD_SHARE = 0.015

# The cutoff for an exact fraction is found by radix selection on the random draws, resolving this
# many bits per pass until at most ``MAX_SORTED_DRAWS`` candidates remain.
BITS_PER_PASS = 12
MAX_SORTED_DRAWS = 10_000


@dataclass(frozen=True)
class FraudPattern:
    """Feature shifts and the range of the random amount increase applied to fraud rows."""

    shifts: Mapping[str, float] = field(
        default_factory=lambda: {"v1": -5.0, "v2": 4.0, "v3": -6.0}
    )
    added_from: float = 100.0
    added_below: float = 1000.0


DEFAULT_FRAUD_PATTERN = FraudPattern()


def generate_labelled_payments(
    keys: DataFrame,
    fraud_share: float = FRAUD_SHARE,
    key: str = "txn_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one synthetic payment per key, injecting fraud into an exact fraction of them."""
    labelled_df = label_exact_fraction(
        keys.select(key), fraud_share, key=key, seed=seed
    )
    payments_df = inject_fraud_pattern(
        generate_features(labelled_df, key, seed), key=key, seed=seed
    )
    return payments_df.select(key, *PAYMENT_COLUMNS)


def generate_features(
    keys: DataFrame, key: str = "txn_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a uniformly distributed time, 28 standard normal features and a lognormal amount."""
    log_amount = LOG_AMOUNT_MEAN + LOG_AMOUNT_STD_DEV * standard_normal(
        key, "amount", seed
    )
    return with_columns_evaluated_once(
        keys,
        F.floor(uniform(key, "time_s", seed) * PERIOD_SECONDS)
        .cast("double")
        .alias("time_s"),
        *(standard_normal(key, name, seed).alias(name) for name in PCA_FEATURES),
        F.exp(log_amount).alias("amount"),
    )


def label_exact_fraction(
    rows: DataFrame,
    fraction: float,
    label: str = LABEL,
    key: str = "txn_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set ``label`` to 1 for exactly ``floor(n * fraction)`` random rows and to 0 for the rest.

    The rows with the smallest random draws are selected. The cutoff is found using histogram
    counts, so the table itself is neither sorted nor shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie from 0 to 1, not {fraction}")
    draw = F.shiftrightunsigned(random_bits(key, "label", seed), 1)
    is_selected = _is_in_lowest_fraction(
        rows, draw, F.col(key), Fraction(str(fraction))
    )
    return rows.withColumn(label, is_selected.cast("int"))


def inject_fraud_pattern(
    rows: DataFrame,
    pattern: FraudPattern = DEFAULT_FRAUD_PATTERN,
    key: str = "txn_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply the pattern to fraud rows and record each amount increase in ``added_amount``."""
    span = pattern.added_below - pattern.added_from
    increase = pattern.added_from + span * uniform(key, "added_amount", seed)
    deltas = {**pattern.shifts, "amount": increase}
    shifted = {
        name: F.when(is_fraud(), F.col(name) + delta).otherwise(F.col(name))
        for name, delta in deltas.items()
    }
    return rows.withColumns(
        {**shifted, "added_amount": F.when(is_fraud(), increase).otherwise(0.0)}
    )


def _is_in_lowest_fraction(
    rows: DataFrame, draw: Column, key: Column, fraction: Fraction
) -> Column:
    """Return a predicate for the lowest ``fraction`` of rows by (draw, key). Draws are 63-bit."""
    candidates_df = rows.select(draw.alias("draw"), key.alias("key"))
    target_rank = None
    for shift in range(63 - BITS_PER_PASS, -1, -BITS_PER_PASS):
        prefix = F.shiftright("draw", shift)
        histogram = candidates_df.groupBy(prefix).count().collect()
        if target_rank is None:
            target_rank = math.floor(sum(size for _, size in histogram) * fraction)
        if target_rank == 0:
            return F.lit(False)
        bucket, size, target_rank = _find_rank_bucket(histogram, target_rank)
        candidates_df = candidates_df.filter(prefix == bucket)
        if size <= MAX_SORTED_DRAWS:
            break
    cutoff = candidates_df.orderBy("draw", "key").take(target_rank)[-1]
    return (draw < cutoff.draw) | ((draw == cutoff.draw) & (key <= cutoff.key))


def _find_rank_bucket(
    histogram: list[tuple[int, int]], place: int
) -> tuple[int, int, int]:
    """Return the bucket containing the 1-based rank ``place``, its size, and the rank within it."""
    for bucket, size in sorted(histogram):
        if place <= size:
            return bucket, size, place
        place -= size
    raise RuntimeError("The table lost rows while it was being labelled")
