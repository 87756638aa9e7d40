"""Class balancing, train/test splitting and shuffling.

Random values are derived from each row's unique key, so results are deterministic. Sampling and
splitting are plain filters and need no shuffle.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED, random_bits, uniform
from txnrisk.schemas import FRAUD, LABEL, VALID

log = logging.getLogger(__name__)

TEST_SHARE = 0.2

# Values of the ``side`` column.
TRAIN = "train"
TEST = "test"
DROPPED = "dropped"


class EmptyClassError(ValueError):
    """Raised when data to balance or train on has no fraud rows or no valid rows."""


@dataclass(frozen=True)
class ClassCounts:
    """Fraud and valid row counts for a table."""

    fraud_rows: int
    valid_rows: int

    @property
    def total(self) -> int:
        """Total row count across both classes."""
        return self.fraud_rows + self.valid_rows

    @property
    def prevalence(self) -> float:
        """Fraud rate, or 0 if there are no rows."""
        return self.fraud_rows / self.total if self.total else 0.0

    @property
    def keep_rate(self) -> float:
        """Fraction of valid rows retained by undersampling."""
        self.require_both()
        return min(1.0, self.fraud_rows / self.valid_rows)

    @property
    def balanced_total(self) -> int:
        """Expected row count after undersampling."""
        return self.fraud_rows + min(self.fraud_rows, self.valid_rows)

    def require_both(self) -> None:
        """Raise ``EmptyClassError`` unless both classes are present."""
        if not (self.fraud_rows and self.valid_rows):
            raise EmptyClassError(f"Both classes are needed, but there are {self}")

    def __add__(self, other: "ClassCounts") -> "ClassCounts":
        return ClassCounts(
            self.fraud_rows + other.fraud_rows, self.valid_rows + other.valid_rows
        )

    def __str__(self) -> str:
        return f"{self.fraud_rows} fraud and {self.valid_rows} valid rows"


@dataclass(frozen=True)
class Sampler:
    """Seeded, deterministic sampling of rows uniquely identified by ``key``."""

    key: str = "txn_id"
    seed: int = DEFAULT_SEED

    def in_sample(self, fraction: float) -> Column:
        """Return a predicate that samples each row independently with probability ``fraction``."""
        return uniform(self.key, "sample", self.seed) < _validate_fraction(fraction)

    def in_test(self, fraction: float = TEST_SHARE) -> Column:
        """Return a predicate for the test set of an unstratified split."""
        return uniform(self.key, "split", self.seed) < _validate_fraction(fraction)

    def in_balanced(self, keep_rate: float) -> Column:
        """Return a predicate that selects all fraud rows and a sample of valid rows."""
        return is_fraud() | (is_valid() & self.in_sample(keep_rate))

    def fold_no(self, num_folds: int) -> Column:
        """Assign each row a uniformly random fold from 1 to ``num_folds``."""
        return (uniform(self.key, "fold", self.seed) * num_folds).cast("int") + 1

    def shuffled_order(self) -> list[Column]:
        """Return sort keys that put the rows in a random order without ties."""
        return [random_bits(self.key, "shuffle", self.seed), F.col(self.key)]

    def shuffle(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Globally sort the rows by ``shuffled_order`` with a single scan.

        ``orderBy`` needs a second scan to sample range boundaries. The random draws are uniform
        regardless of the key distribution, so equal-width ranges are already roughly balanced.
        """
        draw, key = self.shuffled_order()
        # The upper 32 bits are exact as a double, so no draw is rounded past the last bucket.
        bucket = F.width_bucket(
            F.shiftright(draw, 32), F.lit(-(2**31)), F.lit(2**31), num_partitions
        )
        partitioned_df = df.repartitionById(num_partitions, bucket.cast("int") - 1)
        return partitioned_df.sortWithinPartitions(draw, key)

    def undersample(self, df: DataFrame) -> DataFrame:
        """Keep all fraud rows and about as many valid rows; drop rows with any other label."""
        input_counts = count_classes(df)
        balanced_df = df.filter(self.in_balanced(input_counts.keep_rate))
        log.info("Undersampled %s to %s", input_counts, count_classes(balanced_df))
        return balanced_df

    def split(self, df: DataFrame, test_fraction: float = TEST_SHARE) -> DataFrame:
        """Add a ``side`` column that assigns each row to train or test."""
        return df.withColumn(
            "side", F.when(self.in_test(test_fraction), TEST).otherwise(TRAIN)
        )

    def balance_then_split(
        self,
        df: DataFrame,
        test_fraction: float = TEST_SHARE,
        counts: ClassCounts | None = None,
    ) -> DataFrame:
        """Undersample labelled rows, then split them, setting ``side`` to train, test or dropped.

        The test set is also balanced, which inflates precision. Passing precomputed ``counts``
        saves a scan.
        """
        is_sampled = self.in_balanced((counts or count_classes(df)).keep_rate)
        side = (
            F.when(~is_sampled, DROPPED)
            .when(self.in_test(test_fraction), TEST)
            .otherwise(TRAIN)
        )
        return df.filter(is_labelled()).withColumn("side", side)

    def split_then_balance(
        self, df: DataFrame, test_fraction: float = TEST_SHARE
    ) -> DataFrame:
        """Split labelled rows, then undersample, setting ``side`` to train, test or dropped.

        Only the training set is undersampled, so the test set keeps the true fraud rate.
        """
        in_test = self.in_test(test_fraction)
        is_sampled = self.in_balanced(count_classes(df.filter(~in_test)).keep_rate)
        side = F.when(in_test, TEST).when(is_sampled, TRAIN).otherwise(DROPPED)
        return df.filter(is_labelled()).withColumn("side", side)


DEFAULT_SAMPLER = Sampler()


def is_fraud(label_col: str = LABEL) -> Column:
    """Return a predicate for rows labelled as fraud."""
    return F.col(label_col) == FRAUD


def is_valid(label_col: str = LABEL) -> Column:
    """Return a predicate for rows labelled as valid."""
    return F.col(label_col) == VALID


def is_labelled(label_col: str = LABEL) -> Column:
    """Return a predicate for rows labelled as either fraud or valid."""
    return F.col(label_col).isin(VALID, FRAUD)


def class_count_aggregates() -> list[Column]:
    """Return count aggregates aliased to the field names of ``ClassCounts``."""
    return [
        F.count_if(is_fraud()).alias("fraud_rows"),
        F.count_if(is_valid()).alias("valid_rows"),
    ]


def count_classes(df: DataFrame) -> ClassCounts:
    """Count both classes in one pass."""
    return ClassCounts(*df.agg(*class_count_aggregates()).first())


def class_balance(df: DataFrame, group_col: str = "source_file") -> DataFrame:
    """Compute class counts, fraud rate and undersampling rate per file and overall (``*``)."""
    file_df = df.groupBy(group_col).agg(
        *class_count_aggregates(), F.count("*").alias("all_rows")
    )
    total_df = file_df.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in file_df.columns[1:])
    )
    rollup_df = file_df.withColumn("scope", F.lit("file")).unionByName(
        total_df.withColumns({"scope": F.lit("all"), group_col: F.lit("*")})
    )
    fraud = F.col("fraud_rows")
    valid = F.col("valid_rows")
    return rollup_df.select(
        "scope",
        group_col,
        fraud,
        valid,
        (F.col("all_rows") - fraud - valid).alias("other_rows"),
        F.try_divide(fraud, fraud + valid).alias("fraud_share"),
        F.when((fraud > 0) & (valid > 0), F.least(F.lit(1.0), fraud / valid)).alias(
            "keep_rate"
        ),
    )


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie from 0 to 1, not {fraction}")
    return fraction
