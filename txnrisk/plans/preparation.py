"""Prepare and profile the payment history for training."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.generating import generate_for_keys
from txnrisk.operators import drift, features, sampling, synthetic
from txnrisk.operators.messages import decode_messages
from txnrisk.operators.sampling import DEFAULT_SAMPLER
from txnrisk.schemas import LABEL
from txnrisk.sources.scratch import resolve_output_dir
from txnrisk.sources.tables import read_table


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows by class per export and overall, with the sampling rate that balances them."""
    return sampling.class_balance(_read_history(spark, tables))


def undersample_valid_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Keep all fraud rows and sample about as many valid rows to correct class imbalance."""
    return DEFAULT_SAMPLER.undersample(_read_history(spark, tables))


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign payments to a deterministic 80/20 train/test split."""
    return DEFAULT_SAMPLER.split(_read_history(spark, tables)).select(
        "txn_id", LABEL, "side"
    )


def split_then_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Balance only the training set, so the test set keeps the true fraud rate."""
    split_df = DEFAULT_SAMPLER.split_then_balance(_read_history(spark, tables))
    return split_df.select("txn_id", LABEL, "side")


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build each payment's feature vector, or report the invalid values that prevent it."""
    assembled = features.assemble_features(_read_history(spark, tables))
    return assembled.select("txn_id", LABEL, "features", "bad_values", "first_bad")


def label_exact_share(
    spark: SparkSession, tables: str, share: float = 0.02
) -> DataFrame:
    """Randomly label an exact fraction of payments for synthetic fraud injection."""
    labelled = synthetic.label_exact_fraction(
        _read_history(spark, tables), share, label="new_label"
    )
    return labelled.select("txn_id", "new_label")


def inject_fraud_pattern(spark: SparkSession, tables: str) -> DataFrame:
    """Inject a known anomaly into the fraud rows as a sanity check for detectors."""
    injected = synthetic.inject_fraud_pattern(_read_history(spark, tables))
    shifted_features = synthetic.DEFAULT_FRAUD_PATTERN.shifts
    return injected.select("txn_id", LABEL, *shifted_features, "amount", "added_amount")


def build_labelled_dataset(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a fully synthetic CSV dataset with the history's row count and a 1.5% fraud rate."""
    keys = _read_history(spark, tables, spread=True)
    return generate_for_keys(keys, f"{resolve_output_dir(spark, output)}/dataset")


def feature_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics per feature and class to identify discriminative features."""
    return features.profile_by_class(_read_history(spark, tables))


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Correlate features with each other and the label to find predictive and redundant ones."""
    return features.correlations(_read_history(spark, tables, spread=True))


def feature_bin_edges_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the edges of 32 approximate quantile bins per feature as candidate tree splits."""
    return features.bin_edges(_read_history(spark, tables, spread=True))


def frequent_amounts_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find amounts with a frequency of at least 1% in a class, such as card-testing charges."""
    return features.frequent_amounts(_read_history(spark, tables))


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure feature drift between the history and live messages as a retraining signal."""
    live_payments = decode_messages(
        read_table(spark, tables, "txn_messages", spread=True)
    )
    return drift.feature_drift(_read_history(spark, tables, spread=True), live_payments)


def _read_history(spark: SparkSession, tables: str, spread: bool = False) -> DataFrame:
    return read_table(spark, tables, "card_txns", spread)
