"""Generate a synthetic training set for use until real exports are available."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.operators.synthetic import FRAUD_SHARE, generate_labelled_payments
from txnrisk.sources.csv_files import write_payments_csv

# About 120 MB of CSV.
ROWS_PER_FILE = 200_000


def generate_dataset(
    spark: SparkSession,
    size: int,
    output: str,
    fraud_share: float = FRAUD_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite a CSV directory with ``size`` synthetic payments and return them with their ids."""
    if size < 0:
        raise ValueError(f"The size must not be negative, but is {size}")
    keys_df = spark.range(size, numPartitions=size // ROWS_PER_FILE + 1).toDF("txn_id")
    return generate_for_keys(keys_df, output, fraud_share, seed)


def generate_for_keys(
    keys_df: DataFrame,
    output: str,
    fraud_share: float = FRAUD_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like ``generate_dataset``, but generate one payment per ``txn_id`` in ``keys_df``."""
    payments_df = generate_labelled_payments(keys_df, fraud_share, seed=seed)
    write_payments_csv(payments_df, output)
    return payments_df
