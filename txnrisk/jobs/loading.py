"""Load CSV exports into a typed table.

Valid payments are written to ``<output>/transactions``. Rejected lines are written to
``<output>/quarantine`` with their source file, raw text and error. A rerun overwrites both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.exports import parse_payments_by_position
from txnrisk.operators.headers import parse_payments_by_header
from txnrisk.sources.csv_files import read_export_lines, read_standard_lines
from txnrisk.sources.scratch import short_lived
from txnrisk.sources.tables import overwrite_parquet


def load_exports(
    spark: SparkSession, inputs: str | Sequence[str], output: str
) -> DataFrame:
    """Load the first existing input using each file's header, and read back the written table."""
    with short_lived():
        return _write_valid_and_rejected(
            parse_payments_by_header(read_export_lines(spark, inputs)), output
        )


def load_by_position(
    spark: SparkSession, inputs: str | Sequence[str], output: str
) -> DataFrame:
    """Like ``load_exports``, but for files in the 31-column layout, with optional headers."""
    return _write_valid_and_rejected(
        parse_payments_by_position(read_standard_lines(spark, inputs, numbered=False)),
        output,
    )


def _write_valid_and_rejected(parsed_df: DataFrame, output: str) -> DataFrame:
    """Write both tables from a single input scan, caching raw text only for rejected lines."""
    is_rejected = F.col("problem").isNotNull()
    cached_df = parsed_df.withColumn(
        "line_text", F.when(is_rejected, F.col("line_text"))
    ).persist()
    valid_df = cached_df.filter(~is_rejected).drop("line_text", "problem")
    rejected_df = cached_df.filter(is_rejected).select(
        "source_file", "line_text", "problem"
    )
    try:
        overwrite_parquet(rejected_df, f"{output}/quarantine")
        return overwrite_parquet(valid_df, f"{output}/transactions")
    finally:
        cached_df.unpersist()
