"""Ingest and export payments as CSV files and topic messages."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.loading import load_by_position, load_exports
from txnrisk.jobs.publishing import publish_by_position
from txnrisk.operators import exports, messages
from txnrisk.sources.csv_files import read_payments_csv, write_payments_csv
from txnrisk.sources.scratch import resolve_output_dir
from txnrisk.sources.tables import read_table, overwrite_parquet, table_path
from txnrisk.sources.topics import FileTopic


def load_csv_transactions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into a typed table and quarantine malformed lines."""
    return load_by_position(
        spark, table_path(tables, "csv_lines"), resolve_output_dir(spark, output)
    )


def load_csv_by_header(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load CSV exports by header name, allowing column order and count to vary per file."""
    return load_exports(
        spark, table_path(tables, "csv_lines"), resolve_output_dir(spark, output)
    )


def csv_load_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count each export's lines by parse status to identify senders of malformed files."""
    return exports.load_report(_read_input(spark, tables, "csv_lines"))


def infer_csv_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer column types per export to find numeric columns that contain text values."""
    return exports.infer_types(_read_input(spark, tables, "csv_lines"))


def export_transactions_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the payment history in the CSV exchange format at full precision and read it back."""
    path = f"{resolve_output_dir(spark, output)}/export"
    write_payments_csv(_read_input(spark, tables, "card_txns"), path)
    return read_payments_csv(spark, path)


def publish_csv_as_messages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish CSV rows to a file-based topic as JSON in random order and return the messages."""
    topic = FileTopic(spark, f"{resolve_output_dir(spark, output)}/topic")
    return publish_by_position(spark, table_path(tables, "csv_lines"), topic)


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Decode archived messages into typed payments so models can train on live traffic."""
    return messages.decode_messages(_read_input(spark, tables, "txn_messages"))


def message_rejects(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine unscorable messages with their raw payloads and return the rejection reasons."""
    rejects = messages.rejects(
        messages.parse_messages(_read_input(spark, tables, "txn_messages"))
    )
    return overwrite_parquet(
        rejects, f"{resolve_output_dir(spark, output)}/quarantine"
    ).drop("payload")


def _read_input(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name, spread=True)
