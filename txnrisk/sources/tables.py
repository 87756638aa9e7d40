"""Input table readers and general-purpose Parquet I/O helpers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from txnrisk import schemas
from txnrisk.frames import create_small_df
from txnrisk.sources import filesystem

log = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    "card_txns": schemas.TRANSACTION_SCHEMA,
    "csv_lines": schemas.NUMBERED_CSV_LINE_SCHEMA,
    "txn_messages": schemas.MESSAGE_SCHEMA,
    "alert_log": schemas.ALERT_SCHEMA,
    "holdout_scores": schemas.HOLDOUT_SCORE_SCHEMA,
    "metric_reports": schemas.METRIC_REPORT_SCHEMA,
    "forest_nodes": schemas.FOREST_NODE_SCHEMA,
}

# Maximum input per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# By default, Spark ignores files over a week older than the newest, which could drop a backfill.
NO_FILE_AGE_LIMIT = "365000d"
# Spark's smallest input split, and the smaller task size still worthwhile for expensive work.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MIN_BYTES_PER_TASK = 256 * 1024


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS``, raising an error if it is missing.

    Set ``spread`` to apply ``repartition_small_table``.
    """
    path = filesystem.find_first_existing_path(spark, table_path(tables_dir, name))
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_small_table(df, path) if spread else df


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Stream a table listed in ``TABLE_SCHEMAS``, oldest file first. It need not exist yet."""
    path = table_path(tables_dir, name)
    df = stream_parquet(spark, path, TABLE_SCHEMAS[name])
    return repartition_small_table(df, path) if spread else df


def repartition_small_table(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table by its first column if it is too small for Spark to split across cores.

    This only speeds up expensive per-row work; results do not depend on the partitioning.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = filesystem.size_in_bytes(df.sparkSession, path)
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_partitions, df.columns[0])


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or no rows of the same schema if nothing has been written yet."""
    path = filesystem.current(spark, path)
    if not filesystem.exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: bool,
) -> DataFrame:
    """Stream a Parquet file or directory in micro-batches limited by size or file count."""
    if not filesystem.exists(spark, path):
        log.warning("Nothing has been written to %s yet", path)
    reader = spark.readStream.schema(schema).options(
        maxFileAge=NO_FILE_AGE_LIMIT, **options
    )
    if files_per_batch is None:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_directory(spark, path):
        return reader.parquet(path)
    # A literal path must be an existing directory; a glob can match a single file or nothing yet.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads the written data."""
    spark = df.sparkSession
    with filesystem.replacing(spark, path) as staging:
        df.write.parquet(staging.path)
    return spark.read.schema(df.schema).parquet(path)
