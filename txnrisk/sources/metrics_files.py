"""Read and write metrics reports: one JSON record per model, with a nested confusion matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.metrics import CONFUSION_CELLS
from txnrisk.schemas import METRIC_REPORT_SCHEMA, METRIC_KEYS, build_metrics_schema
from txnrisk.sources import filesystem
from txnrisk.sources.tables import read_parquet_or_empty


def write_metrics(metrics: DataFrame, path: str, keys: Sequence[str] = ()) -> None:
    """Overwrite a JSON Lines report. ``keys`` are extra columns to include, such as ``run_id``."""
    report_df = metrics.select(
        *keys,
        "model_name",
        *(F.col(name).alias(key) for name, key in METRIC_KEYS.items()),
        F.struct(*(F.col(cell).alias(cell.upper()) for cell in CONFUSION_CELLS)).alias(
            "confusion_matrix"
        ),
    )
    with filesystem.replacing(metrics.sparkSession, path) as staging:
        report_df.write.json(staging.path, ignoreNullFields=False)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read and flatten a report written by ``write_metrics``. ``run_id`` is null if absent."""
    schema = f"run_id bigint, {build_metrics_schema(count_type='bigint')}"
    return spark.read.json(
        filesystem.current(spark, path), schema, mode="FAILFAST"
    ).select(
        "run_id",
        "model_name",
        *(
            F.col("confusion_matrix")[cell.upper()].alias(cell)
            for cell in CONFUSION_CELLS
        ),
        *(F.col(key).alias(name) for name, key in METRIC_KEYS.items()),
    )


def read_report_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read raw metrics reports as ``report_id, report_name, report_text``, one row per report.

    A path ending in ``.parquet`` is read as a table of reports. Any other path is a ``.json`` file
    or a directory of them, and ``report_id`` is a hash of the file path. JSON Lines part files from
    ``write_metrics`` are converted to JSON arrays, the format expected of every ``report_text``.
    Returns an empty DataFrame if the path is missing.
    """
    is_parquet = path.rstrip("/").endswith(".parquet")
    path = filesystem.current(spark, path)
    if is_parquet or not filesystem.exists(spark, path):
        reports_df = read_parquet_or_empty(spark, path, METRIC_REPORT_SCHEMA)
        return reports_df.selectExpr(
            "report_id", "string(report_id) as report_name", "report_text"
        )
    text = F.col("value")
    json_array = F.concat(
        F.lit("["), F.regexp_replace(text, r"\n(?=\{)", ","), F.lit("]")
    )
    is_part_file = F.col("_metadata.file_name").startswith("part-")
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("report_id"),
        F.col("_metadata.file_path").alias("report_name"),
        F.when(is_part_file, json_array).otherwise(text).alias("report_text"),
    )
