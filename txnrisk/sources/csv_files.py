"""Read and write the external CSV format: header ``Time,V1,...,V28,Amount,Class``, no ID column."""

import os.path
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import csv_text
from txnrisk.schemas import EXTERNAL_COLUMN_NAMES, LABEL, NUMBERED_CSV_LINE_SCHEMA
from txnrisk.sources import filesystem
from txnrisk.sources.scratch import broadcast_if_small, materialize
from txnrisk.sources.tables import repartition_small_table


def read_export_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read raw lines from the first existing path as ``schemas.NUMBERED_CSV_LINE_SCHEMA``.

    A path ending in ``.parquet`` is read as a table with that schema. Any other path is a CSV file,
    directory or glob pattern. For CSV input, ``line_id`` is a hash of the relative file path and
    line number, so seeded sampling is reproducible regardless of input splits or file location.
    """
    path = filesystem.find_first_existing_path(spark, paths)
    if _is_parquet_path(path):
        return repartition_small_table(
            spark.read.schema(NUMBERED_CSV_LINE_SCHEMA).parquet(path), path
        )

    # IDs are consecutive within a split; the line counts of preceding splits give its offset.
    lines = _read_text(spark, path)
    indexed_lines = materialize(
        lines.withColumn("slot", F.monotonically_increasing_id())
    )
    split_stats = indexed_lines.groupBy("source_file", "split").agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split")
    )
    offset = (cumulative_lines - F.col("lines") + 1 - F.col("first_slot")).alias(
        "shift"
    )
    path_bytes = F.octet_length("source_file")
    split_offsets = broadcast_if_small(
        split_stats.select("source_file", "split", offset), path_bytes
    )

    line_no = (F.col("slot") + F.col("shift")).alias("line_no")
    return indexed_lines.join(split_offsets, ["source_file", "split"]).select(
        F.xxhash64(_relative_source_file(split_offsets), line_no).alias("line_id"),
        "source_file",
        "line_text",
        line_no,
    )


def read_standard_lines(
    spark: SparkSession, paths: str | Sequence[str], numbered: bool = True
) -> DataFrame:
    """Read ``source_file`` and ``line_text`` for jobs that parse columns by position.

    Includes ``line_id`` if ``numbered`` is set. Raises ``ValueError`` if a CSV file has a
    nonstandard header, since reordered columns would be parsed incorrectly.
    """
    path = filesystem.find_first_existing_path(spark, paths)
    if not _is_parquet_path(path):
        lines = _read_text(spark, path).drop("split")
        if invalid_header := lines.filter(
            csv_text.is_nonstandard_header(F.col("line_text"))
        ).first():
            raise ValueError(
                f"{invalid_header.source_file} has other columns and must be read by header"
            )
        if not numbered:
            return lines
    return read_export_lines(spark, path).drop("line_no")


def read_payments_csv(
    spark: SparkSession, paths: str | Sequence[str], infer_types: bool = False
) -> DataFrame:
    """Read payments from CSV files, failing on a mismatched header or malformed line.

    With ``infer_types``, the files may have any columns in addition to ``Class``, at the cost of an
    extra scan. Use ``read_export_lines`` for exports that may contain malformed records.
    """
    reader = spark.read.options(header=True, mode="FAILFAST", enforceSchema=False)
    if infer_types:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(
            ", ".join(f"{name} double" for name in EXTERNAL_COLUMN_NAMES.values())
        )
    raw_df = reader.csv(filesystem.find_first_existing_path(spark, paths))
    internal_names = {
        external: internal for internal, external in EXTERNAL_COLUMN_NAMES.items()
    }
    renamed_df = raw_df.toDF(
        *(internal_names.get(name, name) for name in raw_df.columns)
    )
    return renamed_df.withColumn(LABEL, F.col(LABEL).try_cast("double").try_cast("int"))


def write_payments_csv(payments: DataFrame, path: str) -> None:
    """Overwrite a CSV directory with the given payments, writing a header in each file.

    Numbers keep full precision, nulls become empty fields, and NaN and infinities are spelled out.
    """
    export_df = payments.selectExpr(
        *(
            f"{internal} as {external}"
            for internal, external in EXTERNAL_COLUMN_NAMES.items()
        )
    )
    with filesystem.replacing(payments.sparkSession, path) as staging:
        export_df.write.csv(staging.path, header=True)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )


def _relative_source_file(df: DataFrame) -> Column:
    """Return ``source_file`` with the files' common parent directory removed."""
    min_path, max_path = df.agg(F.min("source_file"), F.max("source_file")).first()
    common_dir = os.path.commonprefix([min_path or "", max_path or ""]).rpartition("/")[
        0
    ]
    return F.substr("source_file", F.lit(len(common_dir) + 1))
