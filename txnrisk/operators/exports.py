"""Parse raw CSV export lines into typed payments and report on malformed lines.

Every function takes a DataFrame with ``line_id, source_file, line_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import with_columns_evaluated_once
from txnrisk.functions import csv_text
from txnrisk.functions.numbers import nested_literal
from txnrisk.schemas import EXTERNAL_COLUMN_NAMES, FRAUD, LABEL, VALID


def parse_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that parse as payments and add the 31 payment columns as doubles."""
    parsed = with_columns_evaluated_once(
        lines, csv_text.parse_payment_fields(F.col("line_text")).alias("fields")
    )
    return parsed.filter("fields is not null").select(
        *lines.columns, F.inline(F.array("fields"))
    )


def with_training_label(lines: DataFrame) -> DataFrame:
    """Add the label column, set to null for lines that are unusable for training.

    A usable line has 30 finite features and a label of 0 or 1. The check does not parse features.
    """
    line = F.col("line_text")
    label = csv_text.parse_label_field(line)
    is_usable = label.isin(VALID, FRAUD) & csv_text.is_finite_line(line)
    return with_columns_evaluated_once(lines, F.when(is_usable, label).alias(LABEL))


def training_candidates(lines: DataFrame) -> DataFrame:
    """Parse lines like ``parse_lines``, but read the label directly from the end of the raw line.

    This lets filters on the label and line id, such as undersampling, be pushed down below the
    parser, so only the few retained lines are parsed.
    """
    return parse_lines(lines).withColumn(
        LABEL, csv_text.parse_label_field(F.col("line_text"))
    )


def parse_payments_by_position(lines: DataFrame) -> DataFrame:
    """Parse payments by position, skipping headers and blank lines. Errors go in ``problem``."""
    line = F.col("line_text")
    parsed = with_columns_evaluated_once(
        lines, csv_text.parse_payment_fields(line).alias("fields")
    )
    parse_error = F.when(F.isnull("fields"), csv_text.classify_line(line)).alias(
        "problem"
    )
    return (
        with_columns_evaluated_once(parsed, parse_error)
        .filter(
            F.isnull("problem")
            | ~F.col("problem").isin(csv_text.BLANK, csv_text.HEADER)
        )
        .select("source_file", "line_text", "problem", "fields.*")
        .withColumn(LABEL, F.col(LABEL).try_cast("int"))
    )


def load_report(lines: DataFrame) -> DataFrame:
    """Count each file's loaded lines, loaded but incomplete lines, and skipped lines by reason."""

    def count_lines(*line_types: str) -> Column:
        return F.count_if(F.col("kind").isin(*line_types))

    classified = lines.select(
        "source_file", csv_text.classify_line(F.col("line_text")).alias("kind")
    )
    return classified.groupBy("source_file").agg(
        F.count("*").alias("total_lines"),
        count_lines(csv_text.BLANK).alias("blank_lines"),
        count_lines(csv_text.HEADER).alias("header_lines"),
        count_lines(csv_text.WRONG_WIDTH).alias("wrong_width_lines"),
        count_lines(csv_text.BAD_NUMBER).alias("bad_number_lines"),
        count_lines(csv_text.COMPLETE, csv_text.INCOMPLETE).alias("loaded_lines"),
        count_lines(csv_text.INCOMPLETE).alias("incomplete_lines"),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (integer, double or string) for each column of each file.

    Lines are first aggregated by their pattern of field types. Each file has few distinct
    patterns, so only those, rather than every line, are exploded into 31 rows each.
    """
    pattern_counts = (
        with_columns_evaluated_once(
            lines, csv_text.infer_field_types(F.col("line_text")).alias("kinds")
        )
        .filter(F.col("kinds").isNotNull())
        .groupBy("source_file", "kinds")
        .count()
    )
    names = nested_literal(list(EXTERNAL_COLUMN_NAMES.values()), "array<string>")
    fields = pattern_counts.select(
        "*", F.posexplode(names).alias("place", "column_name")
    )

    def count_values(field_type: str) -> Column:
        matches_type = F.substring("kinds", F.col("place") + 1, 1) == field_type
        return F.sum(F.when(matches_type, F.col("count")).otherwise(0))

    inferred_type = (
        F.when(count_values(csv_text.TEXT_FIELD) > 0, "string")
        .when(count_values(csv_text.DOUBLE_FIELD) > 0, "double")
        .when(count_values(csv_text.INTEGER_FIELD) > 0, "integer")
        .otherwise("string")
    )
    return fields.groupBy("source_file", "column_name").agg(
        inferred_type.alias("inferred_type"),
        count_values(csv_text.EMPTY_FIELD).alias("empty_values"),
        count_values(csv_text.TEXT_FIELD).alias("text_values"),
    )
