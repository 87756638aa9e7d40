"""Header-based parsing of CSV exports whose column order and count vary between files.

The input DataFrame has ``schemas.NUMBERED_CSV_LINE_SCHEMA``. A file's header is its first line.
Files with duplicate column names are always rejected; each job defines which other headers it
accepts.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import with_columns_evaluated_once
from txnrisk.functions import csv_text
from txnrisk.functions.numbers import nested_literal
from txnrisk.schemas import EXTERNAL_COLUMN_NAMES, FEATURES, LABEL
from txnrisk.sources.scratch import broadcast_if_small

REJECTED_FILE = "refused_file"
MAX_COMMON_COLUMNS = 10_000

_INTERNAL_NAMES = {
    external: internal for internal, external in EXTERNAL_COLUMN_NAMES.items()
}
_LINE_COLUMNS = ("line_id", "source_file", "line_text")


def read_headers(lines: DataFrame, any_of: Sequence[str]) -> DataFrame:
    """Return each file's ``header_id`` and column ``names``.

    ``names`` is null if the header has duplicates or contains none of ``any_of``.
    """
    first_line = F.min(F.struct("line_no", "line_id", "line_text")).alias("first")
    names = F.col("names")
    is_accepted = F.arrays_overlap(
        names, nested_literal(list(any_of), "array<string>")
    ) & (F.size(F.array_distinct(names)) == F.size(names))
    headers = (
        lines.groupBy("source_file")
        .agg(first_line)
        .withColumn("names", csv_text.split_fields(F.col("first.line_text")))
        .select(
            "source_file", "first.line_id", F.when(is_accepted, names).alias("names")
        )
        .withColumnRenamed("line_id", "header_id")
    )
    estimated_row_bytes = F.octet_length(F.concat_ws(" " * 16, "source_file", names))
    return broadcast_if_small(headers, estimated_row_bytes)


def find_common_columns(
    headers: DataFrame, max_columns: int = MAX_COMMON_COLUMNS
) -> list[str]:
    """Return the column names common to all accepted headers, in the first file's order."""
    accepted = headers.filter(F.col("names").isNotNull())
    common_columns = (
        accepted.select("source_file", F.posexplode("names").alias("place", "name"))
        .groupBy("name")
        .agg(
            F.count("*").alias("files"), F.min_by("place", "source_file").alias("place")
        )
        .filter(F.col("files") == accepted.count())
        .orderBy("place")
        .take(max_columns + 1)
    )
    if len(common_columns) > max_columns:
        raise ValueError(f"The files share more than {max_columns} columns")
    return [row.name for row in common_columns]


def column_names(names: Sequence[str]) -> dict[str, str]:
    """Map each header name to its internal column name, or to a unique sanitized fallback."""
    return {
        name: _INTERNAL_NAMES.get(name) or f"x{i}_{re.sub('[^A-Za-z0-9]', '', name)}"
        for i, name in enumerate(names)
    }


def read_by_header(
    lines: DataFrame, headers: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Parse the non-blank data lines, adding a column for each requested header name.

    A value is NaN if it is empty, ``NaN`` or absent from the header. Any other value that is not a
    finite number becomes infinite and invalidates the line. ``problem`` is null for valid lines.
    The ``names`` and ``numbers`` columns hold the full header and the full parsed line.
    """
    column_mapping = column_names(names)
    requested_names = nested_literal(list(names), "array<string>")
    positions = F.transform(
        requested_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    text = F.col("line_text")
    data_lines = (
        lines.select(*_LINE_COLUMNS)
        .join(headers.withColumn("places", positions), "source_file")
        .filter((F.col("line_id") != F.col("header_id")) & text.rlike(r"\S"))
    )
    parsed = with_columns_evaluated_once(
        data_lines, csv_text.parse_numeric_fields(text).alias("numbers")
    )
    values_sql = ", ".join(
        f"nvl(get(numbers, places[{i}]), double('NaN'))" for i in range(len(names))
    )
    extracted = with_columns_evaluated_once(
        parsed, F.expr(f"cast(array({values_sql}) as array<double>) as values")
    )
    parse_error = (
        F.when(F.col("names").isNull(), REJECTED_FILE)
        .when(
            ~F.array_size("numbers").eqNullSafe(F.array_size("names")),
            csv_text.WRONG_WIDTH,
        )
        .when(_contains_infinity("values"), csv_text.BAD_NUMBER)
    )
    return extracted.withColumn("problem", parse_error).selectExpr(
        *_LINE_COLUMNS,
        "names",
        "numbers",
        "problem",
        *(
            f"values[{i}] as {column}"
            for i, column in enumerate(column_mapping.values())
        ),
    )


def parse_payments_by_header(lines: DataFrame) -> DataFrame:
    """Parse payments by header, with errors in ``problem`` and unknown columns in ``extra_fields``."""
    known_names = list(EXTERNAL_COLUMN_NAMES.values())
    parsed = read_by_header(lines, read_headers(lines, known_names), known_names)
    known_names_array = nested_literal(known_names, "array<string>")

    def format_extra_field(name: Column, value: Column) -> Column:
        return F.when(
            ~F.array_contains(known_names_array, name),
            F.concat(name, F.lit("="), value),
        )

    extra_entries = F.array_compact(
        F.zip_with(
            "names", csv_text.split_fields(F.col("line_text")), format_extra_field
        )
    )
    has_extras = F.size(F.array_except("names", known_names_array)) > 0
    extra_fields = F.when(has_extras, extra_entries).otherwise(
        nested_literal([], "array<string>")
    )
    return parsed.withColumn("extra_fields", extra_fields).selectExpr(
        *_LINE_COLUMNS,
        "problem",
        *(f"nanvl({name}, null) as {name}" for name in FEATURES),
        f"try_cast(nanvl({LABEL}, null) as int) as {LABEL}",
        "extra_fields",
    )


def encode_by_header(lines: DataFrame) -> DataFrame:
    """Return ``line_id`` and a JSON ``payload`` per all-numeric line in files with an amount column."""
    json_keys = F.transform(
        "names", lambda name: F.btrim(F.to_json(F.array(name)), F.lit("[]"))
    )
    headers = read_headers(lines, [EXTERNAL_COLUMN_NAMES["amount"]]).withColumn(
        "names", json_keys
    )
    members = F.zip_with(
        "names", "numbers", lambda name, value: F.concat_ws(": ", name, value)
    )
    payload = F.concat(F.lit("{"), F.array_join(members, ", "), F.lit("}"))
    is_usable = F.col("problem").isNull() & ~_contains_infinity("numbers")
    usable_lines = read_by_header(lines, headers, []).filter(is_usable)
    return usable_lines.select("line_id", payload.alias("payload"))


def _contains_infinity(array_col: str) -> Column:
    return F.expr(
        f"arrays_overlap(`{array_col}`, array(double('Infinity'), double('-Infinity')))"
    )
