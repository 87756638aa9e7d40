"""Column expressions for validating and parsing the CSV lines of a payment export.

Fields are comma-separated and may be double-quoted; surrounding whitespace is ignored. A payment
line has 31 fields, each a decimal number, empty or ``NaN``. Spark's CSV parser is more permissive
(it reads ``1d`` or ``0x1p3`` as numbers and accepts unclosed quotes), so lines are validated here
before being passed to it.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.numbers import is_finite
from txnrisk.schemas import EXTERNAL_COLUMN_NAMES, PAYMENT_COLUMNS

FIELD_COUNT = len(PAYMENT_COLUMNS)

# Line categories.
BLANK = "blank"
HEADER = "header"
WRONG_WIDTH = "wrong_width"
BAD_NUMBER = "bad_number"
INCOMPLETE = "incomplete"
COMPLETE = "complete"

# Field type codes: one character each, so that a line's types form a compact string.
EMPTY_FIELD = "e"
INTEGER_FIELD = "i"
DOUBLE_FIELD = "d"
TEXT_FIELD = "t"

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_ANY_FIELD = r'(?:[^",]++|"[^"]*+")*+'


def _field_pattern(content: str) -> str:
    return rf'\s*+(?:"\s*+{content}\s*+"|{content})\s*+'


def _line_pattern(field: str) -> str:
    return rf"\A{field}(?:,{field}){{{FIELD_COUNT - 1}}}\z"


_PAYMENT_LINE = _line_pattern(_field_pattern(f"(?:{_NUMBER}|NaN)?+"))
_COMPLETE_LINE = _line_pattern(_field_pattern(_NUMBER))
_FULL_WIDTH_LINE = _line_pattern(_ANY_FIELD)
_HEADER_LINE = (
    r"\A" + ",".join(map(_field_pattern, EXTERNAL_COLUMN_NAMES.values())) + r"\z"
)
_SIMPLE_NUMERIC_LINE = rf'\A(?:{_NUMBER},)*+(?:{_NUMBER}|"{_NUMBER}")\r?\z'

# Fast path: nearly every line is a time, 29 plain decimals and a label. All of these are finite,
# and the decimals are already valid JSON. This pattern has few alternations, so it costs a third
# as much as the general ones and is checked first.
_PLAIN_NUMBER = r"\d{1,18}(?:\.\d+)?"
_PLAIN_FRACTION = r"-?+(?:\d|[1-9]\d{1,17})\.\d+"
_FAST_PATH_LINE = (
    rf"\A{_PLAIN_NUMBER},(?:{_PLAIN_FRACTION},){{{FIELD_COUNT - 2}}}+"
    rf'(?:{_PLAIN_NUMBER}|"{_PLAIN_NUMBER}")\r?\z'
)


def is_finite_line(line: Column) -> Column:
    """Check whether a line has 31 numbers, none of which overflows a double."""
    numbers = F.split(_strip_quotes_and_whitespace(line), ",").cast("array<double>")
    return line.rlike(_FAST_PATH_LINE) | F.when(
        line.rlike(_COMPLETE_LINE), F.forall(numbers, is_finite)
    ).otherwise(False)


def classify_line(line: Column) -> Column:
    """Return a line's category. A payment line is ``INCOMPLETE`` if a field is empty or ``NaN``.

    A line with an unclosed quote is classified as ``WRONG_WIDTH``.
    """
    return (
        F.when(line.rlike(_FAST_PATH_LINE) | line.rlike(_COMPLETE_LINE), COMPLETE)
        .when(line.rlike(_PAYMENT_LINE), INCOMPLETE)
        .when(line.rlike(r"\A\s*\z"), BLANK)
        .when(line.rlike(_HEADER_LINE), HEADER)
        .when(line.rlike(_FULL_WIDTH_LINE), BAD_NUMBER)
        .otherwise(WRONG_WIDTH)
    )


def parse_payment_fields(line: Column) -> Column:
    """Parse a payment line into a struct of 31 doubles; empty and ``NaN`` fields become null.

    The struct is null for any other line.
    """
    schema = ", ".join(f"{name} double" for name in PAYMENT_COLUMNS)
    options = {"nullValue": "NaN", "ignoreTrailingWhiteSpace": "true"}
    return F.when(line.rlike(_FAST_PATH_LINE), F.from_csv(line, schema, options)).when(
        line.rlike(_PAYMENT_LINE),
        F.from_csv(_strip_quotes_and_whitespace(line), schema, options),
    )


def to_json_floats(line: Column) -> Column:
    """Convert a payment line to an array of 31 JSON float strings; null for any other line.

    An empty field becomes ``NaN``, and a number that overflows a double becomes ``+/-1.0E999``.
    """
    fields = F.split(line, ",")
    fast_path_floats = F.concat(
        F.array(_to_json_float(F.substring_index(line, ",", 1))),
        F.slice(fields, 2, FIELD_COUNT - 2),
        F.array(parse_label_field(line).cast("string")),
    )
    return F.when(line.rlike(_FAST_PATH_LINE), fast_path_floats).when(
        line.rlike(_PAYMENT_LINE),
        F.transform(F.split(_strip_quotes_and_whitespace(line), ","), _to_json_float),
    )


def parse_label_field(line: Column) -> Column:
    """Parse the last field of a payment line as a double, without parsing the other 30."""
    return _strip_quotes_and_whitespace(F.substring_index(line, ",", -1)).try_cast(
        "double"
    )


def infer_field_types(line: Column) -> Column:
    """Return a string with one type code per field; null for headers or a wrong field count."""

    def infer_numeric_type(field_index: int) -> Column:
        has_decimal_point = F.substring_index(line, ",", field_index).contains(".")
        return F.when(has_decimal_point, DOUBLE_FIELD).otherwise(INTEGER_FIELD)

    double_codes = F.lit(DOUBLE_FIELD * (FIELD_COUNT - 2))
    fast_path_codes = F.concat(
        infer_numeric_type(1), double_codes, infer_numeric_type(-1)
    )
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_ANY_FIELD}),"))
    return F.when(line.rlike(_FAST_PATH_LINE), fast_path_codes).when(
        line.rlike(_FULL_WIDTH_LINE) & ~line.rlike(_HEADER_LINE),
        F.array_join(F.transform(fields, _infer_field_type), ""),
    )


def split_fields(line: Column) -> Column:
    """Split a line into any number of trimmed, unquoted values; null if a quote is unclosed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_ANY_FIELD}),"))
    return F.when(
        F.regexp_count(line, F.lit('"')) % 2 == 0, F.transform(fields, _unquote)
    )


def parse_numeric_fields(line: Column) -> Column:
    """Parse ``split_fields`` as doubles: NaN if empty or ``NaN``, infinity if non-numeric."""

    def parse_number(value: Column) -> Column:
        return (
            F.when(value.rlike(rf"\A{_NUMBER}\z"), value.try_cast("double"))
            .when(value.isin("", "NaN"), math.nan)
            .otherwise(math.inf)
        )

    fast_path_values = F.split(F.replace(line, F.lit('"'), F.lit("")), ",").cast(
        "array<double>"
    )
    fallback_values = F.transform(split_fields(line), parse_number)
    use_fast_path = line.rlike(_FAST_PATH_LINE) | line.rlike(_SIMPLE_NUMERIC_LINE)
    return F.when(use_fast_path, fast_path_values).otherwise(fallback_values)


def is_nonstandard_header(line: Column) -> Column:
    """Check for a header of 31 names, including the amount, that differs from the standard one."""
    has_amount = line.contains(EXTERNAL_COLUMN_NAMES["amount"])
    return (
        has_amount
        & line.rlike(_line_pattern(_field_pattern(r"[A-Za-z]\w*+")))
        & ~line.rlike(_HEADER_LINE)
    )


def _unquote(field: Column) -> Column:
    whitespace = F.lit(" \t\n\x0b\f\r")
    trimmed = F.btrim(field, whitespace)
    unquoted = F.replace(
        F.substring(trimmed, 2, F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = trimmed.rlike(r'\A(?:"[^"]*+")++\z')
    return F.when(is_quoted, F.btrim(unquoted, whitespace)).otherwise(trimmed)


def _infer_field_type(field: Column) -> Column:
    def matches(content: str) -> Column:
        return field.rlike(rf"\A{_field_pattern(content)}\z")

    return (
        F.when(field.rlike(rf"\A{_PLAIN_FRACTION}\z"), DOUBLE_FIELD)
        .when(matches(""), EMPTY_FIELD)
        .when(matches(r"[+-]?\d++"), INTEGER_FIELD)
        .when(matches(f"(?:{_NUMBER}|NaN)"), DOUBLE_FIELD)
        .otherwise(TEXT_FIELD)
    )


def _to_json_float(field: Column) -> Column:
    float_text = F.coalesce(field.try_cast("double").cast("string"), F.lit("NaN"))
    return F.replace(float_text, F.lit("Infinity"), F.lit("1.0E999"))


def _strip_quotes_and_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r'["\s]', "")
