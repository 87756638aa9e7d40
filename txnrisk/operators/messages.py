"""Serialize and deserialize payments as JSON messages, for both batch and streaming DataFrames.

A message's ``payload`` is a single flat UTF-8 JSON object keyed by the external column names. All
values are floats, including the label, and a missing number is an unquoted ``NaN``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import with_columns_evaluated_once
from txnrisk.functions import csv_text, json_text
from txnrisk.functions.numbers import (
    all_finite,
    count_not_finite,
    finite_or_null_sql,
    first_not_finite,
)
from txnrisk.schemas import EXTERNAL_COLUMN_NAMES, FEATURES, LABEL, PAYMENT_COLUMNS

# Rejection reasons, in validation order.
EMPTY = "empty"
NOT_UTF8 = "not_utf8"
NOT_OBJECT = "not_object"
NOT_NUMBER = "not_number"
INCOMPLETE = "incomplete"


def encode_lines(lines: DataFrame) -> DataFrame:
    """Keep the payment lines of CSV exports and serialize each to a JSON ``payload``.

    The JSON is built by concatenation because ``to_json`` would quote NaN.
    """
    formatted = with_columns_evaluated_once(
        lines, csv_text.to_json_floats(F.col("line_text")).alias("numbers")
    )
    members_sql = ", ', ', ".join(
        f"'\"{key}\": ', numbers[{i}]"
        for i, key in enumerate(EXTERNAL_COLUMN_NAMES.values())
    )
    payload_sql = f"concat('{{', {members_sql}, '}}') as payload"
    return formatted.filter("numbers is not null").selectExpr(
        *lines.columns, payload_sql
    )


def parse_messages(
    messages: DataFrame,
    required: Sequence[str] = FEATURES,
    optional: Sequence[str] = (LABEL,),
) -> DataFrame:
    """Parse the given payment columns as doubles, reporting errors in ``reason`` and ``bad_field``.

    ``reason`` is null if the payload is a single JSON object with a finite unquoted number for each
    required key. Parsed values are undefined if the payload is empty, not UTF-8 or not an object.

    Flat numeric objects take a fast path and are parsed once. Only other messages incur the cost
    of strict validation.
    """
    text = F.col("payload").cast("string")
    key_by_column = {
        name: EXTERNAL_COLUMN_NAMES[name] for name in (*required, *optional)
    }
    schema = (
        "".join(f"{key} double, " for key in key_by_column.values())
        + f"{json_text.CORRUPT_RECORD_FIELD} string"
    )
    parsed = messages.withColumn(
        "_json", json_text.parse_json(text, schema)
    ).selectExpr(
        "*", *(f"_json.{key} as {name}" for name, key in key_by_column.items())
    )
    is_complete = all_finite(required)
    use_fast_path = (
        F.col("_json")[json_text.CORRUPT_RECORD_FIELD].isNull()
        & json_text.ends_at_first_brace(F.col("payload"))
        & (is_complete | ~json_text.may_quote_non_finite(text))
    )
    required_keys = [key_by_column[name] for name in required]
    error = F.coalesce(
        F.when(use_fast_path, None).otherwise(_first_format_error(text, required_keys)),
        F.when(
            ~is_complete,
            _error_struct(INCOMPLETE, first_not_finite(required, required_keys)),
        ),
    )
    validated = with_columns_evaluated_once(
        parsed, *key_by_column, error.alias("_fault")
    )
    return validated.selectExpr(*messages.columns, *key_by_column, "_fault.*")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages that are JSON objects into payments, replacing invalid values with null.

    ``null_fields`` counts the nulls among the 31 payment columns.
    """
    json_objects = parse_messages(messages).filter(
        F.col("reason").isNull() | F.col("reason").isin(NOT_NUMBER, INCOMPLETE)
    )
    payments = json_objects.selectExpr(
        "message_id",
        "sent_at",
        *(f"{finite_or_null_sql(name)} as {name}" for name in FEATURES),
        f"try_cast({finite_or_null_sql(LABEL)} as int) as {LABEL}",
    )
    null_count = count_not_finite(PAYMENT_COLUMNS).alias("null_fields")
    return with_columns_evaluated_once(payments, *PAYMENT_COLUMNS, null_count)


def rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw payloads, as ``schemas.REJECT_SCHEMA``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "message_id",
        "sent_at",
        "reason",
        "bad_field",
        F.zeroifnull(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        "payload",
    )


def _error_struct(reason: str, field: Column | None = None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(field).cast("string").alias("bad_field")
    )


def _first_format_error(text: Column, keys: Sequence[str]) -> Column:
    """Return a message's first format error, or null if none. Missing values are not checked."""
    non_numeric_key = json_text.first_non_numeric_key("string(payload)", "_json", keys)
    return (
        F.when(F.zeroifnull(F.octet_length(text)) == 0, _error_struct(EMPTY))
        .when(~F.is_valid_utf8(text), _error_struct(NOT_UTF8))
        .when(~json_text.is_json_object(text), _error_struct(NOT_OBJECT))
        .when(non_numeric_key.isNotNull(), _error_struct(NOT_NUMBER, non_numeric_key))
    )
