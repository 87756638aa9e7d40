"""Strict JSON validation on top of ``from_json``.

The accepted dialect is standard JSON plus the unquoted ``NaN`` and ``Infinity`` that Python
producers emit. On its own, ``from_json`` also accepts single quotes, ignores trailing content after
the first value and parses the string ``"NaN"`` as a number.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string field with this name is populated on any parse error, including a type mismatch.
CORRUPT_RECORD_FIELD = "_unparsed"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}


def parse_json(text: Column, schema: str) -> Column:
    """Parse the first JSON value in a string. A type mismatch nulls only the affected field."""
    return F.from_json(text, schema, _PARSER_OPTIONS)


def ends_at_first_brace(payload: Column) -> Column:
    """Check whether a payload is valid UTF-8 and its only closing brace is the last byte.

    If ``parse_json`` reads an object from such a payload without error, it has no trailing content.
    """
    body = F.substring(payload, 1, F.octet_length(payload) - 1).cast("string")
    return payload.endswith("}") & ~body.contains("}") & F.is_valid_utf8(body)


def may_quote_non_finite(text: Column) -> Column:
    """Check whether the text may contain a string that ``parse_json`` reads as NaN or infinity."""
    return text.rlike(r'"[+-]?(?:NaN|INF|Infinity)"|\\u')


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object; never null."""
    return _is_single_json_value(text, "{", "struct<>")


def is_json_array_of_objects(text: Column) -> Column:
    """Check whether the text is one complete JSON array containing only objects; never null."""
    schema = "array<struct<>>"
    return _is_single_json_value(text, "[", schema) & F.forall(
        parse_json(text, schema), F.isnotnull
    )


def first_non_numeric_key(
    text_sql: str, numbers_sql: str, keys: Sequence[str]
) -> Column:
    """Return the first of ``keys`` whose JSON value is a string, boolean, array or object.

    Only these keys are parsed, so other fields cannot affect the result. A value counts as numeric
    if it is present in ``numbers_sql`` (the struct of parsed doubles), its text also casts to a
    number, and it was not quoted.
    """
    options_sql = ", ".join(
        f"'{name}', '{value}'" for name, value in _PARSER_OPTIONS.items()
    )
    parse_exprs = ", ".join(
        f"from_json({text_sql}, '{', '.join(f'{key} {dtype}' for key in keys)}', map({options_sql})) "
        f"as as_{dtype}"
        for dtype in ("string", "variant")
    )
    when_clauses = " ".join(
        f"when read.as_string.{key} is not null and ({numbers_sql}.{key} is null "
        f"or try_cast(btrim(read.as_string.{key}, '\"') as double) is null "
        f"or schema_of_variant(read.as_variant.{key}) = 'STRING') then '{key}'"
        for key in keys
    )
    return F.expr(
        f"transform(array(struct({parse_exprs})), read -> case {when_clauses} end)[0]"
    )


def _is_single_json_value(text: Column, opening_char: str, schema: str) -> Column:
    """Check for a single JSON value by wrapping the text in an array, which forces a full parse.

    Text that closes the array itself yields the same array size with both suffixes, so it fails.
    """

    def get_array_size(suffix: str) -> Column:
        wrapped = F.concat(F.lit("["), text, F.lit(suffix))
        return F.array_size(parse_json(wrapped, f"array<{schema}>"))

    has_valid_start = text.rlike(rf"\A\s*\{opening_char}")
    return F.coalesce(
        has_valid_start & (get_array_size("]") == 1) & (get_array_size(",null]") == 2),
        F.lit(False),
    )
