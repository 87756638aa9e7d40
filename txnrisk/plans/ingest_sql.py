"""DuckDB reference SQL for the queries in ``ingest``."""

from txnrisk.plans.common_sql import FEATURE_LIST, PARSED_MESSAGES
from txnrisk.schemas import EXTERNAL_COLUMN_NAMES, FEATURES

_HEADER = str(list(EXTERNAL_COLUMN_NAMES.values()))
_NUMBER_OR_MISSING_PATTERN = r"'([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)?'"

# Each line split into unquoted fields; ``fields`` is null if the quotes are unbalanced.
_SPLIT_LINES = r"""(
SELECT *, CASE WHEN len(regexp_extract_all(line_text, '"')) % 2 = 0 THEN [
    regexp_replace(regexp_replace(field, '^\s+|\s+$', '', 'g'), '^"\s*([^"]*?)\s*"$', '\1')
    FOR field IN regexp_extract_all(line_text || ',', '((?:[^",]|"[^"]*")*),', 1)
] END AS fields
FROM csv_lines)"""

_CLASSIFIED_LINES = rf"""(
SELECT *, CASE
    WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
    WHEN fields = {_HEADER} THEN 'header'
    WHEN len(fields) IS DISTINCT FROM 31 THEN 'wrong_width'
    WHEN list_bool_and([regexp_full_match(f, {_NUMBER_OR_MISSING_PATTERN}) FOR f IN fields]) THEN 'loaded'
    ELSE 'bad_number' END AS kind
FROM {_SPLIT_LINES})"""

TYPED_EXPORT_LINES = f"""
SELECT source_file,
       {", ".join(f"numbers[{index}] AS {name}" for index, name in enumerate(FEATURES, 1))},
       try_cast(trunc(numbers[31]) AS INT) AS class_label
FROM (
    SELECT source_file, [try_cast(nullif(f, 'NaN') AS DOUBLE) FOR f IN fields] AS numbers
    FROM {_CLASSIFIED_LINES} WHERE kind = 'loaded'
)"""

LINES_PER_EXPORT = f"""
SELECT source_file, count(*) AS total_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'wrong_width') AS wrong_width_lines,
       count(*) FILTER (kind = 'bad_number') AS bad_number_lines,
       count(*) FILTER (kind = 'loaded') AS loaded_lines,
       count(*) FILTER (kind = 'loaded' AND list_has_any(fields, ['', 'NaN'])) AS incomplete_lines
FROM {_CLASSIFIED_LINES} GROUP BY source_file"""

EXPORT_COLUMN_TYPES = rf"""
SELECT source_file, column_name,
       CASE WHEN bool_or(is_text) OR bool_and(field = '') THEN 'string'
            WHEN bool_and(regexp_full_match(field, '([+-]?\d+)?')) THEN 'integer'
            ELSE 'double' END AS inferred_type,
       count(*) FILTER (field = '') AS empty_values,
       count(*) FILTER (is_text) AS text_values
FROM (
    SELECT *, NOT regexp_full_match(field, {_NUMBER_OR_MISSING_PATTERN}) AS is_text
    FROM (
        SELECT source_file, unnest({_HEADER}) AS column_name, unnest(fields) AS field
        FROM {_CLASSIFIED_LINES} WHERE kind IN ('loaded', 'bad_number')
    )
) GROUP BY source_file, column_name"""

EXPORTED_PAYMENTS = f"SELECT {FEATURE_LIST}, class_label FROM card_txns"

DECODED_MESSAGES = f"""
SELECT *, (31 - list_count([{FEATURE_LIST}, class_label]))::INT AS null_fields
FROM (
    SELECT message_id, sent_at,
           {", ".join(f"CASE WHEN isfinite({x}) THEN {x} END AS {x}" for x in FEATURES)},
           try_cast(trunc(class_label) AS INT) AS class_label
    FROM {PARSED_MESSAGES} WHERE doc IS NOT NULL
)"""


def _first_feature_key(condition: str) -> str:
    branches = (
        f"WHEN {condition.format(x)} THEN '{EXTERNAL_COLUMN_NAMES[x]}'"
        for x in FEATURES
    )
    return f"CASE {' '.join(branches)} END"


REJECTED_MESSAGES = f"""
SELECT message_id, sent_at,
       CASE WHEN payload_bytes = 0 THEN 'empty' WHEN text IS NULL THEN 'not_utf8'
            WHEN doc IS NULL THEN 'not_object' WHEN no_number IS NOT NULL THEN 'not_number'
            ELSE 'incomplete' END AS reason,
       CASE WHEN doc IS NOT NULL THEN coalesce(no_number, not_finite) END AS bad_field,
       payload_bytes
FROM (
    SELECT *, coalesce(octet_length(payload), 0) AS payload_bytes,
           {_first_feature_key("{}_is_no_number")} AS no_number,
           {_first_feature_key("isfinite({}) IS NOT TRUE")} AS not_finite
    FROM {PARSED_MESSAGES}
) WHERE not_finite IS NOT NULL"""
