"""Test reading, parsing and writing CSV exports. The malformed lines are synthetic."""

import math
import random
import re
import struct

import pytest
from pyspark.sql import functions as F

from tests.building import (
    HEADER,
    INF,
    FIELD_NAMES,
    NAN,
    make_csv_line,
    create_df,
    make_transaction,
)
from tests.comparing import assert_same_rows, to_tuples
from txnrisk import schemas
from txnrisk.functions import csv_text
from txnrisk.jobs.loading import load_by_position
from txnrisk.operators import exports
from txnrisk.sources.csv_files import (
    read_export_lines,
    read_payments_csv,
    write_payments_csv,
)


def reference_split_fields(line: str) -> list[str] | None:
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    trimmed = [field.strip() for field in fields]
    unquoted = [f[1:-1].strip() if re.fullmatch(r'"[^"]*"', f) else f for f in trimmed]
    return None if in_quotes else unquoted


def reference_classify_line(line: str) -> tuple[str, list | None]:
    fields = reference_split_fields(line)
    if not line.strip():
        return csv_text.BLANK, None
    if fields == FIELD_NAMES:
        return csv_text.HEADER, None
    if fields is None or len(fields) != 31:
        return csv_text.WRONG_WIDTH, None
    try:
        if any(
            set(field) - set("0123456789+-.eE") for field in fields if field != "NaN"
        ):
            raise ValueError(line)
        values = [None if field in ("", "NaN") else float(field) for field in fields]
    except ValueError:
        return csv_text.BAD_NUMBER, None
    return (csv_text.INCOMPLETE if None in values else csv_text.COMPLETE), values


@pytest.fixture(scope="module")
def damaged_lines() -> list[str]:
    rng = random.Random(1)
    fuzz_tokens = [
        *'",, \t\r.-+eE0199',
        "NaN",
        "nan",
        "Inf",
        "d",
        "0x",
        "€",
        '"1"',
        "e999",
        "9" * 400,
    ]
    seed_lines = [
        make_csv_line(),
        make_csv_line(Time="12", Class='"1"'),
        make_csv_line(Class="1.0"),
        HEADER,
        " ",
    ]
    lines = []
    for _ in range(3_000):
        line = rng.choice(seed_lines)
        for _ in range(rng.randrange(3)):
            offset = rng.choice([0, len(line), rng.randrange(len(line) + 1)])
            line = (
                line[:offset]
                + rng.choice(fuzz_tokens)
                + line[offset + rng.choice([0, 0, 1, 3]) :]
            )
        lines.append(line)
    return lines


def create_lines_df(spark, lines):
    return create_df(
        spark,
        [(line_id, "a.csv", line) for line_id, line in enumerate(lines)],
        schemas.CSV_LINE_SCHEMA,
    )


def test_classify_line_matches_reference(spark, damaged_lines):
    line_type = csv_text.classify_line(F.col("line_text"))
    classified_df = create_lines_df(spark, damaged_lines).select("line_text", line_type)
    assert_same_rows(
        classified_df,
        [(line, reference_classify_line(line)[0]) for line in damaged_lines],
    )


def test_parse_lines_matches_reference(spark, damaged_lines):
    parsed_df = exports.parse_lines(create_lines_df(spark, damaged_lines)).drop(
        "source_file", "line_text"
    )
    reference_rows = [
        (line_id, reference_classify_line(line)[1])
        for line_id, line in enumerate(damaged_lines)
    ]
    assert sorted(to_tuples(parsed_df)) == [
        (line_id, *values) for line_id, values in reference_rows if values
    ]


def test_training_label_requires_finite_values_and_binary_class(spark, damaged_lines):
    def reference_label(line):
        line_type, values = reference_classify_line(line)
        is_valid = line_type == csv_text.COMPLETE and all(map(math.isfinite, values))
        return values[-1] if is_valid and values[-1] in (0, 1) else None

    labelled_df = exports.with_training_label(create_lines_df(spark, damaged_lines))
    expected = [(line, reference_label(line)) for line in damaged_lines]
    assert_same_rows(labelled_df.select("line_text", "class_label"), expected)


def test_load_reads_files_and_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    valid_line = make_csv_line(Class='"1"')
    malformed_line = make_csv_line(V3="n/a")
    (tmp_path / "in" / "a.csv").write_bytes(
        f"﻿{HEADER}\r\n{valid_line}\r\n\r\n{malformed_line}\r\n".encode()
    )
    (tmp_path / "in" / "deep" / "b.csv").write_text(
        f"{valid_line}\n{HEADER}\n1,2\n{valid_line}"
    )
    input_paths = [str(tmp_path / "absent"), str(tmp_path / "in")]
    output_dir = str(tmp_path / "out")

    for _ in range(2):
        loaded_df = load_by_position(spark, input_paths, output_dir)

    file_name = F.substring_index("source_file", "/", -1)
    assert_same_rows(
        loaded_df.select(file_name, "class_label"), [("a.csv", 1)] + [("b.csv", 1)] * 2
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select(
            file_name, "line_text", "problem"
        ),
        [
            ("a.csv", malformed_line + "\r", "bad_number"),
            ("b.csv", "1,2", "wrong_width"),
        ],
    )


def test_missing_input_error_lists_all_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="first.csv.*second"):
        read_export_lines(spark, [f"{tmp_path}/first.csv", f"{tmp_path}/second*.csv"])


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(2)
    edge_case_values = [
        None,
        NAN,
        INF,
        -INF,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        2e23,
    ]
    edge_case_values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(200)]
    rows = [
        make_transaction(i, time_s=value, amount=value)
        for i, value in enumerate(edge_case_values)
    ]
    rows += [(-1, "a.csv", *[None] * 31)] * 2

    write_payments_csv(
        create_df(spark, rows[:5], schemas.TRANSACTION_SCHEMA), str(tmp_path / "csv")
    )
    write_payments_csv(
        create_df(spark, rows, schemas.TRANSACTION_SCHEMA), str(tmp_path / "csv")
    )

    actual = to_tuples(read_payments_csv(spark, str(tmp_path / "csv")))
    assert sorted(map(repr, actual)) == sorted(repr(row[2:]) for row in rows)
    headers = {
        file.read_text().splitlines()[0] for file in (tmp_path / "csv").glob("part-*")
    }
    assert headers == {HEADER}


def test_read_payments_csv_infers_schema_when_enabled(spark, tmp_path):
    (tmp_path / "other.csv").write_text('Amount,Items,Class\n2.5,3,"1"\n4.0,1,0.0\n')
    df = read_payments_csv(spark, str(tmp_path / "other.csv"), infer_types=True)
    assert df.dtypes == [("amount", "double"), ("Items", "int"), ("class_label", "int")]
    assert_same_rows(df, [(2.5, 3, 1), (4.0, 1, 0)])


@pytest.mark.parametrize(
    "text", [f"{HEADER}\n1,2\n", f"{HEADER[::-1]}\n{make_csv_line()}\n"]
)
def test_read_payments_csv_fails_on_malformed_line_or_header(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_payments_csv(spark, str(tmp_path / "bad.csv")).collect()
