"""Test JSON messages and topics. The malformed payloads and the broker addresses are synthetic."""

import json
import math
import random

import numpy as np
import pytest

from tests.building import (
    HEADER,
    FIELD_NAMES,
    at,
    make_csv_line,
    create_df,
    make_message_rows,
    make_message_json,
)
from tests.comparing import assert_same_rows, to_tuples
from txnrisk import schemas
from txnrisk.jobs.publishing import publish_exports
from txnrisk.operators import messages, scoring
from txnrisk.operators.exports import parse_payments_by_position
from txnrisk.plans.ingest import publish_csv_as_messages
from txnrisk.session import session_setting
from txnrisk.sources import topics
from txnrisk.sources.tables import read_table


def reference_validate_message(
    payload: bytes,
) -> tuple[str | None, str | None, list | None]:
    """Return the rejection reason, invalid field and 31 parsed values using the ``json`` module."""
    if not payload:
        return "empty", None, None
    try:
        document = json.loads(payload.decode(), parse_int=float)
    except UnicodeDecodeError:
        return "not_utf8", None, None
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "not_object", None, None
    raw_values = [document.get(key) for key in FIELD_NAMES]
    values = [
        v if isinstance(v, float) and math.isfinite(v) else None for v in raw_values
    ]
    for key, value in zip(FIELD_NAMES[:30], raw_values):
        if not isinstance(value, float | None):
            return "not_number", key, values
    if None in values[:30]:
        return "incomplete", FIELD_NAMES[values.index(None)], values
    return None, None, values


@pytest.fixture(scope="module")
def damaged() -> list[bytes]:
    rng = random.Random(3)
    fuzz_tokens = [bytes([byte]) for byte in b"{}[]\",:\\' \t\n\x00\xff-+.e0"]
    fuzz_tokens += [
        b"NaN",
        b",null]",
        b"},{",
        b"/**/",
        "é".encode(),
        b"\xef\xbb\xbf",
        b"\xed\xa0\x80",
    ]
    values = [
        None,
        "null",
        "NaN",
        "-Infinity",
        "1e999",
        "7",
        "-0.0",
        "1" * 60,
        "true",
        "[]",
        "{}",
    ]
    values += [
        '"1"',
        '""',
        '"NaN"',
        '"-INF"',
        '"\\u004eaN"',
        '"\\q',
        '{"V1": "x"}',
        '"a}b"',
    ]
    values += ['{"a": 1, "a": 2}', '[{"b": {"a": 1, "a": 2}}, 3]']
    payloads = [make_message_json()[:-1].encode() + b', "V1": 2.5}', b""]
    payloads += [
        make_message_json(Memo=values[-1], Amount=value).encode() for value in values
    ]
    for _ in range(4_000):
        overrides = {
            rng.choice([*FIELD_NAMES, "Memo"]): rng.choice(values)
            for _ in range(rng.randrange(3))
        }
        payload = make_message_json(**overrides).encode()
        for _ in range(rng.choice([0, 0, 1, 2])):
            offset = rng.choice([0, len(payload), rng.randrange(len(payload))])
            payload = (
                payload[:offset]
                + rng.choice(fuzz_tokens)
                + payload[offset + rng.randrange(2) :]
            )
        payloads.append(payload)
    return payloads


def test_rejection_reasons_match_reference(spark, damaged):
    parsed_df = messages.parse_messages(
        create_df(spark, make_message_rows(damaged), schemas.MESSAGE_SCHEMA)
    )
    expected = [
        (payload, *reference_validate_message(payload)[:2]) for payload in damaged
    ]
    assert_same_rows(parsed_df.select("payload", "reason", "bad_field"), expected)


def test_decoded_values_match_reference(spark, damaged):
    decoded_df = messages.decode_messages(
        create_df(spark, make_message_rows(damaged), schemas.MESSAGE_SCHEMA)
    )
    reference_rows = [
        (message_id, reference_validate_message(payload)[2])
        for message_id, payload in enumerate(damaged, 1)
    ]
    expected = [
        (message_id, *values[:30]) for message_id, values in reference_rows if values
    ]
    assert (
        sorted(to_tuples(decoded_df.select("message_id", *schemas.FEATURES)))
        == expected
    )


def test_rule_scoring_accepts_same_messages_as_reference(spark, damaged):
    def is_accepted(payload: bytes) -> bool:
        if reference_validate_message(payload)[2] is None:
            return False
        document = json.loads(payload.decode(), parse_int=float)
        values = [document.get(key) for key in ("Time", "Amount", "Class")]
        return all(isinstance(value, float | None) for value in values)

    scored_df = scoring.score_messages_with_rule(
        create_df(spark, make_message_rows(damaged), schemas.MESSAGE_SCHEMA)
    )
    expected = [(payload, is_accepted(payload)) for payload in damaged]
    assert_same_rows(scored_df.select("payload", scoring.is_accepted()), expected)


def test_payloads_serialize_floats_in_schema_order(spark):
    v1_literals = ["007.50", "+.5", "5.", "1E3", ' "-2" ', "", "NaN", "-1e999"]
    v1_literals.append("0.1234567890123456789")
    texts = [
        make_csv_line(Time="0042", V1=v1, Class='"1"') + "\r" for v1 in v1_literals
    ]
    lines = [
        (line_id, "a.csv", text)
        for line_id, text in enumerate([*texts, HEADER, "1,2", ""])
    ]
    encoded_df = messages.encode_lines(
        create_df(spark, lines, schemas.CSV_LINE_SCHEMA)
    ).orderBy("line_id")

    documents = [json.loads(row.payload) for row in encoded_df.collect()]
    assert all(list(document) == FIELD_NAMES for document in documents)
    assert all(
        type(value) is float for document in documents for value in document.values()
    )
    assert {(document["Time"], document["Class"]) for document in documents} == {
        (42.0, 1.0)
    }
    expected = [
        7.5,
        0.5,
        5.0,
        1000.0,
        -2.0,
        math.nan,
        math.nan,
        -math.inf,
        0.1234567890123456789,
    ]
    assert [repr(document["V1"]) for document in documents] == list(map(repr, expected))


def test_publishing_sends_each_line_once_in_deterministic_shuffled_order(
    spark, tables, tmp_path
):
    sent_df = publish_csv_as_messages(spark, tables, str(tmp_path))
    line_ids, send_nos = np.array(to_tuples(sent_df.select("line_id", "send_no"))).T
    assert sorted(send_nos) == list(range(1, len(send_nos) + 1))
    assert (
        abs(np.corrcoef(line_ids.argsort().argsort(), send_nos)[0, 1])
        < 5 / len(send_nos) ** 0.5
    )

    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert_same_rows(publish_csv_as_messages(spark, tables), sent_df)

    received_df = messages.decode_messages(
        topics.FileTopic(spark, f"{tmp_path}/topic").read()
    )
    loaded_df = parse_payments_by_position(
        read_table(spark, tables, "csv_lines")
    ).filter("problem is null")
    assert_same_rows(
        *(df.select(*schemas.PAYMENT_COLUMNS) for df in (received_df, loaded_df))
    )


def test_file_topic_ids_are_sequential_across_publishes(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("\n".join([HEADER] + [make_csv_line()] * 3))
    topic = topics.open_topic(spark, str(tmp_path / "topic"))
    with caplog.at_level("INFO", "txnrisk"):
        for _ in range(2):
            publish_exports(spark, str(tmp_path / "a.csv"), topic)
    assert sorted(row.message_id for row in topic.read().collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert caplog.messages == ["Sent 3 messages"] * 2


def test_kafka_source_and_sink_options(spark):
    topic = topics.open_topic(spark, "kafka://one.example:9092,two.example:9092")
    sink = topic.sink_options()
    source = topic.source_options()
    assert sink["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert (sink["topic"], sink["kafka.retries"]) == ("transactions", "5")
    assert (source["subscribe"], source["startingOffsets"]) == (
        "transactions",
        "earliest",
    )
    assert topics.open_topic(spark, "kafka://one.example:9092/other").name == "other"


def test_kafka_records_are_unkeyed_and_get_unique_ids(spark):
    outgoing_df = topics.to_kafka_records(
        create_df(spark, [(1, "é")], "send_no bigint, payload string")
    )
    assert outgoing_df.columns == ["value"] and to_tuples(outgoing_df) == [
        ("é".encode(),)
    ]

    records = [
        (b"{}", partition, offset, at(0))
        for partition in (0, 1, 23)
        for offset in (0, 1, 2**40)
    ]
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    incoming_df = topics.from_kafka_records(create_df(spark, records, schema))
    assert incoming_df.dtypes == create_df(spark, [], schemas.MESSAGE_SCHEMA).dtypes
    assert incoming_df.select("message_id").distinct().count() == len(records)
