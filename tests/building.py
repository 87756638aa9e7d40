"""Builders for small test datasets. All payments, valid or corrupted, are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk import schemas
from txnrisk.sources.tables import TABLE_SCHEMAS, table_path

NAN, INF = math.nan, math.inf
FIELD_NAMES = list(schemas.EXTERNAL_COLUMN_NAMES.values())
HEADER = ",".join(FIELD_NAMES)
START = datetime(2025, 3, 1, tzinfo=UTC)

# Two trees of depth two and one single-leaf tree.
SMALL_FOREST = [
    (1, 1, "v1", -2.0, 50.0, 50.0),
    (1, 2, "amount", 100.0, 5.0, 45.0),
    (1, 3, None, None, 45.0, 5.0),
    (1, 4, "v9", None, 4.0, 13.0),
    (1, 5, None, 1.0, 0.0, 32.0),
    (7, 1, "v2", 1.5, 50.0, 50.0),
    (7, 2, None, None, 47.0, 6.0),
    (7, 3, "v3", -1.0, 3.0, 44.0),
    (7, 6, None, None, 0.0, 41.0),
    (7, 7, None, None, 3.0, 4.0),
    (9, 1, None, None, 3.0, 4.0),
]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame so Spark compiles and runs the plan as for real data."""
    return spark.createDataFrame(create_arrow_table(rows, schema)).repartition(3)


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all seven tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def make_payment(rng: random.Random, label: int | None) -> list:
    """Return 30 random features and the label. Fraud rows have shifted means for V1 to V3."""
    means = [-5, 4, -6] if label == 1 else [0, 0, 0]
    features = [round(rng.gauss(mean, 1), 3) for mean in means + [0] * 25]
    amount = rng.choice([1.0, 800.0, 800.01, round(rng.lognormvariate(3, 2), 2)])
    return [float(rng.randrange(172_800)), *features, amount, label]


def make_transaction(txn_id: int, source_file: str = "a.csv", **overrides) -> tuple:
    defaults = dict.fromkeys(schemas.FEATURES, 0.0) | {schemas.LABEL: 0}
    return (txn_id, source_file, *(defaults | overrides).values())


def make_csv_line(**overrides: str) -> str:
    return ",".join(
        (dict.fromkeys(FIELD_NAMES, "0.5") | {"Class": "0"} | overrides).values()
    )


def make_message_json(**overrides: str | None) -> str:
    """Build a complete JSON message. Overrides are raw JSON text, or ``None`` to omit a field."""
    values = dict.fromkeys(FIELD_NAMES, "0.5") | {"Class": "0.0"} | overrides
    return (
        "{" + ", ".join(f'"{k}": {v}' for k, v in values.items() if v is not None) + "}"
    )


def make_message_rows(
    payloads: list[str | bytes | None], first_id: int = 1
) -> list[tuple]:
    return [
        (
            message_id,
            message_id % 3,
            at(message_id * 61.5),
            payload.encode() if isinstance(payload, str) else payload,
        )
        for message_id, payload in enumerate(payloads, first_id)
    ]


def make_alert(alert_id: int, seconds: float, level: str | None = "NORMAL") -> tuple:
    return (alert_id, 1.0, 2.0, 0, 0, 0.01, level, at(seconds))


def write_edge_case_tables(output_dir: Path) -> str:
    """Write tables with nulls, non-finite numbers, ties, duplicates, hot keys and malformed text."""
    rng = random.Random(7)
    return write_tables(
        output_dir,
        card_txns=_make_edge_case_transactions(rng),
        csv_lines=_make_edge_case_lines(rng),
        txn_messages=_make_edge_case_messages(rng),
        alert_log=_make_edge_case_alerts(rng),
        holdout_scores=_make_edge_case_scores(rng),
        metric_reports=_make_edge_case_reports(),
        forest_nodes=SMALL_FOREST,
    )


def _make_edge_case_transactions(rng: random.Random) -> list[tuple]:
    rows = [
        make_transaction(-n, "same.csv", v1=-2.0, v2=1.5, time_s=-30.0)
        for n in range(1, 40)
    ]
    rows.append(make_transaction(-99, "unlabelled.csv", class_label=None))
    for txn_id in range(400):
        values = make_payment(rng, rng.choice([0, 0, 0, 1, 2, -1, None]))
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            values[rng.randrange(30)] = rng.choice(
                [None, NAN, INF, -INF, -0.0, -1234.5, 1e9]
            )
        rows.append(
            (txn_id, rng.choice(["hot.csv", "hot.csv", "HOT.csv", "*", "ü "]), *values)
        )
    return rows


def _make_edge_case_lines(rng: random.Random) -> list[tuple]:
    field_values = [
        "",
        "NaN",
        " 7 ",
        '"1.5"',
        '"1,234.50"',
        "1e3",
        "+.5",
        "5.",
        "n/a",
        "1d",
        '""',
        "-",
    ]
    lines = [
        HEADER,
        HEADER.lower(),
        HEADER + "\r",
        "",
        " \r",
        '"' + make_csv_line(),
        "," * 30,
    ]
    lines += [make_csv_line() + ",", make_csv_line().replace(",", ";"), "1," * 25_000]
    lines += [
        make_csv_line(Class=label)
        for label in ['"1"', "1.0", "-1.9", "", "3e10", "2\r"]
    ]
    lines += [
        make_csv_line(**{rng.choice(FIELD_NAMES): rng.choice(field_values)})
        for _ in range(150)
    ]
    rows = [
        (n, rng.choice(["a.csv", "A.csv", "ö/b.csv"]), line)
        for n, line in enumerate(lines)
    ]
    return [*rows, (-1, "header.csv", HEADER), (-2, "gaps.csv", "," * 30)]


def _make_edge_case_messages(rng: random.Random) -> list[tuple]:
    values = [
        None,
        "null",
        "NaN",
        '"12"',
        '"NaN"',
        "true",
        "[1]",
        '{"Amount": 9}',
        "1",
        "900",
    ]
    valid_json = make_message_json()
    payloads = [
        None,
        b"",
        b" ",
        b"{}",
        b"[]",
        b"7",
        b"null",
        valid_json.encode("utf-16"),
        b"\xc3(",
    ]
    payloads += [
        valid_json[:-1],
        valid_json + "}",
        valid_json + valid_json,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    payloads += [
        valid_json.lower(),
        f" {valid_json}\n",
        make_message_json(Memo='"é } \\" ]"'),
    ] + [valid_json] * 60
    payloads += [
        make_message_json(Class=label)
        for label in ["1.5", "2.0", "-1.0", "1e0", "1e12"]
    ]
    for key in ["Time", "V7", "Amount", "Class"]:
        payloads += [make_message_json(**{key: value}) for value in values]
    payloads += [
        json.dumps(dict(zip(FIELD_NAMES, make_payment(rng, n % 2)))) for n in range(80)
    ]
    payloads += [
        make_message_json(Time="1e999"),
        make_message_json(Amount="1e999", Class="1"),
    ]
    rng.shuffle(payloads)
    return [
        (n, partition, at(rng.uniform(-9e4, 9e4)), payload)
        for n, partition, _, payload in make_message_rows(payloads)
    ]


def _make_edge_case_alerts(rng: random.Random) -> list[tuple]:
    levels = ["NORMAL"] * 6 + [
        "HIGH RISK",
        "MEDIUM RISK",
        "high risk",
        "MEDIUM RISK ",
        "ALL",
        None,
    ]
    rows = [make_alert(-n, 5 * 86_400 + 7, "HIGH RISK") for n in range(1, 60)]
    for alert_id in rng.sample(range(10**6), 9_000):
        seconds = rng.choice(
            [86_399, rng.randrange(3 * 86_400, 12 * 86_400, 1_999), 20 * 86_400]
        )
        values = (
            rng.choice([None, NAN, 1.0, 2.0]),
            rng.choice([None, NAN, INF, -5.0, 12.5]),
            rng.choice([None, 0, 0, 1, 2]),
            rng.choice([None, 0, 1]),
            rng.choice([None, NAN, INF, -0.1, 0.0, 0.3, 0.5, 0.8, 1.0]),
            rng.choice(levels),
        )
        rows.append((alert_id, *values, at(seconds)))
    return rows


def _make_edge_case_scores(rng: random.Random) -> list[tuple]:
    edge_scores = [
        None,
        NAN,
        -1.0,
        0.0,
        0.29,
        0.3,
        0.5,
        0.57,
        0.8,
        1.0,
        math.nextafter(0.5, 0),
    ]
    labels_by_run = {1: [0, 0, 0, 1, 2, None], 2: [0], 3: [1], 4: [0, 1]}
    rows = [(1, 5, "Random Forest", 1.0, 1, 0.9), (2, 5, "Random Forest", 1.0, 0, 0.9)]
    for case_id in range(600):
        run_id = rng.choice([1, 1, 1, 2, 3, 4])
        amount = rng.choice([None, NAN, -3.0, 10.0, 10.01, 800.0, 900.0])
        label = rng.choice(labels_by_run[run_id])
        for model in rng.sample(
            ["Logistic Regression", "Random Forest", "random forest "], 2
        ):
            score = rng.choice([rng.random(), rng.choice(edge_scores)])
            rows += [(case_id, run_id, model, amount, label, score)] * rng.choice(
                [1, 1, 2]
            )
    return rows


def _make_edge_case_reports() -> list[tuple]:
    def make_record(counts=(87, 96, 5, 11), **overrides) -> dict:
        confusion_matrix = dict(zip(["TP", "TN", "FP", "FN"], counts))
        return {
            "model_name": " Forêt ",
            "accuracy": 0.03125,
            "confusion_matrix": confusion_matrix,
        } | overrides

    reports = [
        [],
        [
            make_record(),
            make_record(model_name=None, roc_auc=1, f1_score=0.00015, recall=0.99995),
        ],
        [make_record(precision="0.5", recall=[0.1], f1_score=None, roc_auc=1e-7), {}],
        [
            make_record(counts)
            for counts in [(0, 5, 0, 3), (0, 5, 1, 0), (1.5, 1, 1, 1), (-1, 1, 1, 3)]
        ],
        [
            make_record(("1", 1, 1, 1)),
            make_record((2.0, 1, 1, 1)),
            make_record(confusion_matrix=7, roc_auc=0.5),
        ],
        [make_record(), 5],
        [make_record(), None],
        [[make_record()]],
        make_record(),
    ]
    payloads = [json.dumps(report, indent=2) for report in reports]
    payloads += [
        "",
        payloads[1][:-1],
        payloads[1] + "]",
        payloads[1].replace('"', "'"),
        payloads[1],
    ]
    return [(report_id, START, payload) for report_id, payload in enumerate(payloads)]
