"""Streaming tests for multiple batches, restarts and replays. Malformed messages are synthetic."""

import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import (
    SMALL_FOREST,
    make_alert,
    create_df,
    make_message_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, to_tuples
from txnrisk import schemas
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.batch_tables import BatchTable
from txnrisk.streaming.monitor import LiveMonitor
from txnrisk.streaming.resends import DuplicatePayloadLedger, aggregate_by_payload


@pytest.fixture
def topic(spark, tmp_path) -> BatchTable:
    return BatchTable(spark, str(tmp_path / "topic"), schemas.MESSAGE_SCHEMA)


def send_messages(topic: BatchTable, payloads: list, first_id: int = 1) -> None:
    topic.add_new(
        create_df(
            topic.spark, make_message_rows(payloads, first_id), schemas.MESSAGE_SCHEMA
        )
    )


def add_backfill_file(table: pa.Table, path: Path, days_old: int) -> None:
    """Write a Parquet file with a backdated modification time to simulate a backfill."""
    pq.write_table(table, path)
    os.utime(path, (time.time() - days_old * 86_400,) * 2)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def test_monitor_streams_from_initially_missing_alert_store(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path / "alerts"))
    job = LiveMonitor(spark, str(tmp_path / "monitor"), view_size=3)
    assert job.catch_up(store.stream()).isEmpty()

    store.append(
        "first",
        create_df(
            spark, [make_alert(1, 10), make_alert(2, 200_000)], schemas.ALERT_SCHEMA
        ),
    )
    job.catch_up(store.stream())
    late_and_duplicate_alerts = [
        make_alert(3, 5),
        make_alert(4, 20, "HIGH RISK"),
        make_alert(2, 200_000),
    ]
    store.append(
        "second", create_df(spark, late_and_duplicate_alerts, schemas.ALERT_SCHEMA)
    )
    store.compact()
    view_df = job.catch_up(store.stream(files_per_batch=1))
    assert_same_rows(
        view_df.select(
            "alert_id", "recency", "series_pos", "high_rank", "total_alerts"
        ),
        [(2, 1, 2, None, 3), (4, 2, 1, 1, 3), (1, 3, 0, None, 3)],
    )


def test_stored_ledger_has_one_record_per_payload_after_every_batch(
    spark, topic, tmp_path
):
    initial_job = DuplicatePayloadLedger(spark, str(tmp_path))
    batches = [[*map(str, range(200)), "7", ""], ["7", "new"], [""], ["8"]]
    for batch_id, payloads in enumerate(batches):
        send_messages(topic, payloads, first_id=-1000 * batch_id)
        job = (
            initial_job
            if batch_id < 3
            else DuplicatePayloadLedger(spark, str(tmp_path))
        )
        expected = to_tuples(aggregate_by_payload(topic.read()))
        assert_same_rows(job.catch_up(topic.stream()), expected)
        assert_same_rows(
            spark.read.parquet(job.ledger.path).drop("batch", "bucket"), expected
        )
    assert len(list(tmp_path.glob("ledger/batch=3/bucket=*"))) == 1
