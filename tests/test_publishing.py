"""Tests for the ordering and cost of publishing exports. All files and defects are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.building import create_df, write_tables
from tests.comparing import to_tuples
from txnrisk.jobs import publishing
from txnrisk.operators.headers import encode_by_header
from txnrisk.operators.sampling import Sampler
from txnrisk.session import session_setting
from txnrisk.sources import scratch
from txnrisk.sources.csv_files import read_export_lines
from txnrisk.sources.tables import table_path
from txnrisk.sources.topics import FileTopic

EDGE_CASE_LINES = [
    (0, "a", "Time,Amount", 1),
    *[(n, "a", f"{n},{n / 4}", n + 1) for n in range(1, 300)],
    *[(300, "a", "7,7", 301)] * 40,
    (301, "a", None, 302),
    (302, "a", " ", 303),
    (303, "a", "1,x", 304),
    (304, "a", ",NaN", 305),
    (None, "a", "8,8", 306),
    (305, None, "Amount", 1),
    (306, None, "9", 2),
    (307, "b", "Amount", None),
    (308, "b", "10", 1),
    (309, "c", None, 1),
    (310, "c", "11", 2),
]


@pytest.fixture
def topic(spark, tmp_path) -> FileTopic:
    return FileTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def odd_lines(tmp_path) -> str:
    return table_path(write_tables(tmp_path, csv_lines=EDGE_CASE_LINES), "csv_lines")


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize(
    "keys", [[], [None, None, 5, 5, -(2**63), 2**63 - 1, *range(500)]]
)
def test_shuffle_order_matches_global_sort(spark, keys, partitions):
    df = create_df(spark, [(key,) for key in keys], "id bigint")
    sampler = Sampler("id", seed=3)
    expected = to_tuples(df.orderBy(*sampler.shuffled_order()))
    assert to_tuples(sampler.shuffle(df, partitions)) == expected


def test_shuffle_reads_each_row_once_and_balances_partitions(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    shuffled_df = Sampler("id").shuffle(
        spark.range(7_000).mapInArrow(count_rows, "id bigint"), 7
    )
    partition_ids = [
        partition_id
        for _, partition_id in to_tuples(
            shuffled_df.select("id", F.spark_partition_id())
        )
    ]
    assert rows_read.value == 7_000
    assert all(
        850 < partition_ids.count(partition_id) < 1_150 for partition_id in range(7)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.MAX_BROADCAST_BYTES])
def test_edge_case_lines_are_published_in_global_sort_order(
    spark, odd_lines, topic, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(publishing, "MIN_BYTES_PER_TASK", 100)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    messages_df = encode_by_header(read_export_lines(spark, odd_lines))
    expected = to_tuples(messages_df.orderBy(*Sampler("line_id").shuffled_order()))
    assert len(expected) == 299 + 40 + 2

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        sent_df = publishing.publish_exports(spark, odd_lines, topic)
    assert to_tuples(sent_df.orderBy("send_no").drop("send_no")) == expected
    received = sorted(
        to_tuples(topic.read().select("message_id", F.col("payload").cast("string")))
    )
    assert received == [
        (message_id, payload) for message_id, (_, payload) in enumerate(expected, 1)
    ]


def test_messages_are_materialized_in_one_scratch_table(
    spark, odd_lines, topic, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "work"))
    publishing.publish_exports(spark, odd_lines, topic)
    scratch_dfs = [
        spark.read.parquet(str(path)) for path in tmp_path.glob("work/*/rows")
    ]
    assert sum("payload" in df.columns for df in scratch_dfs) == 1


@pytest.mark.parametrize(("lines", "sent"), [([], 0), (EDGE_CASE_LINES, 341)])
def test_sent_count_is_logged_without_extra_spark_job(
    spark, topic, tmp_path, monkeypatch, caplog, lines, sent
):
    original_publish = topic.publish
    sc = spark.sparkContext

    def publish_then_set_job_group(records):
        original_publish(records)
        sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)

    monkeypatch.setattr(topic, "publish", publish_then_set_job_group)
    path = table_path(write_tables(tmp_path, csv_lines=lines), "csv_lines")
    try:
        with caplog.at_level("INFO", "txnrisk"):
            publishing.publish_exports(spark, path, topic)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert caplog.messages == [f"Sent {sent} messages"]
    assert topic.read().count() == sent
    assert sc.statusTracker().getJobIdsForGroup(tmp_path.name) == []


@pytest.mark.parametrize(
    ("path", "kilobytes", "tasks"),
    [
        ("in/a.csv", 1, 1),
        ("in/a.csv", 2, 1),
        ("in", 3, 2),
        ("in", 10, 4),
        ("in/*.csv", 30, 6),
    ],
)
def test_sort_task_count_scales_with_input_size(
    spark, topic, tmp_path, monkeypatch, path, kilobytes, tasks
):
    monkeypatch.setattr(publishing, "MIN_SORT_BYTES", 1_000)
    monkeypatch.setattr(publishing, "MAX_SORT_BYTES", 5_000)
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "a.csv").write_text("Amount" + "\n12.5" * (200 * kilobytes - 2))
    sent_df = publishing.publish_exports(
        spark, [f"{tmp_path}/absent", f"{tmp_path}/{path}"], topic
    )
    assert len(sent_df.inputFiles()) == tasks
