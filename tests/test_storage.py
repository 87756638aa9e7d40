from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import make_alert, create_df
from tests.comparing import assert_same_rows
from txnrisk import schemas
from txnrisk.sources import filesystem, scratch
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.batch_tables import BatchTable, SnapshotTable
from txnrisk.sources.tables import (
    read_parquet_or_empty,
    overwrite_parquet,
    repartition_small_table,
)


def with_failing_column(df, column: str):
    return df.withColumn(
        column, F.raise_error("interrupted").cast(df.schema[column].dataType)
    )


def test_missing_store_reads_as_empty(spark, tmp_path):
    alerts_df = AlertStore(spark, str(tmp_path / "absent")).read()
    assert (
        alerts_df.isEmpty()
        and alerts_df.dtypes[:8] == create_df(spark, [], schemas.ALERT_SCHEMA).dtypes
    )


def test_merge_deduplicates_by_id_and_never_updates_existing_alerts(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path / "alerts"))
    initial_rows = [make_alert(1, 0), make_alert(2, 86_399), make_alert(2, 86_399)]
    incoming_df = create_df(
        spark,
        [make_alert(2, 9e5, "other"), make_alert(3, 0), make_alert(4, -1, None)],
        schemas.ALERT_SCHEMA,
    )

    store.merge(create_df(spark, initial_rows, schemas.ALERT_SCHEMA))
    with pytest.raises(Exception, match="interrupted"):
        store.merge(with_failing_column(incoming_df, "amount"))
    assert store.read().count() == 2
    for batch_df in (incoming_df, incoming_df, incoming_df.limit(0)):
        store.merge(batch_df)

    expected = [(n, "NORMAL", date(2025, 3, 1)) for n in (1, 2, 3)] + [
        (4, None, date(2025, 2, 28))
    ]
    assert_same_rows(
        store.read().select("alert_id", "risk_level", "log_date"), expected
    )


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), "id bigint")
    assert [table.add(0, spark.range(2)), table.add(0, spark.range(5))] == [True, False]
    table.add_new(spark.range(1))
    assert_same_rows(table.read(), [(0,), (0,), (1,)])


def test_snapshots_from_previous_run_are_retained(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").publish(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint", keep=2)
    for size in (2, 3, 4):
        table.publish(spark.range(size))
    assert not table.publish(spark.range(9), version=1)
    assert table.read().count() == 4
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"version={n}" for n in (0, 2, 3)
    ]


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="interrupted"):
        overwrite_parquet(with_failing_column(spark.range(1), "id"), path)
    assert spark.read.parquet(path).count() == 3


def test_overwrite_can_read_from_target_and_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "table")
    assert (
        overwrite_parquet(
            overwrite_parquet(spark.range(3), path).filter("id > 0"), path
        ).count()
        == 2
    )
    assert len(list(tmp_path.glob("_replaced-table-*"))) == 1


def test_unrelated_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="not an earlier output"):
            overwrite_parquet(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_files_are_written_to_shared_directory(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        scratch.shared_folder(spark).removeprefix("file:") in f for f in files
    )


def test_scope_exit_deletes_only_its_own_scratch_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived():
        output_dir = scratch.resolve_output_dir(spark)
        (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert not filesystem.exists(spark, file)
    assert filesystem.exists(spark, output_dir) and outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    def make_cluster_session(conf):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        scratch.shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_cluster_session({}))


@pytest.mark.parametrize(
    ("rows", "moved"), [(9, False), (200_000, True), (2_500_000, False)]
)
def test_only_tables_too_small_to_split_are_repartitioned(spark, tmp_path, rows, moved):
    path = str(tmp_path / "_work" / "ü 100%")
    df = overwrite_parquet(spark.range(rows).select(F.xxhash64("id").alias("id")), path)
    assert (repartition_small_table(df, path) is not df) == moved


def test_materialized_result_survives_intermediate_table_cleanup(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = scratch.materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert scratch.materialize_result(build_result).count() == 2
    assert intermediate_files and not any(
        filesystem.exists(spark, file) for file in intermediate_files
    )


@pytest.mark.parametrize(
    ("row_bytes", "hinted"), [(0, True), (scratch.MAX_BROADCAST_BYTES, False)]
)
def test_only_small_lookup_tables_are_broadcast(spark, capsys, row_bytes, hinted):
    scratch.broadcast_if_small(spark.range(3), row_bytes).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_output_is_recovered_after_crash_between_renames(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_parquet(spark.range(3), path)
    (tmp_path / "table").rename(tmp_path / "_previous-table")
    assert read_parquet_or_empty(spark, path, "id bigint").count() == 3
    with pytest.raises(Exception, match="interrupted"):
        overwrite_parquet(with_failing_column(spark.range(1), "id"), path)
    assert spark.read.parquet(path).count() == 3


def store_batches(spark, path, batch_ids) -> tuple[AlertStore, list[tuple]]:
    """Write three alerts spanning two dates per batch, and return the store and its alerts."""
    store, stored_alerts = AlertStore(spark, str(path)), []
    for batch_id in batch_ids:
        batch = [
            make_alert(len(stored_alerts) + n, seconds)
            for n, seconds in enumerate([0, 5, 86_400])
        ]
        store.append(batch_id, create_df(spark, batch, schemas.ALERT_SCHEMA))
        stored_alerts += batch
    return store, stored_alerts


def test_compaction_leaves_one_file_per_date_and_skips_replayed_batches(
    spark, tmp_path
):
    store, alerts = store_batches(spark, tmp_path, [0, 1, "late"])
    assert len(store.read().inputFiles()) == 6
    store.compact()
    assert len(list(tmp_path.rglob("*.parquet"))) == 2

    reopened_store = AlertStore(spark, str(tmp_path))
    new_alerts = [make_alert(99, 7)]
    reopened_store.compact()
    appended = [
        reopened_store.append(
            batch_id, create_df(spark, new_alerts, schemas.ALERT_SCHEMA)
        )
        for batch_id in (1, "late", 2)
    ]
    assert appended == [False, False, True]
    assert_same_rows(
        reopened_store.read().select(*schemas.ALERT_COLUMNS), alerts + new_alerts
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_alerts(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("interrupted")

    store, alerts = store_batches(spark, tmp_path, [0, 1])
    for target, attr_name in (
        (filesystem, "write_bytes"),
        (filesystem.TableDirectoryManager, "retire"),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="interrupted"
        ):
            patch.setattr(target, attr_name, fail)
            store.compact()
        assert_same_rows(store.read().select(*schemas.ALERT_COLUMNS), alerts)
    AlertStore(spark, str(tmp_path)).compact()
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(*schemas.ALERT_COLUMNS), alerts
    )
    assert len(list((tmp_path / "_replaced").iterdir())) == 3


def test_recent_alerts_read_only_latest_date_partitions(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))
    store.append(
        0,
        create_df(
            spark, [make_alert(n, n * 21_600) for n in range(40)], schemas.ALERT_SCHEMA
        ),
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    assert pq.read_schema(files[0]).field("logged_at").type.unit == "us"
    for file in files[:-2]:
        file.write_bytes(b"damaged on purpose, so that reading this date would fail")
    assert_same_rows(store.recent(6).select("alert_id"), [(n,) for n in range(34, 40)])
