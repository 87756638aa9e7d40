"""Persistent alert table with one row per scored payment, including those scored as normal."""

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import MINUTE, period_index, period_start, utc_date
from txnrisk.schemas import ALERT_SCHEMA, ALERT_COLUMNS
from txnrisk.session import session_setting
from txnrisk.sources import filesystem
from txnrisk.sources.batch_tables import BatchTable
from txnrisk.sources.scratch import broadcast_if_small, short_lived

STORED_ALERT_SCHEMA = f"{ALERT_SCHEMA}, scored_by string, log_date date"
# About 120 MB of Parquet.
ALERTS_PER_FILE = 4_000_000

_DATE_PARTITION_PATTERN = re.compile(r"/log_date=(\d{4}-\d\d-\d\d)/")


class AlertStore:
    """Parquet alert table partitioned by ``log_date``, the UTC date of ``logged_at``.

    ``scored_by`` identifies the rule or model that produced an alert, if the writer supplied it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._table = BatchTable(
            spark, path, STORED_ALERT_SCHEMA, partition_by=["log_date"]
        )

    def read(self) -> DataFrame:
        """Return all alerts, or an empty DataFrame if the store does not exist yet."""
        return self._table.read()

    def recent(self, min_count: int) -> DataFrame:
        """Return the shortest trailing window of whole minutes with at least ``min_count`` alerts.

        Returns all alerts if there are fewer. Date partitions are parsed from the file paths and
        searched newest first, so older partitions are pruned. Within a partition, or in an
        unpartitioned log, the search reads a single column. Parquet statistics then allow data
        before the cutoff minute to be skipped.
        """
        alerts = self.read()
        dates = sorted(
            set(_DATE_PARTITION_PATTERN.findall(" ".join(alerts.inputFiles()))),
            reverse=True,
        )
        num_dates = 1
        while True:
            is_full_scan = num_dates >= len(dates)
            recent_alerts = (
                alerts
                if is_full_scan
                else alerts.filter(f"log_date > '{dates[num_dates]}'")
            )
            if (
                cutoff_minute := _find_cutoff_minute(recent_alerts, min_count)
            ) is not None:
                return recent_alerts.filter(
                    F.col("logged_at") >= period_start(F.lit(cutoff_minute), MINUTE)
                )
            if is_full_scan:
                return alerts
            num_dates *= 2

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and new alerts. Delivery is at-least-once: compaction re-emits rows."""
        return self._table.stream(files_per_batch, ignoreMissingFiles=True).select(
            *ALERT_COLUMNS
        )

    def append(self, batch_id: int | str, alerts: DataFrame) -> bool:
        """Append alerts known to be new. Return False if the batch was already committed."""
        with use_microsecond_timestamps(alerts.sparkSession):
            return self._table.add(batch_id, _rebalance_by_date(alerts))

    def merge(self, incoming_alerts: DataFrame, distinct_ids: bool = False) -> None:
        """Insert incoming alerts whose ``alert_id`` is not already in the store.

        Existing alerts are never updated and the write is atomic, so an interrupted or repeated
        merge is safe to rerun. Set ``distinct_ids`` only if the incoming IDs are unique; it skips
        deduplication, which saves a shuffle.
        """
        new_alerts = incoming_alerts
        if filesystem.exists(self.spark, self.path):
            # Filter on the ID range so Parquet statistics can skip files that cannot overlap.
            min_id, max_id = incoming_alerts.agg(
                F.min("alert_id"), F.max("alert_id")
            ).first()
            existing_alerts = self.read().filter(
                F.col("alert_id").between(min_id, max_id)
            )
            new_alerts = incoming_alerts.join(
                existing_alerts.select("alert_id").hint("merge"),
                "alert_id",
                "left_anti",
            )
        if not distinct_ids:
            new_alerts = new_alerts.dropDuplicates(["alert_id"])
        with use_microsecond_timestamps(incoming_alerts.sparkSession):
            self._table.add_new(_rebalance_by_date(new_alerts))

    def compact(self, alerts_per_file: int = ALERTS_PER_FILE) -> None:
        """Compact all batches into as few files per date as ``alerts_per_file`` allows.

        Rows are unchanged. Compaction is safe to interrupt and rerun, and replaying a compacted
        batch is a no-op.
        """

        def repartition_for_compaction(alerts: DataFrame) -> DataFrame:
            num_files = F.ceil(F.count("*") / alerts_per_file).alias("files")
            return (
                alerts.join(
                    broadcast_if_small(alerts.groupBy("log_date").agg(num_files)),
                    "log_date",
                    "left",
                )
                .repartition("log_date", F.pmod(F.xxhash64("alert_id"), "files"))
                .sortWithinPartitions("log_date", "logged_at")
                .drop("files")
            )

        with use_microsecond_timestamps(self.spark), short_lived():
            self._table.rewrite(repartition_for_compaction)


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager:
    """Write timestamps as microseconds, since Spark's default, INT96, prevents data skipping."""
    return session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def _rebalance_by_date(alerts: DataFrame) -> DataFrame:
    """Add ``log_date`` and rebalance on it to coalesce small partitions and split skewed ones."""
    return alerts.withColumn("log_date", utc_date("logged_at")).hint(
        "rebalance", "log_date"
    )


def _find_cutoff_minute(alerts: DataFrame, min_count: int) -> int | None:
    """Return the latest minute with at least ``min_count`` alerts in or after it, or ``None``."""
    minute_counts = alerts.groupBy(
        period_index("logged_at", MINUTE).alias("minute")
    ).count()
    running_total = 0
    for minute, count in minute_counts.orderBy(F.desc("minute")).take(min_count):
        running_total += count
        if running_total >= min_count:
            return minute
    return None
