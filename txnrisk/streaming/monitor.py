"""Incremental updates of the live view from the alert stream."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.monitor import (
    LIVE_VIEW_SCHEMA,
    VIEW_SIZE,
    live_view,
    take_latest,
)
from txnrisk.schemas import ALERT_COLUMNS
from txnrisk.sources.batch_tables import SnapshotTable
from txnrisk.streaming.job import StreamJob

REFRESH_INTERVAL = "2 seconds"


class LiveMonitor(StreamJob):
    """Publishes a full snapshot of the live view to ``<folder>/view`` after each micro-batch.

    Each refresh merges the batch's latest alerts into the previous snapshot, so its cost is
    independent of the alert log's size. Late-arriving alerts are ordered by ``logged_at``.
    """

    def __init__(self, spark: SparkSession, folder: str, view_size: int = VIEW_SIZE):
        super().__init__(spark, folder)
        self.view = SnapshotTable(spark, f"{folder}/view", LIVE_VIEW_SCHEMA)
        self.view_size = view_size

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the view, deduplicating by ``alert_id``."""
        # During compaction, a batch may read the same alert from both the old and the new file.
        candidates = take_latest(batch_df, 2 * self.view_size).union(
            self.read().select(*ALERT_COLUMNS)
        )
        view = live_view(candidates.dropDuplicates(["alert_id"]), self.view_size)
        self.view.publish(view, batch_id)

    def read(self) -> DataFrame:
        """Return the current view."""
        return self.view.read()
