"""Rescore payments with a random forest, replacing stored fallback-rule verdicts."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import scoring
from txnrisk.sources.batch_tables import SnapshotTable


class VerdictTable:
    """A versioned table holding the current verdict for each ``txn_id``.

    Each upsert writes a full snapshot, which suits rescoring because nearly every row changes.
    An interrupted upsert leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, scoring.VERDICT_SCHEMA, keep=2)

    def exists(self) -> bool:
        """Check whether the table has a committed version."""
        return self._table.version() >= 0

    def upsert(self, verdicts_df: DataFrame) -> None:
        """Upsert verdicts, creating the table if it does not exist."""
        merged_df = (
            scoring.upsert_verdicts(self.read(), verdicts_df)
            if self.exists()
            else verdicts_df
        )
        self._table.publish(merged_df)

    def add_missing(self, verdicts_df: DataFrame) -> None:
        """Insert the verdicts whose ``txn_id`` is not already in the table."""
        new_df = (
            verdicts_df.join(self.read(), "txn_id", "left_anti")
            if self.exists()
            else verdicts_df
        )
        if not self.exists() or not new_df.isEmpty():
            self._table.publish(self.read().unionByName(new_df))

    def read(self) -> DataFrame:
        """Read the current verdicts."""
        return self._table.read()


def rescore_with_forest(
    payments_df: DataFrame, model: scoring.Model, path: str
) -> DataFrame:
    """Upsert verdicts for the payments the model can score, and read back the updated table.

    Payments missing from the table are first inserted with the fallback rule's verdict.
    """
    table = VerdictTable(payments_df.sparkSession, path)
    table.add_missing(scoring.to_verdicts(scoring.score_with_rule(payments_df), "rule"))
    table.upsert(
        scoring.to_verdicts(scoring.score_with_model(payments_df, model), "forest")
    )
    return table.read()
