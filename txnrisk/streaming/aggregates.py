"""Streaming aggregations over messages.

No watermark is set, because late messages must always be counted. State still stays small: one row
per topic partition, 15-minute slide or hour, regardless of message volume. The aggregations also
work on batch DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions import metrics
from txnrisk.functions.clock import HOUR, period_index, period_start
from txnrisk.functions.numbers import sum_where
from txnrisk.functions.risk import HIGH_RISK, MEDIUM_RISK, NORMAL, in_tier, tier_counts
from txnrisk.operators import scoring
from txnrisk.operators.sampling import is_fraud, is_labelled
from txnrisk.session import session_setting
from txnrisk.sources.batch_tables import SnapshotTable
from txnrisk.streaming.job import StreamJob

# Each task shuffles one partial aggregate per key, so a few state partitions are enough at any
# volume. Each partition adds a checkpoint file per micro-batch.
STATE_PARTITIONS = 4


def partition_totals(messages: DataFrame) -> DataFrame:
    """Count messages per topic partition: total, rejected and by rule-based risk tier."""
    is_accepted = scoring.is_accepted()
    return (
        scoring.score_messages_with_rule(messages)
        .groupBy("partition_no")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_accepted).alias("rejected"),
            F.count_if(is_accepted & in_tier(HIGH_RISK)).alias("high_alerts"),
            F.count_if(is_accepted & in_tier(MEDIUM_RISK)).alias("medium_alerts"),
            F.count_if(is_accepted & in_tier(NORMAL)).alias("normal_alerts"),
            F.max("message_id").alias("last_message_id"),
            F.max("sent_at").alias("latest_sent_at"),
        )
    )


def aggregate_tiers_by_window(
    messages: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute rule-based tier counts and total flagged amount per sliding ``sent_at`` window."""
    windowed = (
        scoring.score_messages_with_rule(messages)
        .filter(scoring.is_accepted())
        .groupBy(F.window("sent_at", window_duration, slide_duration))
        .agg(
            *(count_expr.alias(name) for name, count_expr in tier_counts().items()),
            sum_where(~in_tier(NORMAL), "amount").alias("flagged_amount"),
        )
    )
    return windowed.select(
        F.col("window.start").alias("window_start"), *windowed.columns[1:]
    )


def hourly_confusion_matrix(messages: DataFrame, model: scoring.Model) -> DataFrame:
    """Compute a model's confusion matrix per UTC hour for messages labelled 0 or 1."""
    hour_start = period_start(period_index("sent_at", HOUR), HOUR)
    return (
        scoring.score_messages_with_model(messages, model)
        .filter(scoring.is_accepted() & is_labelled())
        .groupBy(hour_start.alias("hour_start"))
        .agg(*metrics.confusion_counts(is_fraud(), is_fraud("prediction")))
        .select("*", metrics.accuracy())
    )


class AggregateSnapshotSink(StreamJob):
    """Publishes a full aggregation snapshot to ``<folder>/figures`` after each micro-batch."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder)
        self.figures = SnapshotTable(spark, f"{folder}/figures", schema)

    def start(
        self, source: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the ``source`` aggregation. The query captures the session config at startup."""
        with session_setting(
            self.spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
        ):
            return super().start(source, trigger_interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the aggregates as a new snapshot."""
        if not self.figures.publish(batch_df, batch_id):
            # Spark only commits state when a batch is evaluated, so force evaluation on replay.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        """Return the latest aggregate snapshot."""
        return self.figures.read()
