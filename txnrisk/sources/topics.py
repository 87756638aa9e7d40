"""The payment topic, backed by Kafka or by files in a shared directory.

Both implementations accept records with ``send_no``, ``payload`` and an optional ``sent_at``, and
stream them back with ``schemas.MESSAGE_SCHEMA``, so jobs are independent of the backend.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schemas import MESSAGE_SCHEMA
from txnrisk.sources.batch_tables import BatchTable

KAFKA_SCHEME = "kafka://"
DEFAULT_TOPIC = "transactions"
MESSAGES_PER_FILE = 100_000
KAFKA_BATCH_SIZE = 10_000_000

# A Kafka message ID packs the partition into this many low bits and the offset into the rest.
_PARTITION_BITS = 16


class Topic(Protocol):
    """An append-only log of unkeyed messages."""

    def publish(self, records: DataFrame) -> None:
        """Append records to the topic."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame starting from the earliest message."""


def open_topic(
    spark: SparkSession, address: str, batch_size: int | None = None
) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port...][/name]`` URI or a directory path.

    ``batch_size`` is the maximum number of messages per micro-batch.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError(f"The batch size must be positive, but is {batch_size}")
    if not address.startswith(KAFKA_SCHEME):
        return FileTopic(spark, address, batch_size)
    servers, _, topic_name = address.removeprefix(KAFKA_SCHEME).partition("/")
    max_records = batch_size or KAFKA_BATCH_SIZE
    return KafkaTopic(
        spark, servers, topic_name or DEFAULT_TOPIC, records_per_batch=max_records
    )


class FileTopic:
    """A topic backed by Parquet files. Each ``publish`` call is atomic.

    Streams read whole files, so the ``batch_size`` limit is only guaranteed for messages published
    with the same setting.
    """

    def __init__(self, spark: SparkSession, path: str, batch_size: int | None = None):
        rows_per_file = min(batch_size or MESSAGES_PER_FILE, MESSAGES_PER_FILE)
        self._log = BatchTable(spark, path, MESSAGE_SCHEMA, rows_per_file=rows_per_file)
        self._files_per_batch = batch_size // rows_per_file if batch_size else None

    def publish(self, records: DataFrame) -> None:
        """Append records. Each ID is the current maximum plus ``send_no`` (must be positive)."""
        max_message_id = self.read().agg(F.max("message_id")).first()[0] or 0
        messages = records.select(
            (F.col("send_no").cast("bigint") + max_message_id).alias("message_id"),
            F.spark_partition_id().alias("partition_no"),
            _sent_at(records).alias("sent_at"),
            F.col("payload").cast("binary"),
        )
        self._log.add_new(messages)

    def read(self) -> DataFrame:
        """Return all messages published so far."""
        return self._log.read()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame starting from the earliest message."""
        return self._log.stream(self._files_per_batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires the ``spark-sql-kafka-0-10`` connector.

    ``options`` (e.g. ``kafka.security.protocol``) are passed through to the connector. Delivery is
    at-least-once: a retried task writes its records again at new offsets.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    retries: int = 5
    records_per_batch: int = KAFKA_BATCH_SIZE
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame) -> None:
        """Write records to Kafka in parallel from the executors."""
        to_kafka_records(records).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame. A restarted query resumes from its checkpointed offsets."""
        reader = self.spark.readStream.format("kafka").options(**self.source_options())
        return from_kafka_records(reader.load())

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.retries": str(self.retries),
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def source_options(self) -> dict[str, str]:
        """Return the Kafka source options. Large partitions are split across multiple tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.records_per_batch),
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema: a binary ``value`` with no key."""
    return records.select(F.col("payload").cast("binary").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages with unique IDs that are stable across replays."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").alias("payload"),
    )


def _sent_at(records: DataFrame) -> Column:
    return F.col("sent_at") if "sent_at" in records.columns else F.current_timestamp()
