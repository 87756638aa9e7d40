"""Message deduplication by payload, with no limit on the time between duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.batch_tables import BucketedTable
from txnrisk.streaming.job import StreamJob

PAYLOAD_RECORD_SCHEMA = (
    "digest binary, first_message_id bigint, first_sent_at timestamp, last_sent_at timestamp, "
    "copies bigint"
)
LEDGER_BUCKETS = 32


def aggregate_by_payload(messages: DataFrame) -> DataFrame:
    """Return one ``PAYLOAD_RECORD_SCHEMA`` row per distinct non-empty payload.

    Grouping by SHA-256 digest shuffles a 32-byte key instead of the full payload.
    """
    payload_records = messages.filter(F.octet_length("payload") > 0).select(
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        F.col("message_id").alias("first_message_id"),
        F.col("sent_at").alias("first_sent_at"),
        F.col("sent_at").alias("last_sent_at"),
        F.lit(1).alias("copies"),
    )
    return merge_records(payload_records)


def merge_records(records: DataFrame) -> DataFrame:
    """Merge records by payload digest. The merge is commutative and associative."""
    return records.groupBy("digest").agg(
        F.min("first_message_id").alias("first_message_id"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("copies").alias("copies"),
    )


class DuplicatePayloadLedger(StreamJob):
    """Upserts each micro-batch into ``<folder>/ledger``, which has one record per payload.

    Duplicates can arrive at any time, so records never expire and are stored in Parquet rather
    than in the state store. They are bucketed by digest, and each batch rewrites only the affected
    buckets. ``num_buckets`` must not change once the ledger has been created.
    """

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = LEDGER_BUCKETS
    ):
        super().__init__(spark, folder)
        bucket_expr = F.pmod(F.xxhash64("digest"), num_buckets)
        self.ledger = BucketedTable(
            spark, f"{folder}/ledger", PAYLOAD_RECORD_SCHEMA, bucket_expr
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch into the ledger."""
        self.ledger.merge(batch_id, aggregate_by_payload(batch_df), merge_records)

    def read(self) -> DataFrame:
        """Return one record per distinct payload seen so far."""
        return self.ledger.read()
