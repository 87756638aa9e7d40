"""Replay CSV exports to the payment topic.

Lines are shuffled to spread fraud across the stream. Both jobs read the first existing input and
return the published messages: ``line_id``, ``send_no`` (1-based) and ``payload``.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.operators.headers import encode_by_header
from txnrisk.operators.messages import encode_lines
from txnrisk.operators.ordering import with_global_row_number
from txnrisk.operators.sampling import Sampler
from txnrisk.sources import filesystem
from txnrisk.sources.csv_files import read_export_lines, read_standard_lines
from txnrisk.sources.tables import MIN_BYTES_PER_TASK
from txnrisk.sources.topics import Topic

log = logging.getLogger(__name__)

# Input size bounds per sort task: Spark's minimum coalesced partition size and maximum split size.
# Smaller tasks would spread a small export over many underfilled topic files, and thus batches.
MIN_SORT_BYTES = 1024 * 1024
MAX_SORT_BYTES = 128 * 1024 * 1024


def publish_exports(
    spark: SparkSession,
    inputs: str | Sequence[str],
    topic: Topic,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish each all-numeric line as a JSON message, with field names from its file's header."""
    messages_df = encode_by_header(read_export_lines(spark, inputs))
    return _publish_to_topic(
        Sampler("line_id", seed).shuffle(
            messages_df, _get_sort_partition_count(spark, inputs)
        ),
        topic,
    )


def publish_by_position(
    spark: SparkSession,
    inputs: str | Sequence[str],
    topic: Topic,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish each payment line from files in the 31-column layout as a JSON message."""
    lines_df = read_standard_lines(spark, inputs).select("line_id", "line_text")
    return _publish_to_topic(
        encode_lines(lines_df.orderBy(*Sampler("line_id", seed).shuffled_order())),
        topic,
    )


def _get_sort_partition_count(spark: SparkSession, inputs: str | Sequence[str]) -> int:
    """Return the shuffle partition count, lowered for small inputs and raised for large ones."""
    path = filesystem.find_first_existing_path(spark, inputs)
    input_bytes = filesystem.glob_size_in_bytes(spark, path)
    # Parquet is compressed, so it uses a lower minimum size per task.
    min_task_bytes = (
        MIN_BYTES_PER_TASK if path.rstrip("/").endswith(".parquet") else MIN_SORT_BYTES
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        min(shuffle_partitions, input_bytes // min_task_bytes),
        math.ceil(input_bytes / MAX_SORT_BYTES),
    )


def _publish_to_topic(shuffled_df: DataFrame, topic: Topic) -> DataFrame:
    counts: list[int] = []
    outbox_df = with_global_row_number(
        shuffled_df.select("line_id", "payload"), "send_no", on_count=counts.append
    )
    topic.publish(outbox_df)
    log.info("Sent %d messages", counts[0])
    return outbox_df.select("line_id", "send_no", "payload")
