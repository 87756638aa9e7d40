"""Join helpers for skewed keys and rows with large text columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.scratch import broadcast_if_small


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key, keeping the result eligible for skew join optimization.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join.
    The redundant grouping column prevents the join from reusing this aggregate's partitioning.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_hash")).agg(*aggregates).drop("_hash")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without sending a whole group to one task like a window."""
    return df.join(aggregate_for_skew_join(df, keys, *aggregates), list(keys))


def join_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow DataFrame keyed by ``doc_id`` and ``text_hash``.

    The hash, ``xxhash64(text)``, disambiguates documents with null or duplicate ids.
    """
    keys = broadcast_if_small(doc_keys)
    same_text = F.xxhash64(docs["text"]) == keys["text_hash"]
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & same_text, how)
