"""Distributed connected components for graphs that may not fit on a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.joins import aggregate_for_skew_join
from txnrisk.llm.tasks import Batches, map_batches
from txnrisk.sources.scratch import materialize

LINK_SCHEMA = "node long, root long"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node in a (``node``, ``root``) edge list to the smallest node in its component.

    The smallest node itself has no output row. Two steps alternate, as in Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): each task contracts the edges in its
    partition, then pointer jumping redirects each edge to its root's parent. The edge count never
    grows, and high-degree nodes are split across tasks. Each step is materialized, so losing an
    executor requires recomputing at most one step.
    """
    contracted_df = _contract_edges(edges_df)
    while not _is_star_forest(contracted_df):
        parents_df = aggregate_for_skew_join(
            contracted_df, ["node"], F.min("root").alias("parent")
        )
        joined_df = contracted_df.join(
            parents_df.withColumnRenamed("node", "root"), "root", "left"
        )
        contracted_df = _contract_edges(
            joined_df.select("node", F.coalesce("parent", "root").alias("root"))
        )
    return contracted_df


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    rebalanced_df = edges_df.select("node", "root").hint("rebalance", "node")
    return materialize(map_batches(rebalanced_df, _contract_partition, LINK_SCHEMA))


def _contract_partition(batches: Batches) -> Batches:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return (
        degrees_df.filter((F.col("has_root") == 1) & (F.col("links") > 1)).count() == 0
    )
