"""A random forest given as a table of nodes, applied as a plain Spark SQL expression.

The table is a neutral format for forests fitted anywhere. In each tree node 1 is the root, and a
payment goes from node n to 2n if its feature is at most ``split_at``, else to 2n + 1.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import create_small_df, with_columns_evaluated_once
from txnrisk.functions.numbers import all_finite, rounded_sort_key, nested_literal
from txnrisk.functions.risk import HIGH_RISK_THRESHOLD
from txnrisk.schemas import FEATURES, FOREST_NODE_SCHEMA

# The forest is inlined into the query plan, so its size is capped. The default forest has at most
# 1,260 nodes. Store much larger ones in Spark ML format and load them with ``FittedModel``.
MAX_NODES = 50_000


@dataclass(frozen=True)
class Node:
    """A row of the node table. The weights count the training rows that reached the node."""

    tree_id: int
    node_no: int
    feature_name: str | None
    split_at: float | None
    valid_weight: float
    fraud_weight: float

    @property
    def is_leaf(self) -> bool:
        """Whether the node lacks a split feature or threshold."""
        return self.feature_name is None or self.split_at is None

    @property
    def fraud_share(self) -> float:
        """The fraud rate among the node's training rows."""
        return self.fraud_weight / (self.valid_weight + self.fraud_weight)


class NodeForest:
    """A random forest that scores a payment as the mean fraud rate of the leaves it reaches.

    Tables with more than ``max_nodes`` rows are rejected because every node is inlined into the
    query plan.
    """

    features = FEATURES

    def __init__(self, nodes_df: DataFrame, max_nodes: int = MAX_NODES):
        rows = nodes_df.select(*Node.__dataclass_fields__).take(max_nodes + 1)
        if not rows:
            raise ValueError("The forest has no nodes")
        if len(rows) > max_nodes:
            raise ValueError(f"The forest has more than {max_nodes} nodes")
        self._spark = nodes_df.sparkSession
        self._nodes = {(row.tree_id, row.node_no): Node(*row) for row in rows}
        self._roots = [
            self._node(tree_id, 1) for tree_id in sorted({row.tree_id for row in rows})
        ]
        self._credits = dict(self._leaf_credits(self._roots, [0.0] * len(FEATURES)))

    def probability(self) -> Column:
        """Build the fraud probability expression. Assumes all features are finite."""
        tree_exprs = self._trees_sql(lambda leaf: f"{leaf.fraud_share!r}D")
        return F.expr(_sum_sql(tree_exprs)) / len(tree_exprs)

    def score(self, payments: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the fraud probability, which is null unless all of the row's features are finite."""
        probability = F.when(all_finite(FEATURES), self.probability())
        return with_columns_evaluated_once(payments, probability.alias(output_col))

    def explain(
        self, payments: DataFrame, min_probability: float = HIGH_RISK_THRESHOLD
    ) -> DataFrame:
        """Return flagged payments with their ``top_feature`` and its ``contribution``.

        A payment is flagged if it scores at least ``min_probability``. Each split on a decision
        path attributes the change in fraud rate to the split feature. A path's contributions
        depend only on its leaf, so they are precomputed and looked up by leaf. Ties go to the
        earlier feature.
        """
        leaf_indices = {leaf: i for i, leaf in enumerate(self._credits)}
        leaves = F.expr(
            f"array({', '.join(self._trees_sql(lambda leaf: str(leaf_indices[leaf])))})"
        )
        leaf_contributions = nested_literal(
            list(self._credits.values()), "array<array<double>>"
        )
        mean_contributions = F.aggregate(
            "_leaves",
            nested_literal([0.0] * len(FEATURES), "array<double>"),
            lambda acc, leaf: F.zip_with(
                acc, leaf_contributions[leaf], lambda left, right: left + right
            ),
            lambda acc: F.transform(acc, lambda total: total / len(self._roots)),
        )
        sort_keys = F.transform("_contributions", lambda value: rounded_sort_key(value))
        top_index = (F.array_position(sort_keys, F.array_max(sort_keys)) - 1).cast(
            "int"
        )

        flagged_df = self.score(payments).filter(
            F.col("probability") >= min_probability
        )
        return (
            with_columns_evaluated_once(flagged_df, leaves.alias("_leaves"))
            .withColumn("_contributions", mean_contributions)
            .withColumn("_top", top_index)
            .withColumn(
                "top_feature", nested_literal(FEATURES, "array<string>")[F.col("_top")]
            )
            .withColumn("contribution", F.col("_contributions")[F.col("_top")])
            .drop("_leaves", "_contributions", "_top")
        )

    def save(self, path: str) -> None:
        """Save the node table as Parquet. ``path`` must not already exist."""
        create_small_df(
            self._spark, map(asdict, self._nodes.values()), FOREST_NODE_SCHEMA
        ).write.parquet(path)

    def _node(self, tree_id: int, node_no: int) -> Node:
        node = self._nodes.get((tree_id, node_no))
        if node is None:
            raise ValueError(f"Tree {tree_id} lacks node {node_no}")
        if not (
            node.is_leaf
            or (node.feature_name in FEATURES and math.isfinite(node.split_at))
        ):
            raise ValueError(f"Node {node_no} of tree {tree_id} has no usable split")
        return node

    def _children(self, node: Node) -> list[Node]:
        return [
            self._node(node.tree_id, 2 * node.node_no + offset) for offset in (0, 1)
        ]

    def _leaf_credits(
        self,
        nodes: Iterable[Node],
        parent_contributions: list[float],
        parent: Node | None = None,
    ) -> Iterator[tuple[Node, list[float]]]:
        """Yield each leaf under ``nodes`` with the feature contributions summed along its path."""
        for node in nodes:
            contributions = parent_contributions.copy()
            if parent is not None:
                contributions[FEATURES.index(parent.feature_name)] += (
                    node.fraud_share - parent.fraud_share
                )
            if node.is_leaf:
                yield node, contributions
            else:
                yield from self._leaf_credits(self._children(node), contributions, node)

    def _trees_sql(self, leaf_to_sql: Callable[[Node], str]) -> list[str]:
        def node_to_sql(node: Node) -> str:
            if node.is_leaf:
                return leaf_to_sql(node)
            left, right = map(node_to_sql, self._children(node))
            return f"if({node.feature_name} <= {node.split_at!r}D, {left}, {right})"

        return [node_to_sql(root) for root in self._roots]


def _sum_sql(terms: list[str], chunk_size: int = 32) -> str:
    """Build a left-to-right SQL sum, chunked to limit expression depth for large forests."""
    chunks = [
        f"({' + '.join(terms[start : start + chunk_size])})"
        for start in range(0, len(terms), chunk_size)
    ]
    return chunks[0] if len(chunks) == 1 else _sum_sql(chunks, chunk_size)
