"""Export a fitted Spark ML random forest as a node table."""

from dataclasses import asdict

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from txnrisk.frames import create_small_df
from txnrisk.models.classifiers import FittedModel
from txnrisk.models.node_forest import MAX_NODES, Node
from txnrisk.schemas import FEATURES, FOREST_NODE_SCHEMA
from txnrisk.sources.scratch import resolve_output_dir


def node_table(
    spark: SparkSession, forest: FittedModel, max_nodes: int = MAX_NODES
) -> DataFrame:
    """Convert a fitted forest to ``FOREST_NODE_SCHEMA`` rows for ``NodeForest`` and other systems.

    Spark ML exposes per-node class weights only in its saved files, so the model is saved and
    read back. Raises ``ValueError`` if the forest has more than ``max_nodes`` nodes.
    """
    is_forest = isinstance(forest.classifier, RandomForestClassificationModel)
    if not is_forest or tuple(forest.features) != FEATURES:
        raise ValueError("Only forests on the 30 features are exported")
    if forest.classifier.totalNumNodes > max_nodes:
        raise ValueError(f"The forest has more than {max_nodes} nodes")
    path = f"{resolve_output_dir(spark)}/forest"
    forest.classifier.save(path)
    node_rows = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )

    # Sorting by saved ID visits parents before children, so any node not yet numbered is a root.
    nodes, node_numbers = [], {}
    for row in sorted(node_rows, key=lambda row: (row.treeID, row.id)):
        node_no = node_numbers.get((row.treeID, row.id), 1)
        split = (None, None)
        if row.leftChild >= 0:
            node_numbers[row.treeID, row.leftChild] = 2 * node_no
            node_numbers[row.treeID, row.rightChild] = 2 * node_no + 1
            split = (
                FEATURES[row.split.featureIndex],
                row.split.leftCategoriesOrThreshold[0],
            )
        nodes.append(Node(row.treeID, node_no, *split, *row.impurityStats))
    return create_small_df(spark, map(asdict, nodes), FOREST_NODE_SCHEMA)
