"""Versioned storage for the serving model."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from txnrisk.models.classifiers import FittedModel
from txnrisk.models.node_forest import MAX_NODES, NodeForest
from txnrisk.operators.scoring import Model
from txnrisk.schemas import FOREST_NODE_SCHEMA
from txnrisk.sources import filesystem


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a Spark ML model or a Parquet node table. Raises if the model is missing."""
    if "metadata" in filesystem.list_names(spark, path):
        return FittedModel.load(spark, path)
    return load_node_forest(spark, path)


def load_node_forest(
    spark: SparkSession, path: str, max_nodes: int = MAX_NODES
) -> NodeForest:
    """Load a forest from a Parquet node table. Raises ``FileNotFoundError`` if it is missing."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no saved model at {path}")
    return NodeForest(spark.read.schema(FOREST_NODE_SCHEMA).parquet(path), max_nodes)


class ModelStore:
    """A directory of ``version=<n>`` models, where the latest version is the serving model.

    New versions are published atomically, so a running scorer never reads a partially written
    model. Earlier versions are retained because stored alerts reference the version that scored
    them. A path containing a single unversioned model is read as version 0.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._loaded: tuple[int, Model] | None = None

    def version(self) -> int:
        """Return the version of the serving model."""
        return max(
            filesystem.list_partition_numbers(self.spark, self.path, "version"),
            default=0,
        )

    def save(self, model: Model, header_names: Mapping[str, str] | None = None) -> int:
        """Publish a new serving model and return its version.

        ``header_names`` gives each feature's column name in the export files. It is saved with
        the model as ``features.json``.
        """
        version = self.version() + 1
        with filesystem.creating(self.spark, self._folder(version)) as staging:
            model.save(staging.path)
            if header_names:
                features_json = json.dumps(header_names, indent=2).encode()
                filesystem.write_bytes(
                    self.spark, f"{staging.path}/features.json", features_json
                )
        return version

    def current(self) -> tuple[int, Model]:
        """Return the serving version and model, reloading only if the version has changed."""
        version = self.version()
        if self._loaded is None or self._loaded[0] != version:
            self._loaded = version, load_model(self.spark, self._folder(version))
        return self._loaded

    def load(self) -> Model:
        """Return the serving model."""
        return self.current()[1]

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}" if version else self.path
