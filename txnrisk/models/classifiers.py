"""Fit Spark ML classifiers on payments and score payments with the fitted models."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.frames import with_columns_evaluated_once
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.numbers import all_finite
from txnrisk.operators.evaluation import FOREST, LOGISTIC
from txnrisk.schemas import FEATURES, FRAUD, LABEL
from txnrisk.session import run_concurrently

# Target partition count for training data, subject to the rows-per-partition limits below.
PREFERRED_PARTITIONS = 32
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 500_000

_VECTOR_COLUMN = "feature_vector"
# Label metadata that lets Spark ML skip the scan to infer the number of classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def logistic_regression(
    max_iterations: int = 10, tolerance: float = 1e-6
) -> LogisticRegression:
    """Create an unregularised logistic regression with an intercept."""
    return LogisticRegression(maxIter=max_iterations, tol=tolerance, regParam=0.0)


def random_forest(
    num_trees: int = 20, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Create a random forest (bootstrap, Gini impurity, 32 bins, 6 of 30 features per split)."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)


def default_classifiers(seed: int = DEFAULT_SEED) -> dict[str, Estimator]:
    """Return the two default classifiers for model comparisons, keyed by name."""
    return {LOGISTIC: logistic_regression(), FOREST: random_forest(seed=seed)}


class FittedModel:
    """A fitted two-stage pipeline: an assembler, which fixes the feature order, and a classifier.

    Logistic regression is scored with the ``expression`` column; other classifiers use their own
    ``transform`` method.
    """

    def __init__(self, pipeline_model: PipelineModel):
        self._stages = pipeline_model
        self.assembler, self.classifier = pipeline_model.stages
        self.expression: Column | None = None
        if isinstance(self.classifier, LogisticRegressionModel):
            # An expression also avoids serialising the training summary, which references the
            # SparkSession, into tasks.
            self.expression = 1 / (1 + F.exp(-log_odds(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedModel":
        """Load a model using only the files saved at ``path``."""
        return cls(PipelineModel.read().session(spark).load(path))

    @property
    def features(self) -> list[str]:
        """The input columns, in the order the model expects."""
        return self.assembler.getInputCols()

    def save(self, path: str) -> None:
        """Save the model in Spark ML format. ``path`` must not already exist."""
        self._stages.save(path)

    def score(self, payments: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the fraud probability, which is null unless all of the row's features are finite."""
        scored_df, probabilities = _with_probabilities(payments, [self])
        probability = F.when(all_finite(self.features), probabilities[0]).alias(
            output_col
        )
        return with_columns_evaluated_once(scored_df, probability).select(
            *payments.drop(output_col).columns, output_col
        )


def score_with_models(
    payments: DataFrame,
    models: Sequence[FittedModel],
    row_filters: Sequence[Column] | None = None,
) -> DataFrame:
    """Return the label, zero-based ``model_no`` and ``probability`` for each payment and model.

    Payments are read and assembled once for all models, and their features must be finite.
    ``row_filters`` holds one predicate per model; each model scores only the matching payments.
    """
    scored_df, probabilities = _with_probabilities(payments, models)
    if row_filters is not None:
        probabilities = [
            F.when(*pair) for pair in zip(row_filters, probabilities, strict=True)
        ]
    return (
        with_columns_evaluated_once(scored_df, F.array(*probabilities).alias("chances"))
        .select(LABEL, F.posexplode("chances").alias("model_no", "probability"))
        .filter(F.col("probability").isNotNull())
    )


def coefficients(model: FittedModel) -> dict[str, float]:
    """Return the logistic regression coefficient for each feature, on its original scale."""
    weights = model.classifier.coefficients.toArray().tolist()
    return dict(zip(model.features, weights, strict=True))


def log_odds(model: FittedModel) -> Column:
    """Build the fraud log-odds expression for a logistic regression model."""
    terms = (f"`{name}` * {weight!r}D" for name, weight in coefficients(model).items())
    return F.expr(" + ".join(terms)) + model.classifier.intercept


@contextmanager
def training_set(rows: DataFrame, expected_rows: int, key: str) -> Iterator[DataFrame]:
    """Repartition and cache rows for iterative training, and unpersist them on exit.

    Undersampling leaves many nearly empty partitions that add overhead to every pass, so the rows
    are repartitioned first. A random forest bootstraps per partition, so partitioning depends only
    on the keys and the row count. This makes a seeded fit reproducible across clusters and file
    layouts. Partitions on a lost executor are recomputed from the source.
    """
    num_partitions = max(
        math.ceil(expected_rows / MAX_PARTITION_ROWS),
        min(PREFERRED_PARTITIONS, expected_rows // MIN_PARTITION_ROWS + 1),
    )
    cached_df = (
        rows.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def fit(
    classifier: Estimator, rows: DataFrame, features: Sequence[str] = FEATURES
) -> FittedModel:
    """Fit any probabilistic Spark ML classifier. Fails if a feature value is missing."""
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=_VECTOR_COLUMN, handleInvalid="keep"
    )
    column_params = {classifier.featuresCol: _VECTOR_COLUMN, classifier.labelCol: LABEL}
    label = F.col(LABEL).alias(LABEL, metadata=_BINARY_LABEL_METADATA)
    model = classifier.fit(
        assembler.transform(rows).select(_VECTOR_COLUMN, label), column_params
    )
    return FittedModel(PipelineModel([assembler, model]))


def fit_in_parallel(
    tasks: Sequence[tuple[Estimator, DataFrame]], features: Sequence[str] = FEATURES
) -> list[FittedModel]:
    """Fit the classifiers concurrently, each on its own training DataFrame."""
    spark = tasks[0][1].sparkSession
    return run_concurrently(spark, [partial(fit, *task, features) for task in tasks])


def _with_probabilities(
    payments: DataFrame, models: Sequence[FittedModel]
) -> tuple[DataFrame, list[Column]]:
    """Return the payments with intermediate columns, and a fraud probability column per model."""
    scored_df, probabilities = payments, []
    for model_no, model in enumerate(models):
        if model.expression is not None:
            probabilities.append(model.expression)
            continue
        if scored_df is payments:
            scored_df = model.assembler.transform(payments)
        classifier = model.classifier
        probability_col = f"_chances_{model_no}"
        output_params = {
            classifier.probabilityCol: probability_col,
            classifier.rawPredictionCol: "",
            classifier.predictionCol: "",
        }
        scored_df = classifier.transform(scored_df, output_params)
        probabilities.append(vector_to_array(probability_col)[FRAUD])
    return scored_df, probabilities
