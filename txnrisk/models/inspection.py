"""Fit models and report their feature importances and coefficients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import create_small_df
from txnrisk.models.classifiers import coefficients, fit, log_odds, logistic_regression
from txnrisk.models.experiments import Experiment
from txnrisk.operators.sampling import count_classes, is_fraud

# Stopping criteria that let the optimiser run until the loss converges.
CONVERGENCE_ITERATIONS = 500
CONVERGENCE_TOLERANCE = 1e-8


def forest_importance(experiment: Experiment) -> DataFrame:
    """Rank features by impurity-based importance in a random forest fitted on balanced data."""
    forest = experiment.fit_forest()
    importances = zip(
        forest.features, forest.classifier.featureImportances.toArray(), strict=True
    )
    records = (
        {"feature_name": name, "importance": float(importance), "importance_rank": rank}
        for rank, (name, importance) in enumerate(
            sorted(importances, key=lambda pair: -pair[1]), start=1
        )
    )
    schema = "feature_name string, importance double, importance_rank int"
    return create_small_df(experiment.rows.sparkSession, records, schema)


def logistic_coefficients(experiment: Experiment) -> DataFrame:
    """Fit maximum-likelihood coefficients on all usable rows, on the original feature scale.

    ``log_loss`` is recomputed from the returned coefficients, not taken from the optimiser.
    """
    counts = count_classes(experiment.rows)
    counts.require_both()
    estimator = logistic_regression(CONVERGENCE_ITERATIONS, CONVERGENCE_TOLERANCE)
    model = fit(estimator, experiment.rows, experiment.features)
    log_loss = experiment.rows.agg(F.avg(_log_loss(log_odds(model)))).first()[0]
    records = (
        {
            "term": term,
            "coefficient": value,
            "train_rows": counts.total,
            "log_loss": log_loss,
        }
        for term, value in {
            "intercept": model.classifier.intercept,
            **coefficients(model),
        }.items()
    )
    schema = "term string, coefficient double, train_rows bigint, log_loss double"
    return create_small_df(experiment.rows.sparkSession, records, schema)


def _log_loss(fraud_log_odds: Column) -> Column:
    """Compute the per-row negative log-likelihood, avoiding overflow and loss of precision."""
    negative_margin = fraud_log_odds * F.when(is_fraud(), -1).otherwise(1)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
