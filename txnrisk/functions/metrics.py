"""Confusion matrix and derived metrics for a binary classifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.numbers import ratio_or_zero

CONFUSION_CELLS = ("tp", "tn", "fp", "fn")


def confusion_cells(is_fraud: Column, is_flagged: Column) -> dict[str, Column]:
    """Return a row-level condition for each of ``tp``, ``tn``, ``fp`` and ``fn``."""
    return {
        "tp": is_fraud & is_flagged,
        "tn": ~is_fraud & ~is_flagged,
        "fp": ~is_fraud & is_flagged,
        "fn": is_fraud & ~is_flagged,
    }


def confusion_counts(is_fraud: Column, is_flagged: Column) -> list[Column]:
    """Return aggregate expressions that count ``tp``, ``tn``, ``fp`` and ``fn``."""
    cells = confusion_cells(is_fraud, is_flagged)
    return [F.count_if(condition).alias(name) for name, condition in cells.items()]


def fraud_precision() -> Column:
    """Return the fraction of flagged payments that are fraud; 0 if none are flagged."""
    return _correct_rate("tp", "fp").alias("fraud_precision")


def fraud_recall() -> Column:
    """Return the fraction of fraudulent payments that are flagged; 0 if there is no fraud."""
    return _correct_rate("tp", "fn").alias("fraud_recall")


def fraud_f1() -> Column:
    """Return the harmonic mean of fraud precision and recall; 0 if both are undefined."""
    return _f1("tp").alias("fraud_f1")


def accuracy() -> Column:
    """Return the fraction of payments that are classified correctly."""
    return _accuracy().alias("accuracy")


def weighted_scores() -> list[Column]:
    """Return accuracy, followed by F1, precision and recall weighted by class support."""
    return [
        accuracy(),
        _class_weighted_average(_f1("tp"), _f1("tn")).alias("weighted_f1"),
        _class_weighted_average(
            _correct_rate("tp", "fp"), _correct_rate("tn", "fn")
        ).alias("weighted_precision"),
        _accuracy().alias("weighted_recall"),
    ]


def _accuracy() -> Column:
    return ratio_or_zero(F.expr("tp + tn"), F.expr("tp + tn + fp + fn"))


def _correct_rate(correct_col: str, incorrect_col: str) -> Column:
    return ratio_or_zero(correct_col, F.col(correct_col) + F.col(incorrect_col))


def _f1(correct_col: str) -> Column:
    return ratio_or_zero(
        F.expr(f"2 * {correct_col}"), F.expr(f"2 * {correct_col} + fp + fn")
    )


def _class_weighted_average(fraud_metric: Column, valid_metric: Column) -> Column:
    n_fraud = F.expr("tp + fn")
    n_valid = F.expr("tn + fp")
    return ratio_or_zero(
        n_fraud * fraud_metric + n_valid * valid_metric, n_fraud + n_valid
    )
