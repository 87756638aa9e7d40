"""Experiments that train and evaluate classifiers on labelled payments.

An experiment on balanced data scans the payments three times, regardless of the number of models:
to count the classes, to cache the sample and to score the test set.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.frames import create_small_df
from txnrisk.functions import metrics
from txnrisk.models.classifiers import (
    FittedModel,
    fit_in_parallel,
    random_forest,
    score_with_models,
    default_classifiers,
    training_set,
)
from txnrisk.operators.curves import model_metrics
from txnrisk.operators.features import usable_rows
from txnrisk.operators.sampling import (
    DROPPED,
    DEFAULT_SAMPLER,
    TEST,
    TRAIN,
    ClassCounts,
    Sampler,
    class_count_aggregates,
    count_classes,
)
from txnrisk.schemas import FEATURES, LABEL
from txnrisk.sources.scratch import short_lived

log = logging.getLogger(__name__)

Classifiers = Mapping[str, Estimator]

TUNED_TREES = (20, 40)
TUNED_DEPTHS = (3, 5, 8)
FIRST_DAY_SECONDS = 86_400

# Superset of the per-model result columns; each experiment selects the ones it populates.
_TRIAL_SCHEMA = (
    "model_name string, training string, fold_no int, num_trees int, max_depth int, "
    "usable_rows bigint, fraud_rows bigint, valid_rows bigint, train_rows bigint, "
    "train_frauds bigint, test_rows bigint, test_frauds bigint, "
    "tp bigint, tn bigint, fp bigint, fn bigint, roc_auc double, is_best boolean"
)


@dataclass(frozen=True)
class EvaluationResult:
    """Test set metrics for one model. ``roc_auc`` is ``None`` unless both classes are present."""

    tp: int = 0
    tn: int = 0
    fp: int = 0
    fn: int = 0
    roc_auc: float | None = None

    @property
    def tested_on(self) -> ClassCounts:
        """The class counts of the test set."""
        return ClassCounts(self.tp + self.fn, self.tn + self.fp)

    def record(self, **trial_metadata) -> dict:
        """Combine the trial metadata, test set counts and metrics into one record."""
        test_counts = {
            "test_rows": self.tested_on.total,
            "test_frauds": self.tested_on.fraud_rows,
        }
        return trial_metadata | test_counts | asdict(self)


@dataclass(frozen=True)
class BalancedFit:
    """Models fitted on the training set of a balanced split.

    ``rows`` holds all usable payments with their split assignment in ``side``, and ``counts``
    holds their class counts.
    """

    models: dict[str, FittedModel]
    rows: DataFrame
    counts: ClassCounts
    trained_on: ClassCounts


class Experiment:
    """Train and evaluate models on usable rows: those labelled 0 or 1, with finite features.

    ``classifiers`` arguments default to logistic regression and random forest.
    """

    def __init__(
        self,
        payments: DataFrame,
        sampler: Sampler = DEFAULT_SAMPLER,
        features: Sequence[str] = FEATURES,
    ):
        self.sampler = sampler
        self.features = features
        self.rows = usable_rows(payments, features).select(
            sampler.key, *features, LABEL
        )

    def fit_balanced(
        self, classifiers: Classifiers | None = None, counts: ClassCounts | None = None
    ) -> BalancedFit:
        """Undersample, split 80/20 and fit. Passing the usable rows' ``counts`` saves a scan."""
        classifiers = self._or_standard(classifiers)
        counts = counts or count_classes(self.rows)
        split_df = self.sampler.balance_then_split(self.rows, counts=counts)
        train_df = split_df.filter(F.col("side") == TRAIN)
        models, train_counts = self._fit(
            list(classifiers.values()), train_df, counts.balanced_total
        )
        return BalancedFit(
            dict(zip(classifiers, models, strict=True)), split_df, counts, train_counts
        )

    def test_balanced(self, balanced_fit: BalancedFit) -> DataFrame:
        """Return all metrics for each model on the test set of its balanced split."""
        test_df = balanced_fit.rows.filter(F.col("side") == TEST)
        results = _evaluate_models(list(balanced_fit.models.values()), test_df)
        log.info(
            "Undersampled %s to %s",
            balanced_fit.counts,
            balanced_fit.trained_on + results[0].tested_on,
        )
        row_counts = {
            **asdict(balanced_fit.counts),
            "train_rows": balanced_fit.trained_on.total,
        }
        records = [
            result.record(model_name=name, **row_counts)
            for name, result in zip(balanced_fit.models, results, strict=True)
        ]
        return self._table(records).select(
            "model_name",
            *row_counts,
            *metrics.CONFUSION_CELLS,
            *metrics.weighted_scores(),
            "roc_auc",
        )

    def fit_and_test_balanced(
        self, counts: ClassCounts
    ) -> tuple[BalancedFit, DataFrame]:
        """Combine ``fit_balanced`` and ``test_balanced`` in one scan by sharing a cached sample."""
        classifiers = default_classifiers(self.sampler.seed)
        split_df = self.sampler.balance_then_split(self.rows, counts=counts)
        balanced_df = split_df.filter(F.col("side") != DROPPED)
        with training_set(
            balanced_df, counts.balanced_total, self.sampler.key
        ) as cached_df:
            train_df = cached_df.filter(F.col("side") == TRAIN)
            models, train_counts = self._fit_cached(
                list(classifiers.values()), train_df
            )
            balanced_fit = BalancedFit(
                dict(zip(classifiers, models)), split_df, counts, train_counts
            )
            return balanced_fit, self.test_balanced(
                replace(balanced_fit, rows=cached_df)
            )

    def fit_forest(self, counts: ClassCounts | None = None) -> FittedModel:
        """Fit the default random forest on a balanced sample of all rows, with no holdout set."""
        estimator = random_forest(seed=self.sampler.seed)
        (forest,), _, _ = self._fit_undersampled([estimator], self.rows, counts)
        return forest

    def compare_at_true_prevalence(
        self, classifiers: Classifiers | None = None
    ) -> DataFrame:
        """Train with and without undersampling, and evaluate on the same unsampled holdout set."""
        classifiers = self._or_standard(classifiers)
        in_test = self.sampler.in_test()
        train_df = self.rows.filter(~in_test)
        counts = count_classes(train_df)
        balanced_df = train_df.filter(self.sampler.in_balanced(counts.keep_rate))
        with (
            training_set(train_df, counts.total, self.sampler.key) as full_df,
            training_set(
                balanced_df, counts.balanced_total, self.sampler.key
            ) as sampled_df,
        ):
            train_sets = {"all": full_df, "undersampled": sampled_df}
            train_sizes = {name: df.count() for name, df in train_sets.items()}
            grid = list(product(classifiers, train_sets))
            models = fit_in_parallel(
                [(classifiers[name], train_sets[dataset]) for name, dataset in grid],
                self.features,
            )

        results = _evaluate_models(models, self.rows.filter(in_test))
        usable_count = counts.total + results[0].tested_on.total
        records = [
            result.record(
                model_name=name,
                training=dataset,
                usable_rows=usable_count,
                train_rows=train_sizes[dataset],
            )
            for (name, dataset), result in zip(grid, results, strict=True)
        ]
        return self._table(records).select(
            "model_name",
            "training",
            "usable_rows",
            "train_rows",
            *_fraud_metric_columns(),
        )

    def out_of_time(
        self, cut_at: float = FIRST_DAY_SECONDS, classifiers: Classifiers | None = None
    ) -> DataFrame:
        """Train on a balanced sample of payments before ``cut_at``; test on all from then on."""
        classifiers = self._or_standard(classifiers)
        is_before_cutoff = F.col("time_s") < cut_at
        train_df = self.rows.filter(is_before_cutoff)
        test_df = self.rows.filter(~is_before_cutoff)
        models, original_counts, train_counts = self._fit_undersampled(
            list(classifiers.values()), train_df
        )

        results = _evaluate_models(models, test_df)
        records = [
            result.record(model_name=name, train_frauds=train_counts.fraud_rows)
            for name, result in zip(classifiers, results, strict=True)
        ]
        return self._table(records).select(
            "model_name",
            "train_frauds",
            "test_rows",
            "test_frauds",
            *_fraud_metric_columns(),
        )

    def cross_validate(
        self, num_folds: int = 5, classifiers: Classifiers | None = None
    ) -> DataFrame:
        """Evaluate on each full fold after training on a balanced sample of the other folds."""
        classifiers = self._or_standard(classifiers)
        fold_no = self.sampler.fold_no(num_folds)
        train_counts_by_fold = _training_counts_by_fold(self.rows, fold_no, num_folds)
        train_filters = {
            fold: (fold_no != fold) & self.sampler.in_balanced(counts.keep_rate)
            for fold, counts in train_counts_by_fold.items()
        }
        # All folds share one random draw, so the sample with the highest sampling rate is a
        # superset of the others.
        max_rate_counts = max(
            train_counts_by_fold.values(), key=lambda counts: counts.keep_rate
        )
        sampled_df = self.rows.filter(
            self.sampler.in_balanced(max_rate_counts.keep_rate)
        )
        grid = list(product(classifiers, train_filters))
        with training_set(
            sampled_df, max_rate_counts.balanced_total, self.sampler.key
        ) as cached_df:
            counts_row = cached_df.agg(*map(F.count_if, train_filters.values())).first()
            train_sizes = dict(zip(train_filters, counts_row, strict=True))
            tasks = [
                (classifiers[name], cached_df.filter(train_filters[fold]))
                for name, fold in grid
            ]
            models = fit_in_parallel(tasks, self.features)

        test_filters = [fold_no == fold for _, fold in grid]
        results = _evaluate_models(models, self.rows, only=test_filters)
        records = [
            result.record(model_name=name, fold_no=fold, train_rows=train_sizes[fold])
            for (name, fold), result in zip(grid, results, strict=True)
        ]
        mean_auc = (
            F.avg("roc_auc").over(Window.partitionBy("model_name")).alias("mean_auc")
        )
        return self._table(records).select(
            "model_name",
            "fold_no",
            "train_rows",
            "test_rows",
            "test_frauds",
            "roc_auc",
            mean_auc,
        )

    def tune_forest(
        self,
        tree_counts: Sequence[int] = TUNED_TREES,
        depths: Sequence[int] = TUNED_DEPTHS,
    ) -> tuple[DataFrame, FittedModel]:
        """Grid search tree count and depth on one holdout set; return the trials and best model.

        The best model has the highest ROC AUC. Ties go to the smaller forest.
        """
        in_test = self.sampler.in_test()
        grid = sorted(product(tree_counts, depths))
        estimators = [
            random_forest(num_trees, depth, self.sampler.seed)
            for num_trees, depth in grid
        ]
        models, original_counts, train_counts = self._fit_undersampled(
            estimators, self.rows.filter(~in_test)
        )

        results = _evaluate_models(models, self.rows.filter(in_test))
        best_index = max(range(len(grid)), key=lambda i: results[i].roc_auc or 0.0)
        usable_count = original_counts.total + results[0].tested_on.total
        row_counts = {"usable_rows": usable_count, "train_rows": train_counts.total}
        records = [
            results[i].record(
                num_trees=num_trees,
                max_depth=depth,
                is_best=i == best_index,
                **row_counts,
            )
            for i, (num_trees, depth) in enumerate(grid)
        ]
        trials_df = self._table(records).select(
            "num_trees", "max_depth", *row_counts, "test_frauds", "roc_auc", "is_best"
        )
        return trials_df, models[best_index]

    def _or_standard(self, classifiers: Classifiers | None) -> Classifiers:
        return classifiers or default_classifiers(self.sampler.seed)

    def _fit_undersampled(
        self,
        classifiers: Sequence[Estimator],
        df: DataFrame,
        counts: ClassCounts | None = None,
    ) -> tuple[list[FittedModel], ClassCounts, ClassCounts]:
        """Return the fitted models and the class counts before and after undersampling."""
        original_counts = counts or count_classes(df)
        balanced_df = df.filter(self.sampler.in_balanced(original_counts.keep_rate))
        models, train_counts = self._fit(
            classifiers, balanced_df, original_counts.balanced_total
        )
        return models, original_counts, train_counts

    def _fit(
        self, classifiers: Sequence[Estimator], train_df: DataFrame, expected_rows: int
    ) -> tuple[list[FittedModel], ClassCounts]:
        with training_set(train_df, expected_rows, self.sampler.key) as cached_df:
            return self._fit_cached(classifiers, cached_df)

    def _fit_cached(
        self, classifiers: Sequence[Estimator], cached_df: DataFrame
    ) -> tuple[list[FittedModel], ClassCounts]:
        counts = count_classes(cached_df)
        counts.require_both()
        return (
            fit_in_parallel(
                [(classifier, cached_df) for classifier in classifiers], self.features
            ),
            counts,
        )

    def _table(self, records: Sequence[dict]) -> DataFrame:
        return create_small_df(self.rows.sparkSession, records, _TRIAL_SCHEMA)


def _evaluate_models(
    models: Sequence[FittedModel],
    test_df: DataFrame,
    only: Sequence[Column] | None = None,
) -> list[EvaluationResult]:
    """Evaluate all models in one pass. ``only`` holds the row filters for ``score_with_models``."""
    scores_df = score_with_models(test_df, models, only).withColumnRenamed(
        LABEL, "actual_class"
    )
    with short_lived():
        metrics_df = model_metrics(scores_df, ["model_no"]).select(
            "model_no", *metrics.CONFUSION_CELLS, "roc_auc"
        )
        results_by_model = {
            model_no: EvaluationResult(*values)
            for model_no, *values in metrics_df.collect()
        }
    return [
        results_by_model.get(model_no, EvaluationResult())
        for model_no in range(len(models))
    ]


def _training_counts_by_fold(
    df: DataFrame, fold_no: Column, num_folds: int
) -> dict[int, ClassCounts]:
    count_rows = df.groupBy(fold_no).agg(*class_count_aggregates()).collect()
    counts_by_fold = {fold: ClassCounts(*counts) for fold, *counts in count_rows}
    return {
        fold: sum(
            (
                counts
                for other_fold, counts in counts_by_fold.items()
                if other_fold != fold
            ),
            ClassCounts(0, 0),
        )
        for fold in range(1, num_folds + 1)
    }


def _fraud_metric_columns() -> list[Column | str]:
    return [
        *metrics.CONFUSION_CELLS,
        metrics.fraud_precision(),
        metrics.fraud_recall(),
        "roc_auc",
    ]
