"""Train models offline on CSV exports, write a metrics report and deploy the random forest.

Valid lines have finite features and a label of 0 or 1; they are class-balanced and split 80/20.
Invalid lines are quarantined in ``<output>/unusable_lines``. The report overwrites
``<output>/metrics``, and the forest is deployed to ``<output>/forest`` regardless of its metrics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.numbers import all_finite
from txnrisk.models.classifiers import random_forest
from txnrisk.models.experiments import BalancedFit, Experiment
from txnrisk.models.store import ModelStore
from txnrisk.operators import headers
from txnrisk.operators.evaluation import FOREST
from txnrisk.operators.exports import training_candidates, with_training_label
from txnrisk.operators.features import feature_columns
from txnrisk.operators.sampling import ClassCounts, Sampler, count_classes, is_labelled
from txnrisk.schemas import EXTERNAL_COLUMN_NAMES, FEATURES, LABEL
from txnrisk.session import run_concurrently
from txnrisk.sources.csv_files import read_export_lines, read_standard_lines
from txnrisk.sources.metrics_files import write_metrics
from txnrisk.sources.scratch import materialize, short_lived
from txnrisk.sources.tables import overwrite_parquet


def train_from_exports(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    seed: int = DEFAULT_SEED,
) -> tuple[BalancedFit, DataFrame]:
    """Train both classifiers on the first existing input and return the fit and its metrics.

    Features are inferred from the columns common to all files that have a ``Class`` column.
    """
    lines_df = read_export_lines(spark, inputs)
    labelled_headers = headers.read_headers(lines_df, [EXTERNAL_COLUMN_NAMES[LABEL]])
    common_columns = headers.find_common_columns(labelled_headers)
    if len(common_columns) < 2:
        raise ValueError("The files with a Class column share no feature")
    header_names = {
        column: name for name, column in headers.column_names(common_columns).items()
    }
    parsed_df = headers.read_by_header(lines_df, labelled_headers, common_columns)
    features = feature_columns(parsed_df.select(*header_names))
    is_valid = F.isnull("problem") & is_labelled() & all_finite(features)

    validated_df = parsed_df.withColumn(
        LABEL, F.when(is_valid, F.col(LABEL).cast("int"))
    )
    features_df, class_counts = _quarantine_invalid_rows(validated_df, features, output)
    experiment = Experiment(features_df, Sampler("line_id", seed), features)
    return _fit_and_publish(
        experiment,
        class_counts,
        {name: header_names[name] for name in features},
        output,
    )


def train_by_position(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on files in the 31-column layout and return the metrics; only the sample is parsed."""
    with short_lived():
        lines_df = read_standard_lines(spark, inputs)
        _, class_counts = _quarantine_invalid_rows(
            with_training_label(lines_df), [], output
        )
        experiment = Experiment(training_candidates(lines_df), Sampler("line_id", seed))
        header_names = {name: EXTERNAL_COLUMN_NAMES[name] for name in FEATURES}
        return _fit_and_publish(experiment, class_counts, header_names, output)[1]


def deploy_forest(
    payments_df: DataFrame, model_path: str, seed: int = DEFAULT_SEED
) -> BalancedFit:
    """Fit the default random forest on 80% of a balanced sample of typed payments and deploy it."""
    experiment = Experiment(payments_df, Sampler(seed=seed))
    fit_result = experiment.fit_balanced({FOREST: random_forest(seed=seed)})
    ModelStore(payments_df.sparkSession, model_path).save(fit_result.models[FOREST])
    return fit_result


def _quarantine_invalid_rows(
    validated_df: DataFrame, features: Sequence[str], output: str
) -> tuple[DataFrame, ClassCounts]:
    """Write null-label rows to quarantine, and return all rows along with the class counts.

    The input is scanned only once.
    """
    is_invalid = F.col(LABEL).isNull()
    invalid_line = F.when(is_invalid, F.struct("source_file", "line_text")).alias(
        "unusable"
    )
    materialized_df = materialize(
        validated_df.select("line_id", LABEL, *features, invalid_line)
    )
    invalid_df = materialized_df.filter(is_invalid).select("line_id", "unusable.*")
    actions = [
        lambda: count_classes(materialized_df),
        lambda: overwrite_parquet(invalid_df, f"{output}/unusable_lines"),
    ]
    return (
        materialized_df.drop("unusable"),
        run_concurrently(validated_df.sparkSession, actions)[0],
    )


def _fit_and_publish(
    experiment: Experiment,
    class_counts: ClassCounts,
    header_names: Mapping[str, str],
    output: str,
) -> tuple[BalancedFit, DataFrame]:
    spark = experiment.rows.sparkSession
    fit_result, metrics_df = experiment.fit_and_test_balanced(class_counts)
    actions = [
        lambda: ModelStore(spark, f"{output}/forest").save(
            fit_result.models[FOREST], header_names
        ),
        lambda: write_metrics(metrics_df, f"{output}/metrics"),
    ]
    run_concurrently(spark, actions)
    return fit_result, metrics_df
