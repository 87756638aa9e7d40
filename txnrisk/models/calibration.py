"""Calibrate scores inflated by class-balanced training into fraud probabilities.

The calibration table is a step function: scores in [``from_score``, ``below_score``) map to the
probability in ``chance``.
"""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import create_small_df
from txnrisk.operators.sampling import is_labelled
from txnrisk.schemas import LABEL
from txnrisk.sources.scratch import broadcast_if_small

CALIBRATION_SCHEMA = "from_score double, below_score double, chance double"

# Number of buckets over [0, 1], used as an equi-join key when matching scores to steps.
_SCORE_BUCKETS = 4096
_SCORE_UPPER_BOUND = 1 + 1 / _SCORE_BUCKETS


def fit_calibration(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Fit an isotonic regression of labels on scores and return the calibration table.

    Rows with equal scores are aggregated first. The lowest step starts at 0. The table is empty
    if there are no labelled rows.
    """
    fraud_rates_df = (
        scored_df.filter(is_labelled())
        .groupBy(score_col)
        .agg(F.avg(LABEL).alias("label"), F.count("*").cast("double").alias("weight"))
    )
    model = IsotonicRegression(featuresCol=score_col, weightCol="weight").fit(
        fraud_rates_df
    )
    lower_bounds: dict[float, float] = {}
    for boundary, probability in zip(
        model.boundaries.toArray(), model.predictions.toArray()
    ):
        lower_bounds.setdefault(
            float(probability), float(boundary) if lower_bounds else 0.0
        )
    upper_bounds = [*list(lower_bounds.values())[1:], _SCORE_UPPER_BOUND]
    steps = (
        {"from_score": lower, "below_score": upper, "chance": probability}
        for (probability, lower), upper in zip(lower_bounds.items(), upper_bounds)
    )
    return create_small_df(scored_df.sparkSession, steps, CALIBRATION_SCHEMA)


def apply_calibration(
    scored_df: DataFrame, calibration_df: DataFrame, score_col: str, output_col: str
) -> DataFrame:
    """Add each score's calibrated probability as ``output_col``, without interpolation.

    The probability is null if the calibration table is empty.
    """
    buckets = F.sequence(
        *(
            F.floor(F.col(bound) * _SCORE_BUCKETS)
            for bound in ("from_score", "below_score")
        )
    )
    steps_df = broadcast_if_small(calibration_df.withColumn("cell", F.explode(buckets)))
    score = scored_df[score_col]
    in_range = (score >= steps_df["from_score"]) & (score < steps_df["below_score"])
    joined_df = scored_df.join(
        steps_df,
        (F.floor(score * _SCORE_BUCKETS) == steps_df["cell"]) & in_range,
        "left",
    )
    return joined_df.select(scored_df["*"], steps_df["chance"].alias(output_col))
