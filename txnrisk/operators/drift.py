"""Feature drift between live traffic and a model's historical training data."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from txnrisk.frames import create_small_df
from txnrisk.operators.quantiles import (
    count_edges_below,
    exact_quantiles,
    finite_values,
)
from txnrisk.schemas import FEATURES

DRIFT_SCHEMA = "feature_name string, history_values bigint, live_values bigint, stability_index double"

# Pseudocount added to every bin so that the logarithm stays finite for empty bins.
SMOOTHING = 0.5


def feature_drift(
    history: DataFrame,
    live: DataFrame,
    bins: int = 10,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute each feature's population stability index (PSI), binned by exact history quantiles.

    By convention, below 0.1 is stable and above 0.25 calls for retraining. The PSI is null if
    either input has no finite values. Only ``bins`` counts per feature are collected to the driver.
    """
    history_quantiles = exact_quantiles(history, features, bins)
    bin_expr = count_edges_below([history_quantiles[name].edges for name in features])
    count_rows = (
        finite_values(live, features).groupBy("column_no", bin_expr).count().collect()
    )
    live_counts = {
        (column_index, bin_index): count
        for column_index, bin_index, count in count_rows
    }

    def build_drift_record(column_index: int, name: str) -> dict:
        quantiles = history_quantiles[name]
        expected = [
            high - low
            for low, high in pairwise([0, *quantiles.at_or_below, quantiles.count])
        ]
        observed = [
            live_counts.get((column_index, bin_index), 0) for bin_index in range(bins)
        ]
        return {
            "feature_name": name,
            "history_values": quantiles.count,
            "live_values": sum(observed),
            "stability_index": population_stability_index(expected, observed),
        }

    records = (
        build_drift_record(column_index, name)
        for column_index, name in enumerate(features)
    )
    return create_small_df(history.sparkSession, records, DRIFT_SCHEMA)


def population_stability_index(
    expected: Sequence[int], observed: Sequence[int]
) -> float | None:
    """Return the population stability index of two histograms, or ``None`` if either is empty."""
    if not (sum(expected) and sum(observed)):
        return None
    proportions = zip(
        _smoothed_proportions(expected), _smoothed_proportions(observed), strict=True
    )
    return sum(
        (p_obs - p_exp) * math.log(p_obs / p_exp) for p_exp, p_obs in proportions
    )


def _smoothed_proportions(counts: Sequence[int]) -> list[float]:
    total = sum(counts) + SMOOTHING * len(counts)
    return [(count + SMOOTHING) / total for count in counts]
