"""Feature vector assembly and feature profiling."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import create_small_df, with_columns_evaluated_once
from txnrisk.functions.numbers import (
    all_finite,
    nested_literal,
    count_not_finite,
    finite_or_null,
    finite_or_null_sql,
    first_not_finite,
    is_finite,
)
from txnrisk.operators.quantiles import approximate_quantiles, with_merge_bucket
from txnrisk.operators.sampling import is_labelled
from txnrisk.schemas import FEATURES, LABEL

NON_FEATURE_COLUMNS = ("txn_id", "line_id", "source_file", LABEL)
FOREST_BINS = 32

# A frequent-items sketch tracking this many amounts has a count error below n / 4,000.
TRACKED_AMOUNTS = 10_000
COUNT_ERROR = 1 / 4_000


def feature_columns(
    df: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the column names in schema order, excluding the ids and the label by default."""
    return [name for name in df.columns if name not in exclude]


def usable_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Keep the rows usable for training: those with a label of 0 or 1 and finite features.

    Downstream filters on the label or key, such as sampling, run before the feature check.
    """
    validated = with_columns_evaluated_once(
        df.filter(is_labelled()), all_finite(features).alias("_finite")
    )
    return validated.filter("_finite").drop("_finite")


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add the unscaled ``features`` vector, which is null unless every value is finite.

    ``bad_values`` counts null, NaN and infinite values; ``first_bad`` names the first such column.
    """
    return with_columns_evaluated_once(
        df,
        F.when(all_finite(features), F.array(*features)).alias("features"),
        count_not_finite(features).alias("bad_values"),
        first_not_finite(features).alias("first_bad"),
    )


def profile_by_class(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the count, mean, stddev, min and max of each feature's finite values per class."""
    unpivoted = (
        df.filter(is_labelled())
        .select(LABEL, F.posexplode(F.array(*features)).alias("feature_no", "value"))
        .withColumn("value", finite_or_null("value"))
    )
    profile = unpivoted.groupBy("feature_no", LABEL).agg(
        F.count("value").alias("finite_values"),
        F.count_if(F.col("value").isNull()).alias("missing_values"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    feature_name = nested_literal(features, "array<string>")[F.col("feature_no")]
    return profile.select(feature_name.alias("feature_name"), *profile.columns[1:])


def correlations(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and the label in one pass.

    Each pair uses all rows where both values are finite; labels count only if they are 0 or 1. The
    correlation is null if either column has fewer than two distinct values. Each task partially
    aggregates its rows into one set of moments per pair, so only those are shuffled.
    """
    names = [*features, LABEL]
    pairs = list(combinations(range(len(names)), 2))
    finite_features = F.expr(f"array({', '.join(map(finite_or_null_sql, features))})")
    label = F.when(is_labelled(), F.col(LABEL).cast("double"))
    pair_index = F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))).alias("pair")
    index_a, index_b = (
        nested_literal(list(indices), "array<int>")[F.col("pair")]
        for indices in zip(*pairs)
    )
    values = F.col("values")

    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    clamped = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    pair_stats = (
        with_columns_evaluated_once(
            df, F.array_append(finite_features, label).alias("values")
        )
        .select(values, pair_index)
        .select("pair", values[index_a].alias("a"), values[index_b].alias("b"))
        .filter("a is not null and b is not null")
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_rows"),
            F.when(has_variance, clamped).alias("correlation"),
        )
    )
    all_pairs = create_small_df(
        df.sparkSession,
        (
            {"pair": i, "column_a": names[a], "column_b": names[b]}
            for i, (a, b) in enumerate(pairs)
        ),
        "pair int, column_a string, column_b string",
    )
    return (
        all_pairs.join(pair_stats, "pair", "left").fillna(0, ["pair_rows"]).drop("pair")
    )


def bin_edges(
    df: DataFrame, bins: int = FOREST_BINS, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each feature's finite values."""
    quantile_levels = [i / bins for i in range(1, bins)]
    edges = approximate_quantiles(df, features, quantile_levels).select(
        "column_name", "finite_values", F.posexplode("quantiles").alias("place", "edge")
    )
    return edges.select(
        F.col("column_name").alias("feature_name"),
        (F.col("place") + 1).alias("edge_no"),
        "finite_values",
        "edge",
    )


def frequent_amounts(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find amounts occurring in at least ``min_share`` of a class's rows, with estimated counts.

    Uses one pass and a fixed-size sketch regardless of cardinality. Amounts within the sketch's
    error bound of ``min_share`` may also be returned.
    """
    if min_share < 4 * COUNT_ERROR:
        raise ValueError(f"The sketch cannot find shares below {4 * COUNT_ERROR}")
    top_k = int(1 / (min_share - 2 * COUNT_ERROR)) + 1
    # Adding 0 normalizes -0.0 to 0.0; the sketch would otherwise count them separately.
    partial_sketches = (
        with_merge_bucket(
            df.filter(is_labelled() & is_finite("amount")).select(LABEL, "amount")
        )
        .groupBy(LABEL, "_lane")
        .agg(
            F.count("*").alias("class_rows"),
            F.expr(f"approx_top_k_accumulate(amount + 0D, {TRACKED_AMOUNTS})").alias(
                "sketch"
            ),
        )
    )
    class_sketches = partial_sketches.groupBy(LABEL).agg(
        F.sum("class_rows").alias("class_rows"),
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_AMOUNTS})").alias("sketch"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return class_sketches.select(
        LABEL, estimates.alias("amount", "estimated_rows"), "class_rows"
    ).filter(F.col("estimated_rows") >= F.col("class_rows") * (min_share - COUNT_ERROR))
