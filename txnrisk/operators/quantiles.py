"""Multi-column quantiles: approximate in one pass or exact in two."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import with_columns_evaluated_once
from txnrisk.functions.numbers import nested_literal, finite_or_null_sql, is_finite
from txnrisk.operators.ordering import with_running_totals
from txnrisk.sources.scratch import short_lived

# A KLL sketch of this size takes about 300 KB and is exact up to this many values. Beyond that
# its rank error has a standard deviation below 0.0001, a tenth of ``RANK_ERROR``.
SKETCH_SIZE = 12_800
RANK_ERROR = 0.001

# Per-task sketches are first merged into this many buckets, so no single task receives them all.
MERGE_BUCKETS = 256


@dataclass(frozen=True)
class ExactQuantiles:
    """A column's finite value count, bin edges, and cumulative count at or below each edge."""

    count: int
    edges: tuple[float, ...]
    at_or_below: tuple[int, ...]


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Estimate quantiles of the finite values for each group and column that has any.

    Returns the group keys, ``column_name``, the exact count ``finite_values``, and ``quantiles``.
    Each quantile is an observed value whose rank is within ``RANK_ERROR`` of the requested
    fraction. Fractions 0 and 1 give the exact minimum and maximum.
    """
    finite_cols = (F.expr(finite_or_null_sql(name)).alias(name) for name in columns)
    sketch_sql = ", ".join(
        f"'{c}', kll_sketch_agg_double(`{c}`, {SKETCH_SIZE})" for c in columns
    )
    merged_df = (
        with_merge_bucket(with_columns_evaluated_once(df, *finite_cols))
        .groupBy(*group_cols, "_lane")
        .agg(F.expr(f"map({sketch_sql})").alias("sketches"))
        .select(*group_cols, F.explode("sketches").alias("column_name", "sketch"))
        .filter(F.kll_sketch_get_n_double("sketch") > 0)
        .groupBy(*group_cols, "column_name")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    ranks = nested_literal(list(fractions), "array<double>")
    return merged_df.select(
        *group_cols,
        "column_name",
        F.kll_sketch_get_n_double("sketch").alias("finite_values"),
        F.kll_sketch_get_quantile_double("sketch", ranks).alias("quantiles"),
    )


def with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add ``_lane``, a low-cardinality grouping key that is constant within a partition."""
    return df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_bins: int, margin: float = RANK_ERROR
) -> dict[str, ExactQuantiles]:
    """Compute exact bin edges per column: edge k has rank ``ceil(k*n/num_bins)``.

    Only the ``n`` finite values are ranked. A sketch brackets each edge within ``margin``. A second
    pass counts the values between brackets and shuffles only those inside, about 2% for deciles. If
    an edge falls outside its bracket, the search retries with a wider margin to stay exact.
    """
    counts_df = _count_bracket_values(
        df, columns, _estimate_brackets(df, columns, num_bins, margin)
    )
    with short_lived():
        edges = sorted(
            _locate_edges(counts_df, num_bins).collect(), key=lambda row: row.edge_no
        )
    if any(row.value is None for row in edges):
        return exact_quantiles(df, columns, num_bins, max(10 * margin, RANK_ERROR))

    def get_column_quantiles(column_index: int) -> ExactQuantiles:
        column_edges = [row for row in edges if row.column_no == column_index]
        return ExactQuantiles(
            count=column_edges[0].total_count if column_edges else 0,
            edges=tuple(row.value for row in column_edges),
            at_or_below=tuple(row.running_count for row in column_edges),
        )

    return {name: get_column_quantiles(i) for i, name in enumerate(columns)}


def finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns to one row per finite ``value``, with a 0-based ``column_no``."""
    values = F.posexplode(F.array(*columns)).alias("column_no", "value")
    return df.select(values).filter(is_finite("value"))


def count_edges_below(edges: Sequence[Sequence[float]]) -> Column:
    """For a ``finite_values`` row, count its column's edges (sorted ascending) below the value."""
    column_edges = nested_literal(list(edges), "array<array<double>>")[
        F.col("column_no")
    ]
    bin_index = F.size(column_edges)
    for i in reversed(range(max(map(len, edges)))):
        bin_index = F.when(F.col("value") <= F.get(column_edges, i), i).otherwise(
            bin_index
        )
    return bin_index


def _estimate_brackets(
    df: DataFrame, columns: Sequence[str], num_bins: int, margin: float
) -> list[list[float]]:
    """Estimate each edge's bracket, returning alternating lower and upper bounds per column."""
    fractions = [
        min(1.0, max(0.0, edge / num_bins + sign * margin))
        for edge in range(1, num_bins)
        for sign in (-1, 1)
    ]
    quantiles_df = approximate_quantiles(df, columns, fractions)
    bounds = dict(quantiles_df.select("column_name", "quantiles").collect())
    return [bounds.get(name, []) for name in columns]


def _count_bracket_values(
    df: DataFrame, columns: Sequence[str], brackets: list[list[float]]
) -> DataFrame:
    """Count each distinct value in a bracket, grouping values in the preceding gap under null."""
    lower_bounds = nested_literal(
        [bounds[0::2] for bounds in brackets], "array<array<double>>"
    )
    upper_bounds = [bounds[1::2] for bounds in brackets]
    in_bracket = F.col("value") >= F.get(lower_bounds[F.col("column_no")], "bracket")
    return (
        finite_values(df, columns)
        .withColumn("bracket", count_edges_below(upper_bounds))
        .groupBy(
            "column_no", "bracket", F.when(in_bracket, F.col("value")).alias("value")
        )
        .count()
    )


def _locate_edges(counts_df: DataFrame, num_bins: int) -> DataFrame:
    """For each column and ``edge_no``, return the row whose rank range contains the edge's rank."""
    ranked_df = with_running_totals(
        counts_df, ["count"], ["bracket", "value"], ["column_no"]
    )
    return ranked_df.withColumn(
        "edge_no", F.explode(F.sequence(F.lit(1), F.lit(num_bins - 1)))
    ).filter(
        f"(running_count - count) * {num_bins} < edge_no * total_count "
        f"and edge_no * total_count <= running_count * {num_bins}"
    )
