"""Scalable row numbering, running totals and trailing sums.

A window function processes each partition key in a single task, or the whole table if there is no
key. These operators range-partition the data, process the ranges in parallel and then add each
range's offset from the preceding ranges.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.numbers import nested_literal
from txnrisk.sources.scratch import materialize

# Low bits of ``monotonically_increasing_id`` used for the row number, below the partition ID.
_ROW_BITS = 33
# Running sums are computed within sections of at most 2 ** SECTION_BITS consecutive rows.
SECTION_BITS = 16


def with_global_row_number(
    sorted_df: DataFrame, name: str, on_count: Callable[[int], None] | None = None
) -> DataFrame:
    """Add consecutive 1-based row numbers to a sorted DataFrame. The order must have no ties.

    Sorting scans its input twice, once to sample the range boundaries, so apply expensive per-row
    transformations between the sort and this call. The row count is computed as a by-product and
    passed to ``on_count``, which saves the caller a scan.
    """
    indexed_df = _with_monotonic_id(sorted_df)
    partition_id = F.shiftright("_slot", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    if on_count is not None:
        on_count(sum(sizes.values()))
    ordered_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    offsets = nested_literal(
        list(accumulate(ordered_sizes, initial=1)), "array<bigint>"
    )
    local_index = F.col("_slot").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.withColumn(name, offsets[partition_id] + local_index).drop(
        "_slot"
    )


def with_running_totals(
    rows: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    section: Column | None = None,
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<v>`` and group total ``total_<v>`` per column.

    Group keys must not be null, and the order must have no ties within a group. Rows are sorted and
    split into sections, which spreads a skewed group across tasks. To skip the sort, pass a
    ``section`` expression that is non-decreasing in sort order and yields sections of bounded size.
    """
    if section is None:
        rows = _with_monotonic_id(rows.orderBy(*group_cols, *order_by))
        section = F.shiftright("_slot", SECTION_BITS)
    df = rows.withColumn("_section", section).drop("_slot")
    keys = [*group_cols, "_section"]

    group_window = Window.partitionBy(*group_cols).orderBy("_section")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    section_sums_df = df.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in value_cols))
    offsets_df = section_sums_df.select(
        *keys,
        *(
            F.zeroifnull(F.sum(c).over(preceding)).alias(f"_before_{c}")
            for c in value_cols
        ),
        *(F.sum(c).over(unbounded).alias(f"total_{c}") for c in value_cols),
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = df.withColumns(
        {f"running_{c}": F.sum(c).over(window) for c in value_cols}
    )
    running_totals = {
        f"running_{c}": F.expr(f"running_{c} + _before_{c}") for c in value_cols
    }
    temp_cols = ["_section", *(f"_before_{c}" for c in value_cols)]
    return (
        local_sums_df.join(offsets_df, keys)
        .withColumns(running_totals)
        .drop(*temp_cols)
    )


def with_trailing_sums(
    df: DataFrame,
    period_col: str,
    value_cols: Sequence[str],
    nearest: int,
    farthest: int,
) -> DataFrame:
    """Add ``trailing_<v>``, the sum over lags of ``nearest`` to ``farthest`` periods, inclusive.

    ``df`` has one row per integer period; missing periods contribute nothing. Each row is exploded
    to the later periods whose lookback window includes it, so no task processes the whole series.
    """
    lag = F.col("_distance")
    lags = sorted({0, *range(nearest, farthest + 1)})
    exploded_df = df.withColumn(
        "_distance", F.explode(nested_literal(lags, "array<int>"))
    )
    current_values = (F.sum(F.when(lag == 0, F.col(c))).alias(c) for c in value_cols)
    trailing_sums = (
        F.sum(F.when(lag >= nearest, F.col(c)).otherwise(0)).alias(f"trailing_{c}")
        for c in value_cols
    )
    return (
        exploded_df.groupBy((F.col(period_col) + lag).alias(period_col))
        .agg(F.min(lag).alias("_distance"), *current_values, *trailing_sums)
        .filter(lag == 0)
        .drop("_distance")
    )


def _with_monotonic_id(sorted_df: DataFrame) -> DataFrame:
    """Add ``_slot``, an ID that increases in sort order, and materialize it to keep it stable."""
    return materialize(sorted_df.withColumn("_slot", F.monotonically_increasing_id()))
