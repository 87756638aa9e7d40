"""DataFrame helpers shared across the library."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.numbers import nested_literal

MAX_BROADCAST_ROWS = 2_000_000


def with_columns_evaluated_once(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Add or replace expensive named columns, evaluated once per row regardless of downstream use.

    This avoids two performance problems. First, predicate pushdown moves a filter below its
    projection, duplicating the expression for every reference; ``inline`` blocks that pushdown.
    Second, whole-stage code generation puts a wide expression into one method that is too large to
    JIT-compile; a projection containing a lambda function is compiled as smaller methods instead.
    """
    codegen_barrier = F.expr("exists(array(true), always -> always) as _lambda")
    packed_df = rows.withColumn("_packed", F.struct(*columns, codegen_barrier))
    names = packed_df.schema["_packed"].dataType.names
    return (
        packed_df.drop(*names)
        .selectExpr("*", "inline(array(_packed))")
        .drop("_packed", "_lambda")
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literals, without needing a Python worker."""
    records = nested_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def broadcast_if_small(rows: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its known upper bound, ``max_row_count``, is small enough.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(rows) if max_row_count <= MAX_BROADCAST_ROWS else rows
