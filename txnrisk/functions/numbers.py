"""Numeric helpers that treat null, NaN and infinity as missing values."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def finite_or_zero(value: Column | str) -> Column:
    """Replace null and non-finite values with 0."""
    return F.when(is_finite(value), as_column(value)).otherwise(0)


def is_finite_sql(name: str) -> str:
    """Return ``is_finite`` as a SQL expression string.

    Building an expression over all 30 features as SQL takes one JVM call instead of hundreds.
    """
    return f"abs(`{name}`) < double('Infinity')"


def finite_or_null_sql(name: str) -> str:
    """Return ``finite_or_null`` as a SQL expression string."""
    return f"if({is_finite_sql(name)}, `{name}`, null)"


def all_finite(names: Sequence[str]) -> Column:
    """Check whether all the given columns are finite. The result is never null."""
    return F.expr(
        " and ".join(f"(`{x}` is not null and {is_finite_sql(x)})" for x in names)
    )


def count_not_finite(names: Sequence[str]) -> Column:
    """Count how many of the given columns are null, NaN or infinite in each row."""
    return F.expr(" + ".join(f"if({is_finite_sql(name)}, 0, 1)" for name in names))


def first_not_finite(
    names: Sequence[str], labels: Sequence[str] | None = None
) -> Column:
    """Return the name (or label) of the first non-finite column, or null if all are finite."""
    branches = " ".join(
        f"when ({is_finite_sql(name)}) is not true then '{label}'"
        for name, label in zip(names, labels or names, strict=True)
    )
    return F.expr(f"case {branches} end")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def grid_bucket(value: Column | str, steps: int) -> Column:
    """Return the largest integer ``k`` such that ``k / steps <= value``.

    ``floor(value * steps)`` can be wrong at bucket boundaries: 0.29 * 100 is just below 29.
    """
    value = as_column(value)
    nearest = F.rint(value * steps)
    return F.when(nearest / steps <= value, nearest).otherwise(nearest - 1).cast("int")


def rounded_sort_key(value: Column | str, decimals: int = 9) -> Column:
    """Build a rounded sort key so that sums differing only by floating-point error tie."""
    return F.rint(as_column(value) * 10.0**decimals)


def nested_literal(value: Sequence | dict, data_type: str) -> Column:
    """Build a nested literal, such as a lookup table, from a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
