"""Deterministic random values derived from a hash of each row's key.

``rand(seed)`` depends on partitioning and row order, so a task retried after an executor failure
may select different rows. A hash of (key, salt, seed) is stable. The salt keeps draws independent:
if sampling and splitting shared a draw, every sampled row would land in the same split.
"""

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def random_bits(key_col: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.expr(_bits_sql(key_col, salt, seed))


def uniform(key_col: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.expr(_uniform_sql(key_col, salt, seed))


def standard_normal(key_col: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a standard normal value, using the Box-Muller transform."""
    radius_sql = _uniform_sql(key_col, f"{salt}/radius", seed)
    angle_sql = _uniform_sql(key_col, f"{salt}/angle", seed)
    return F.expr(f"sqrt(-2 * ln(1 - {radius_sql})) * cos({math.tau!r}D * {angle_sql})")


def _bits_sql(key_col: str, salt: str, seed: int) -> str:
    digest = hashlib.sha256(f"{seed}:{salt}".encode()).digest()
    return f"xxhash64(`{key_col}`, {int.from_bytes(digest[:7], 'big')}L)"


def _uniform_sql(key_col: str, salt: str, seed: int) -> str:
    top_bits = (
        f"shiftrightunsigned({_bits_sql(key_col, salt, seed)}, {64 - _MANTISSA_BITS})"
    )
    return f"({top_bits} * {2.0**-_MANTISSA_BITS!r}D)"
