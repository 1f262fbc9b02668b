"""Deterministic pseudo-random values, computed by hashing a seed and a row key.

``rand`` depends on partitioning and row order, so its values can change on task retry. These are stable.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.functions.common import ColumnOrName

_FRACTION_BITS = 53


def random_uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _FRACTION_BITS)
        / 2.0**_FRACTION_BITS
    )


def random_integer(
    low: Column, high: Column, seed: int, *key_cols: ColumnOrName
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return low + F.pmod(F.xxhash64(F.lit(seed), *key_cols), high - low + 1)
