"""Deterministic pseudorandom values derived from a seed and row keys.

``rand()`` depends on partitioning and row order, so task retries or cluster resizing can change
its output. Hashing the seed and row keys gives the same value regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName


def random_bits(salt: str, seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_fraction(salt: str, seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(salt, seed, *keys), 11) / 2.0**53
