"""Safe arithmetic that returns null where Spark would raise an error or propagate NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column

PROBABILITY_EPSILON = 1e-15


def safe_ratio(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is zero."""
    return F.try_divide(numerator, divisor)


def rebase(code: ColumnOrName, offset: int) -> Column:
    """Subtract ``offset`` to make a code zero-based; return null on overflow."""
    return F.try_subtract(code, F.lit(offset))


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(value).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def truncate(value: ColumnOrName) -> Column:
    """Truncate toward zero to a bigint; return null for NaN or values outside the 64-bit range."""
    value = as_column(value)
    # The cast alone would clamp exactly 2**63 to the maximum bigint.
    return F.when(value < 2.0**63, value.try_cast("bigint"))


def clip_probability(
    probability: ColumnOrName, eps: float = PROBABILITY_EPSILON
) -> Column:
    """Clip a probability to ``[eps, 1 - eps]``, preserving nulls."""
    probability = as_column(probability)
    too_low = probability < eps
    too_high = probability > 1 - eps
    return F.when(too_low, eps).when(too_high, 1 - eps).otherwise(probability)


def cross_entropy(
    label: ColumnOrName, probability: ColumnOrName, eps: float = PROBABILITY_EPSILON
) -> Column:
    """Return the binary cross-entropy (natural log) for a 0/1 label and clipped probability."""
    label = as_column(label)
    clipped = clip_probability(probability, eps)
    return -F.ln(F.when(label == 1, clipped).when(label == 0, 1 - clipped))
