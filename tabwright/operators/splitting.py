"""Train/test splitting."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnNames, as_names
from tabwright.functions.randomness import random_bits, random_fraction
from tabwright.operators.sampling import DEFAULT_SEED

TEST_SIZE = 0.2
_HISTOGRAM_BITS = 8


class Split(NamedTuple):
    """Disjoint train and test sets that together contain every input row."""

    train: DataFrame
    test: DataFrame


def split_by_time(df: DataFrame, time_col: str = "day", cutoff: object = 24) -> Split:
    """Assign rows strictly before ``cutoff`` (a day or a date) to train and the rest to test."""
    time = F.col(time_col)
    return Split(df.filter(time < cutoff), df.filter((time >= cutoff) | time.isNull()))


def random_split(
    df: DataFrame,
    id_cols: ColumnNames,
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold out exactly ``test_size`` of the rows, rounded up, without stratifying."""
    is_test = exact_test_flag(df, id_cols, test_size, seed)
    return Split(df.filter(~is_test), df.filter(is_test))


def stable_test_flag(
    id_cols: ColumnNames, test_size: float = TEST_SIZE, seed: int = DEFAULT_SEED
) -> Column:
    """Flag about ``test_size`` of the ids. Adding or removing rows never reassigns an id."""
    _validate_test_size(test_size)
    return random_fraction("split", seed, *as_names(id_cols)) < test_size


def exact_test_flag(
    df: DataFrame,
    id_cols: ColumnNames,
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Flag exactly ``test_size`` of the rows of ``df``, rounded up; ids must be unique.

    Each row gets a seeded 64-bit hash, and the lowest hashes form the test set. The threshold
    is found with a few scans of the id columns, so the table is never sorted or shuffled.
    """
    _validate_test_size(test_size)
    row_hash = random_bits("split", seed, *as_names(id_cols))
    threshold = _exact_quantile(
        df.select(row_hash.alias("ticket")), Fraction(str(test_size))
    )
    return F.lit(False) if threshold is None else row_hash <= threshold


def _exact_quantile(hashes: DataFrame, quantile: Fraction) -> int | None:
    """Find the hash at ``quantile`` by radix selection, using histograms of its leading bits."""
    shift_bits = 64 - _HISTOGRAM_BITS
    histogram = _histogram(hashes, shift_bits)
    rank = math.ceil(quantile * sum(bucket_size for _, bucket_size in histogram))
    if rank == 0:
        return None
    while True:
        for prefix, bucket_size in histogram:
            if rank <= bucket_size:
                break
            rank -= bucket_size
        if shift_bits == 0:
            return prefix
        hashes = hashes.filter(F.shiftright("ticket", shift_bits) == prefix)
        is_small_bucket = bucket_size <= 2**_HISTOGRAM_BITS
        shift_bits = 0 if is_small_bucket else max(shift_bits - _HISTOGRAM_BITS, 0)
        histogram = _histogram(hashes, shift_bits)


def _histogram(hashes: DataFrame, shift_bits: int) -> list[tuple[int, int]]:
    return sorted(hashes.groupBy(F.shiftright("ticket", shift_bits)).count().collect())


def _validate_test_size(test_size: float) -> None:
    if not 0 <= test_size <= 1:
        raise ValueError(f"test_size must lie from 0 to 1, not {test_size}")
