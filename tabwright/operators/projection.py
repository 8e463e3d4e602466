"""Projection, filtering, repartitioning and union operators."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnNames, as_names


def select_columns(
    df: DataFrame, cols: ColumnNames, rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select columns in the given order, optionally renaming them."""
    return df.select(*as_names(cols)).withColumnsRenamed(dict(rename or {}))


def drop_columns(df: DataFrame, cols: ColumnNames, n_leading: int = 1) -> DataFrame:
    """Drop the first ``n_leading`` columns, such as a row index, and those named in ``cols``."""
    return df.drop(*df.columns[:n_leading], *as_names(cols))


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Return the rows where ``col`` equals ``value``."""
    return df.filter(F.col(col) == F.lit(value))


def distinct_projection(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Extract a dimension table of distinct ``cols`` combinations, treating nulls as equal."""
    return df.select(*as_names(cols)).distinct()


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before a step with a high per-row cost.

    The partition count is explicit because Spark would otherwise coalesce small partitions.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def append_rows(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, other: acc.unionByName(other), others, df)
