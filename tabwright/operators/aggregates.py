"""Counts, means and modes. Null keys are excluded, and mode ties resolve to the smallest value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, ColumnNames, as_column, as_names
from tabwright.operators.cleaning import drop_incomplete, fill_missing


def as_scalar_struct(summary_df: DataFrame) -> Column:
    """Return a single-row DataFrame as a struct-valued scalar subquery, usable without a join."""
    return summary_df.select(F.struct(*summary_df.columns)).scalar()


def mode_from_counts(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate counts, one row per value, to the most frequent non-null value."""
    value = as_column(value)
    sort_key = F.struct((-as_column(count)).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def group_counts(df: DataFrame, keys: ColumnNames, name: str = "n_rows") -> DataFrame:
    """Count rows per key."""
    return (
        drop_incomplete(df, keys).groupBy(*as_names(keys)).agg(F.count("*").alias(name))
    )


def conditional_mean(
    df: DataFrame,
    keys: ColumnNames,
    value_col: str,
    where: Column | None = None,
    name: str = "mean",
) -> DataFrame:
    """Average ``value_col`` per key over rows matching ``where``; no keys gives a global mean."""
    keys = as_names(keys)
    valid_df = drop_incomplete(
        df if where is None else df.filter(where), [*keys, value_col]
    )
    return valid_df.groupBy(*keys).agg(F.avg(value_col).alias(name))


def conditional_mode(
    df: DataFrame,
    keys: ColumnNames,
    value_col: str,
    where: Column | None = None,
    name: str = "mode",
) -> DataFrame:
    """Compute the mode of ``value_col`` per key over rows matching ``where``.

    Values are counted first, so memory use does not depend on the cardinality per key.
    """
    keys = as_names(keys)
    counts_df = group_counts(
        df if where is None else df.filter(where), [*keys, value_col], "_tally"
    )
    return counts_df.groupBy(*keys).agg(
        mode_from_counts(value_col, "_tally").alias(name)
    )


def impute_mean(
    df: DataFrame, col: str, source_df: DataFrame, source_col: str
) -> DataFrame:
    """Fill missing values in ``col`` with the unrounded mean of ``source_col`` in ``source_df``."""
    return fill_missing(df, {col: conditional_mean(source_df, (), source_col).scalar()})


def impute_mode(
    df: DataFrame, col: str, source_df: DataFrame, source_col: str
) -> DataFrame:
    """Fill missing values in ``col`` with the mode of ``source_col`` in ``source_df``."""
    return fill_missing(df, {col: conditional_mode(source_df, (), source_col).scalar()})
