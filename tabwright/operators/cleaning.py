"""Handling of duplicates, sentinels and missing values. A value is missing if it is null or NaN."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from tabwright.functions.columns import ColumnNames, as_names, quote_identifier
from tabwright.functions.numbers import truncate

UNKNOWN_SENTINEL = -1


def _fields(df: DataFrame, names: ColumnNames | None) -> list[StructField]:
    return (
        list(df.schema)
        if names is None
        else [df.schema[name] for name in as_names(names)]
    )


def _missing_sql(field: StructField) -> str:
    name = quote_identifier(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"({name} IS NULL OR isnan({name}))"
    return f"{name} IS NULL"


def _sentinel_sql(field: StructField, sentinel: int) -> str:
    is_numeric = isinstance(field.dataType, NumericType)
    return f"{quote_identifier(field.name)} <=> {sentinel:d}" if is_numeric else "false"


def is_missing(field: StructField) -> Column:
    """Check whether the column is null or NaN."""
    return F.expr(_missing_sql(field))


def is_sentinel(field: StructField, sentinel: int = UNKNOWN_SENTINEL) -> Column:
    """Check whether the column equals the sentinel. Always false for non-numeric columns."""
    return F.expr(_sentinel_sql(field, sentinel))


def is_complete(
    df: DataFrame, subset: ColumnNames | None = None, sentinel: int | None = None
) -> Column:
    """Check that a row has no missing values and, if ``sentinel`` is set, no sentinel values."""
    fields = _fields(df, subset)
    predicates = [_missing_sql(field) for field in fields]
    if sentinel is not None:
        predicates += [_sentinel_sql(field, sentinel) for field in fields]
    return ~F.expr(" OR ".join(predicates) or "false")


def drop_incomplete(
    df: DataFrame, subset: ColumnNames | None = None, sentinel: int | None = None
) -> DataFrame:
    """Drop rows that contain a missing value or, if ``sentinel`` is set, a sentinel value."""
    return df.filter(is_complete(df, subset, sentinel))


def deduplicate(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Drop exact duplicate rows, optionally adding the occurrence count as ``count_as``.

    Duplicates are combined before the shuffle, so a heavily repeated row does not cause skew.
    """
    if count_as is None:
        return df.distinct()
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_as))


def replace_value(
    df: DataFrame, col: str, old: object = UNKNOWN_SENTINEL, new: object = 0
) -> DataFrame:
    """Replace ``old`` with ``new`` in ``col``, preserving the column's type."""
    replacement = F.lit(new).cast(df.schema[col].dataType)
    return df.withColumn(
        col, F.when(F.col(col) == old, replacement).otherwise(F.col(col))
    )


def sentinel_to_null(
    df: DataFrame, sentinel: int = UNKNOWN_SENTINEL, cols: ColumnNames | None = None
) -> DataFrame:
    """Replace the sentinel with null in numeric columns, without losing precision on large IDs."""
    return df.withColumns(
        {
            field.name: F.when(~is_sentinel(field, sentinel), F.col(field.name))
            for field in _fields(df, cols)
        }
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    """Fill missing values in each named column from an expression, widening its type if needed."""
    return df.withColumns(
        {
            name: F.when(is_missing(df.schema[name]), value).otherwise(F.col(name))
            for name, value in fill_values.items()
        }
    )


def fill_constant(
    df: DataFrame, value: float, cols: ColumnNames | None = None
) -> DataFrame:
    """Fill missing values in numeric columns with a constant."""
    numeric_cols = [
        f.name for f in _fields(df, cols) if isinstance(f.dataType, NumericType)
    ]
    return fill_missing(df, dict.fromkeys(numeric_cols, F.lit(value)))


def map_values(
    df: DataFrame, col: str, mapping: Mapping, output_col: str | None = None
) -> DataFrame:
    """Recode a column using ``mapping``; unmapped values become null."""
    map_expr = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return df.withColumn(output_col or col, F.try_element_at(map_expr, F.col(col)))


def cast_integers(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Cast numeric columns to bigint, truncating toward zero; unrepresentable values become null."""
    return df.withColumns(
        {
            field.name: (
                F.col(field.name).cast("bigint")
                if isinstance(field.dataType, IntegralType)
                else truncate(field.name)
            )
            for field in _fields(df, cols)
        }
    )
