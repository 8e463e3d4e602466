"""Feature assembly and categorical encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnNames, as_names, quote_identifier
from tabwright.functions.numbers import finite_or_null
from tabwright.operators.joins import join_aggregate
from tabwright.operators.ranking import add_global_rank

FEATURES = "features"
MISSING_FEATURE = -999


def assemble_features(
    df: DataFrame,
    cols: Sequence[str],
    categorical: Sequence[str] = (),
    fill: float | None = MISSING_FEATURE,
) -> DataFrame:
    """Assemble ``cols``, in order, into a ``features`` array of doubles.

    Null, NaN and infinite values become ``fill``. The feature names and the categorical subset are
    stored as column metadata, which survives a Parquet round trip.
    """
    unknown_cols = set(categorical) - set(cols)
    if unknown_cols:
        raise ValueError(
            f"categorical columns are not among the features: {sorted(unknown_cols)}"
        )
    default = F.lit(fill).cast("double")
    # Per-column expressions use codegen; an array lambda would be interpreted for every element.
    values = F.array(
        *(F.coalesce(finite_or_null(quote_identifier(name)), default) for name in cols)
    )
    metadata = {"names": list(cols), "categorical": list(categorical)}
    return df.drop(FEATURES).select("*", values.alias(FEATURES, metadata=metadata))


def feature_names(df: DataFrame) -> list[str]:
    """Return the feature names of an assembled ``features`` column, in array order."""
    return df.schema[FEATURES].metadata["names"]


def categorical_features(df: DataFrame) -> list[str]:
    """Return the categorical feature names of an assembled ``features`` column."""
    return df.schema[FEATURES].metadata["categorical"]


def build_string_vocabulary(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Index each column's distinct non-null values from 0 in code point order.

    Returns a DataFrame with the columns ``column_name``, ``value`` and ``code``.
    """
    values_df = (
        df.unpivot([], as_names(cols), "column_name", "value").dropna().distinct()
    )
    ranked_df = add_global_rank(values_df, ["column_name", "value"])
    min_ranks_df = ranked_df.groupBy("column_name").agg(
        F.min("rank").alias("first_rank")
    )
    code = (F.col("rank") - F.col("first_rank")).cast("int")
    return join_aggregate(ranked_df, min_ranks_df, "column_name").select(
        "column_name", "value", code.alias("code")
    )


def encode_strings(
    df: DataFrame, fit_on: DataFrame, cols: ColumnNames | None = None
) -> DataFrame:
    """Ordinal-encode string columns as ``<column>_code``, using the sorted values of ``fit_on``.

    Nulls and unseen values get the vocabulary size as their code. The vocabulary is a DataFrame,
    so there is no limit on a column's cardinality.
    """
    if cols is None:
        cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name in fit_on.columns
        ]
    if not cols:
        return df
    vocabulary_df = build_string_vocabulary(fit_on, cols)
    for name in as_names(cols):
        output_col = f"{name}_code"
        codes_df = vocabulary_df.filter(F.col("column_name") == name).select(
            F.col("value").alias(name), F.col("code").alias(output_col)
        )
        unseen_code = codes_df.agg(F.count("*").cast("int")).scalar()
        df = join_aggregate(df, codes_df, name).withColumn(
            output_col, F.coalesce(output_col, unseen_code)
        )
    return df
