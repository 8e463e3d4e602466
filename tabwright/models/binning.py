"""Compute bin edges (split candidates) for boosted trees from exact training value counts."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.models.tree_arrays import Binning
from tabwright.operators.encoding import FEATURES, categorical_features, feature_names
from tabwright.workspace import materialize

LOW_CARDINALITY_THRESHOLD = 255
MAX_CATEGORIES = 2**16 - 1


def find_bins(examples: DataFrame, max_bins: int) -> Binning:
    """Compute the bin edges for each feature.

    Categorical features and features with at most 255 distinct values get one bin per value.
    Other features get up to ``max_bins`` bins, evenly spaced by the mean of the cumulative row
    fraction and the cumulative distinct-value fraction, so a dominant value still leaves bins for
    rare ones. The edges do not depend on how the rows are partitioned.
    """
    is_categorical = [
        name in categorical_features(examples) for name in feature_names(examples)
    ]
    counts, totals = _cumulative_counts(examples)
    is_categorical_expr = F.lit(is_categorical)[F.col("feature")]

    def count_boundaries_below(cum_rows: Column, cum_distinct: Column) -> Column:
        fraction = (
            cum_rows / F.col("all_rows") + cum_distinct / F.col("all_distinct")
        ) / 2
        return F.floor(fraction * max_bins)

    cum_rows = F.col("rows_so_far")
    cum_distinct = F.col("distinct_so_far")
    prev_boundaries = count_boundaries_below(cum_rows - F.col("rows"), cum_distinct - 1)
    n_crossed = (
        F.when(
            is_categorical_expr & (F.col("all_distinct") > MAX_CATEGORIES),
            F.raise_error(
                f"a categorical feature has over {MAX_CATEGORIES} categories"
            ),
        )
        .when(
            is_categorical_expr | (F.col("all_distinct") <= LOW_CARDINALITY_THRESHOLD),
            1,
        )
        .otherwise(count_boundaries_below(cum_rows, cum_distinct) - prev_boundaries)
    )
    candidates = counts.join(totals, "feature").select(
        "feature", "value", n_crossed.alias("crossed")
    )
    edges = [[] for _ in is_categorical]
    for feature, value, n_boundaries in candidates.filter("crossed > 0").collect():
        # A value that spans a whole bin also gets a lower edge, isolating it in its own bin.
        edges[feature] += [value, math.nextafter(value, -math.inf)][:n_boundaries]
    return Binning(
        [np.unique(feature_edges or [0.0]) for feature_edges in edges], is_categorical
    )


def _cumulative_counts(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return cumulative row and distinct counts for each feature value, and per-feature totals.

    A feature may have billions of values, so they are range-partitioned and summed per partition.
    """
    exploded = examples.select(F.posexplode(FEATURES).alias("feature", "value"))
    counts = exploded.groupBy("feature", "value").agg(F.count("*").alias("rows"))
    sorted_counts = counts.orderBy("feature", "value").withColumn(
        "part", F.spark_partition_id()
    )
    sorted_counts = materialize(sorted_counts, "value-counts")
    subtotals = sorted_counts.groupBy("feature", "part").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("distinct")
    )
    totals = subtotals.groupBy("feature").agg(
        F.sum("rows").alias("all_rows"), F.sum("distinct").alias("all_distinct")
    )
    feature_window = Window.partitionBy("feature").orderBy("part")
    offset_cols = {
        name: F.sum(name).over(feature_window) - F.col(name)
        for name in ("rows", "distinct")
    }
    offsets = subtotals.select(
        "feature", "part", *(c.alias(f"{n}_so_far") for n, c in offset_cols.items())
    )
    partition_window = Window.partitionBy("feature", "part").orderBy("value")
    cumulative_cols = {
        "rows_so_far": F.col("rows_so_far") + F.sum("rows").over(partition_window),
        "distinct_so_far": F.col("distinct_so_far")
        + F.count("*").over(partition_window),
    }
    return (
        sorted_counts.join(offsets, ["feature", "part"]).withColumns(cumulative_cols),
        totals,
    )
