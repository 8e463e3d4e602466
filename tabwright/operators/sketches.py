"""Single-pass table profiling with fixed-size sketches, without shuffling the input rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pre-merge the per-partition sketches into this many groups, so no single task merges them all.
_MERGE_GROUPS = 64
# 2**14 registers give distinct counts a standard error of about 0.8%.
_HLL_BITS = 14


def find_heavy_hitters(
    df: DataFrame, cols: Sequence[str], support: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find each column's non-null values with a relative frequency of at least ``support``.

    ``estimated_rows`` is accurate to within ``tolerance * total_rows``. Every value that reaches
    ``support`` is reported, and none at or below ``support - tolerance``.
    """
    # The sketch's error is below 3.5 / max_tracked of the row count, here under half the tolerance.
    max_tracked = F.lit(math.ceil(7 / tolerance))
    threshold = support - tolerance / 2
    k = F.lit(math.ceil(1 / (support - tolerance)) + 1)

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function("approx_top_k_combine", F.col(name), max_tracked)
        return F.call_function("approx_top_k_estimate", merged, k)

    groups = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    sketches = groups.agg(
        F.count("*").alias("_rows"),
        *(
            F.call_function("approx_top_k_accumulate", F.col(c), max_tracked).alias(c)
            for c in cols
        ),
    )
    # Grouping by a constant returns no row for empty input, whose sketches have no item type.
    top_k = sketches.groupBy(F.lit("all")).agg(
        F.sum("_rows").alias("total_rows"),
        *(estimate_top_k(name).alias(name) for name in cols),
    )
    return (
        top_k.unpivot("total_rows", list(cols), "key_column", "top")
        .select(
            "key_column",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )


def approx_cumulative_distinct(
    df: DataFrame, date_col: str, exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute cumulative row counts and approximate distinct non-null ``exprs`` counts by date."""
    daily = df.groupBy(date_col).agg(
        F.count("*").alias("rows_to_date"),
        *(
            F.hll_sketch_agg(expr, _HLL_BITS).alias(name)
            for name, expr in exprs.items()
        ),
    )
    window = Window.orderBy(date_col)
    return daily.select(
        date_col,
        F.sum("rows_to_date").over(window).alias("rows_to_date"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(name)
            for name in exprs
        ),
    )


def approx_column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one quantile per ``feature`` and ``pct``, with rank accurate to ``rank_error``.

    ``n_values`` counts the values that are neither null nor NaN.
    """
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarise_column(name: str) -> Column:
        value = F.nanvl(F.col(name).cast("double"), F.lit(None))
        quantiles = F.percentile_approx(value, probabilities, math.ceil(1 / rank_error))
        return F.struct(F.count(value).alias("n_values"), quantiles.alias("quantiles"))

    summaries = df.agg(*(summarise_column(name).alias(name) for name in cols))
    return (
        summaries.unpivot([], list(cols), "feature", "summary")
        .select(
            "feature",
            F.posexplode(F.lit(list(percentiles))).alias("index", "pct"),
            "summary.*",
        )
        .select(
            "feature", "pct", "n_values", F.get("quantiles", "index").alias("quantile")
        )
    )
