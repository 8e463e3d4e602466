"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The edge count never
grows, and in practice even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.joins import join_lookup
from tabwright.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to its component's minimum node, ``root``.

    Roots get no row of their own. Edges of high-degree nodes are aggregated map-side or split by
    adaptive query execution, never gathered in one task. Each iteration is materialized, so losing
    an executor requires recomputing at most one iteration.
    """
    oriented = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(oriented.filter("high != low").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.toDF("node", "root")


def _min_lower_neighbor(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = join_lookup(edges, _min_lower_neighbor(edges, "low"), "low")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = join_lookup(edges, _min_lower_neighbor(edges, "high"), "high")
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )
