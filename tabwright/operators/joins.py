"""Joins between a large table and a lookup table. Null join keys never match.

Lookup tables grow with the data, so they are broadcast only after a size check, by Spark or by
:func:`broadcast_if_small`. Otherwise both sides are shuffled, and adaptive query execution (AQE)
splits skewed partitions across multiple tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnNames, as_names
from tabwright.operators.cleaning import fill_constant
from tabwright.operators.projection import distinct_projection
from tabwright.workspace import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
PAIRS_PER_TASK = 5_000_000


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its size is at most ``max_bytes``.

    This suits lookups with one row per file or class. The planner would estimate their size from
    the large source table, and start shuffling that table before runtime statistics are available.
    """
    materialized_df = materialize(lookup_df, "lookup")
    (size_bytes,) = materialized_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return (
        F.broadcast(materialized_df)
        if (size_bytes or 0) <= max_bytes
        else materialized_df
    )


def _hide_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hide any existing partitioning by ``keys`` from the planner, without changing values.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. Skipping either shuffle would keep a hot key in one task.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: ColumnNames, how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys``, keeping the columns of ``df`` first and in their original order."""
    keys = as_names(keys)
    joined_df = df.join(_hide_partitioning(lookup_df, keys), keys, how)
    lookup_cols = [name for name in lookup_df.columns if name not in keys]
    # Hiding the partitioning also blocks predicate pushdown on the keys, so do it only if needed.
    if df.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") != "true":
        joined_df = _hide_partitioning(joined_df, keys)
    return joined_df.select(*df.columns, *lookup_cols)


def join_all_matches(
    df: DataFrame,
    other_df: DataFrame,
    keys: ColumnNames,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Perform a many-to-many left join, salting hot keys.

    AQE detects skew from a task's input size, but a key with few input rows can produce a huge
    output. Output pairs are therefore counted first, and keys with too many are salted: their rows
    in ``df`` are hashed into buckets, and their rows in ``other_df`` are replicated to each bucket.
    """
    keys = as_names(keys)
    left_counts = df.groupBy(*keys).agg(F.count("*").alias("left"))
    right_counts = (
        other_df.groupBy(*keys)
        .agg(F.count("*").alias("right"))
        .filter(F.col("right") > 1)
    )
    n_salts = F.least("left", F.ceil(F.col("left") / pairs_per_task * F.col("right")))
    hot_keys = (
        left_counts.join(right_counts, keys)
        .filter(n_salts > 1)
        .select(*keys, n_salts.alias("_groups"))
    )
    hot_keys = broadcast_if_small(hot_keys)
    if hot_keys.isEmpty():
        return join_lookup(df, other_df, keys)

    n_salts = F.coalesce("_groups", F.lit(1))
    salted_df = join_lookup(df, hot_keys, keys).select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), n_salts).alias("_salt")
    )
    replicated_df = join_lookup(other_df, hot_keys, keys).select(
        *other_df.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    # Force a sort-merge join; a broadcast join would leave salted rows in their scan partitions.
    return join_lookup(salted_df, replicated_df.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )


def join_aggregate(df: DataFrame, agg_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Left join group aggregates onto each row; ``agg_df`` must have at most one row per key."""
    return join_lookup(df, agg_df, keys)


def join_dimension(
    df: DataFrame, dim_df: DataFrame, key: ColumnNames = "item_id", prefix: str = "dim_"
) -> DataFrame:
    """Left join all matching dimension rows, prefixing dimension columns whose names collide."""
    colliding_cols = (set(df.columns) & set(dim_df.columns)) - set(as_names(key))
    return join_all_matches(
        df, dim_df.withColumnsRenamed({c: prefix + c for c in colliding_cols}), key
    )


def lookup_training_values(
    df: DataFrame, train_df: DataFrame, key: ColumnNames, cols: ColumnNames
) -> DataFrame:
    """Look up values that are constant per key in a training table; unseen keys get null."""
    return join_lookup(
        df, distinct_projection(train_df, as_names(key) + as_names(cols)), key
    )


def join_history(
    df: DataFrame,
    train_df: DataFrame,
    keys: ColumnNames,
    col: str,
    default: int = 0,
    carry: ColumnNames = (),
) -> DataFrame:
    """Left join all matching training rows, adding their ``col`` and ``carry`` columns.

    Unmatched rows appear once, with ``col`` set to ``default``. Output size per key is the product
    of both sides' row counts; for one row per input row, use :func:`~.history.asof_event_count`.
    """
    history_df = train_df.select(*as_names(keys), *as_names(carry), col)
    return fill_constant(join_all_matches(df, history_df, keys), default, col)


def semi_join(df: DataFrame, allowed_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Keep the rows whose key exists in ``allowed_df``."""
    return join_lookup(df, distinct_projection(allowed_df, key), key, "left_semi")


def semi_join_batch(df: DataFrame, batch_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Like :func:`semi_join`, but optimized for a large table and a typically small batch.

    If the batch's distinct keys are small enough to broadcast, ``df`` is scanned but not shuffled.
    """
    return join_lookup(
        df, broadcast_if_small(distinct_projection(batch_df, key)), key, "left_semi"
    )


def anti_join(df: DataFrame, excluded_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Keep the rows whose key does not exist in ``excluded_df``."""
    return join_lookup(df, distinct_projection(excluded_df, key), key, "left_anti")
