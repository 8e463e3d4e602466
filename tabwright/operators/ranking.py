"""Consecutive row numbering without sorting a whole table or class in one task.

Rows are numbered within small buckets, then offset by the row count of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, ColumnNames, as_names
from tabwright.operators.joins import join_aggregate
from tabwright.workspace import materialize

_BUCKETS_PER_GROUP = 4096


def count_rows_in_preceding_buckets(
    group_cols: Sequence[str], bucket_col: str
) -> Column:
    """Count a group's rows in earlier buckets. Use in ``groupBy(*group_cols, bucket_col).agg``."""
    cumulative_window = Window.partitionBy(*group_cols).orderBy(bucket_col)
    return F.sum(F.count("*")).over(cumulative_window) - F.count("*")


def add_global_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "rank"
) -> DataFrame:
    """Add a one-based global row number ordered by ``order_by``, which should have no ties."""
    # Range partition boundaries are sampled, so materialize to keep both join sides consistent.
    ordered = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "ranked",
    )
    offset = count_rows_in_preceding_buckets([], "_part") - F.min("_serial") + 1
    offsets = ordered.groupBy("_part").agg(offset.alias("_shift"))
    rank = F.col("_serial") + F.col("_shift")
    return join_aggregate(ordered, offsets, "_part").select(
        *df.columns, rank.alias(output_col)
    )


def add_position_in_group(
    df: DataFrame,
    group_cols: ColumnNames,
    id_cols: ColumnNames,
    output_col: str = "position",
) -> DataFrame:
    """Add a zero-based position within each group, in an order determined only by the ids.

    Rows with a null group key are dropped.
    """
    group_cols = as_names(group_cols)
    id_cols = as_names(id_cols)
    bucketed = df.withColumn("_part", F.pmod(F.xxhash64(*id_cols), _BUCKETS_PER_GROUP))
    offsets = bucketed.groupBy(*group_cols, "_part").agg(
        count_rows_in_preceding_buckets(group_cols, "_part").alias("_start")
    )
    bucket_rank = F.row_number().over(
        Window.partitionBy(*group_cols, "_part").orderBy(*id_cols)
    )
    position = F.col("_start") + bucket_rank - 1
    return bucketed.join(offsets, [*group_cols, "_part"]).select(
        *df.columns, position.alias(output_col)
    )
