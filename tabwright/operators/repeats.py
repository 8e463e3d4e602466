"""Deduplication for wide tables with few duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnNames, as_names
from tabwright.operators.cleaning import deduplicate
from tabwright.workspace import materialize

MAX_DUPLICATE_KEYS = 2_000_000
_FLOAT_TYPES = ("float", "double")


def deduplicate_wide(
    df: DataFrame, key_cols: ColumnNames, max_keys: int = MAX_DUPLICATE_KEYS
) -> DataFrame:
    """Apply :func:`~.cleaning.deduplicate`, shuffling only the rows with duplicate keys.

    Keys are counted eagerly, and any columns can serve as ``key_cols``. Falls back to a full
    shuffle if more than ``max_keys`` keys are duplicated, as that is too many to broadcast.
    """
    keyed = df.withColumn("_key", F.xxhash64(*as_names(key_cols)))
    counts = keyed.groupBy("_key").count()
    duplicate_keys = materialize(
        counts.filter("count > 1").select("_key"), "repeated-keys"
    )
    if duplicate_keys.count() > max_keys:
        return deduplicate(df)
    unique_df, candidates_df = (
        keyed.join(F.broadcast(duplicate_keys), "_key", how).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    # Deduplication normalises -0.0 to 0.0. Adding zero does the same for the rows that bypass it.
    float_exprs = {
        name: F.col(name) + F.lit(0).cast(t)
        for name, t in df.dtypes
        if t in _FLOAT_TYPES
    }
    return unique_df.withColumns(float_exprs).unionByName(deduplicate(candidates_df))
