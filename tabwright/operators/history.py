"""Point-in-time aggregates over each key's earlier events.

Time is bucketed into slots, and the per-key window sees only one aggregated row per slot. The
window's size therefore depends on the time span of the data, not on how many rows the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnNames, as_names
from tabwright.operators.cleaning import drop_incomplete
from tabwright.operators.joins import join_aggregate

# 2**6 seconds fit in one bigint bitmap; 2**12 seconds are a little over an hour.
_BITMAP_SLOT_BITS = 6
_RUNNING_SLOT_BITS = 12


def asof_event_count(
    df: DataFrame,
    history_df: DataFrame,
    keys: ColumnNames,
    ts_col: str,
    where: Column | None = None,
    name: str = "earlier_events",
) -> DataFrame:
    """For each row, count its key's distinct, strictly earlier event times in ``history_df``.

    ``ts_col`` holds whole seconds. Rows with a null key or timestamp get 0, and each input row
    appears exactly once in the result.

    Each slot's events form a bigint bitmap with one bit per second, so duplicates are combined
    before the shuffle. A row's count is the total of earlier slots plus the set bits below its own.
    """
    keys = as_names(keys)
    seconds = F.col(ts_col).cast("bigint")
    slot = F.shiftright(seconds, _BITMAP_SLOT_BITS).alias("_slot")

    def shift_by_offset(bits: int) -> Column:
        offset = F.pmod(seconds, 2**_BITMAP_SLOT_BITS).cast("int")
        return F.call_function("shiftleft", F.lit(bits).cast("bigint"), offset)

    events_df = history_df if where is None else history_df.filter(where)
    bitmaps_df = events_df.select(
        *keys, slot, shift_by_offset(1).alias("_events")
    ).unionByName(df.select(*keys, slot, F.lit(0).cast("bigint").alias("_events")))
    window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slots_df = (
        drop_incomplete(bitmaps_df)
        .groupBy(*keys, "_slot")
        .agg(F.bit_or("_events").alias("_events"))
        .withColumn("_total", F.sum(F.bit_count("_events")).over(window))
        .filter(F.col("_total") > 0)
    )
    count_at_or_after = F.bit_count(F.col("_events").bitwiseAND(shift_by_offset(-1)))
    count = F.coalesce(F.col("_total") - count_at_or_after, F.lit(0))
    joined_df = join_aggregate(df.select("*", slot), slots_df, [*keys, "_slot"])
    return joined_df.select(*df.columns, count.alias(name))


def prior_event_count(
    df: DataFrame,
    keys: ColumnNames,
    ts_col: str,
    where: Column,
    name: str = "earlier_events",
) -> DataFrame:
    """Apply :func:`asof_event_count` using the rows of ``df`` matching ``where`` as the history."""
    return asof_event_count(df, df, keys, ts_col, where, name)


def running_totals(
    df: DataFrame,
    keys: ColumnNames,
    ts_col: str,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``, the running sum or maximum over the key's earlier rows.

    ``df`` must have at most one row per key and second. With no earlier rows, a sum is 0 and a
    maximum is null.
    """
    keys = as_names(keys)
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    slotted_df = df.withColumn("_slot", F.shiftright(ts_col, _RUNNING_SLOT_BITS))
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_slots_window = preceding_frame.partitionBy(*keys).orderBy("_slot")
    within_slot_window = preceding_frame.partitionBy(*keys, "_slot").orderBy(ts_col)

    slots_df = slotted_df.groupBy(*keys, "_slot").agg(
        *(f(c).alias(c) for c, f in agg_fns.items())
    )
    prior_slots_df = slots_df.select(
        *keys,
        "_slot",
        *(f(c).over(prior_slots_window).alias(f"_{c}") for c, f in agg_fns.items()),
    )

    def aggregate_preceding(name: str) -> Column:
        prior_slots = F.col(f"_{name}")
        within_slot = agg_fns[name](name).over(within_slot_window)
        if name in maxima:
            return F.greatest(prior_slots, within_slot)
        return F.coalesce(prior_slots, F.lit(0)) + F.coalesce(within_slot, F.lit(0))

    # Slots are small, so the join needs no skew handling and the window can reuse its shuffle.
    return slotted_df.join(prior_slots_df, [*keys, "_slot"], "left").select(
        *df.columns,
        *(aggregate_preceding(name).alias(f"{name}_before") for name in agg_fns),
    )
