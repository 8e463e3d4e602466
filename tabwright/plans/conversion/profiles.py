"""Per-item buyer profiles: mean age and star level, and the mode of gender and occupation.

Input rows must be cleaned and have rebased user codes. Repeat buyers count once per purchase, and
mode ties resolve to the smallest code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.clock import local_date
from tabwright.functions.numbers import safe_ratio
from tabwright.operators.aggregates import (
    mode_from_counts,
    group_counts,
    as_scalar_struct,
)
from tabwright.operators.history import running_totals
from tabwright.operators.joins import join_aggregate
from tabwright.plans.conversion.log import TIME, is_purchase
from tabwright.sources.stored import StoredTable
from tabwright.workspace import materialize, scratch_scope

# Map each profile column to the user attribute that it aggregates.
MEAN_FEATURES = {
    "item_user_mean_age_level": "user_age_level",
    "item_user_mean_star_level": "user_star_level",
}
MODE_FEATURES = {
    "item_user_gender_mode": "user_gender_id",
    "item_user_occupation_mode": "user_occupation_id",
}
PROFILE_FEATURES = {**MEAN_FEATURES, **MODE_FEATURES}
ITEM_AND_TIME = ["item_id", TIME]


def _profile_aggregates() -> list[Column]:
    return [
        *(F.avg(attribute).alias(name) for name, attribute in MEAN_FEATURES.items()),
        *(
            F.mode(attribute, deterministic=True).alias(name)
            for name, attribute in MODE_FEATURES.items()
        ),
    ]


def build_purchased_item_profiles(rows: DataFrame) -> DataFrame:
    """Compute the profile and ``purchases`` count of each item with at least one purchase."""
    purchases = rows.filter(is_purchase())
    return purchases.groupBy("item_id").agg(
        F.count("*").alias("purchases"), *_profile_aggregates()
    )


def build_fallback_profile(rows: DataFrame) -> DataFrame:
    """Aggregate all rows, regardless of label, into one fallback profile for items with no purchases."""
    return rows.agg(*_profile_aggregates())


def fill_missing_profiles(df: DataFrame, fallback: DataFrame) -> DataFrame:
    """Fill null profile columns from the fallback profile."""
    defaults = as_scalar_struct(fallback)
    return df.withColumns(
        {name: F.coalesce(name, defaults[name]) for name in PROFILE_FEATURES}
    )


def attach_profiles(
    df: DataFrame, profiles: DataFrame, fallback: DataFrame
) -> DataFrame:
    """Join each row to its item's profile, using the fallback if the item is null or has no purchases."""
    return fill_missing_profiles(join_aggregate(df, profiles, "item_id"), fallback)


def build_all_item_profiles(rows: DataFrame, fallback: DataFrame) -> DataFrame:
    """Build a profile for every item in ``rows``, setting ``is_fallback`` for items with no purchases."""
    items = attach_profiles(
        rows.select("item_id").distinct(), build_purchased_item_profiles(rows), fallback
    )
    return items.withColumn("is_fallback", F.isnull("purchases")).fillna(0, "purchases")


def build_point_in_time_profiles(rows: DataFrame) -> DataFrame:
    """Build a profile for each item and timestamp in ``rows`` from strictly earlier purchases.

    A row's own label never leaks into its profile. The profile is null where ``earlier_purchases`` is 0.
    """
    purchase_flag = is_purchase().cast("int")
    per_second = rows.groupBy(ITEM_AND_TIME).agg(
        F.sum(purchase_flag).alias("purchases"),
        *(
            F.sum(purchase_flag * F.col(attribute)).alias(attribute)
            for attribute in MEAN_FEATURES.values()
        ),
    )
    timeline = materialize(
        per_second.join(_get_mode_candidates(rows), ITEM_AND_TIME, "left"), "timeline"
    )
    cumulative = running_totals(
        timeline,
        "item_id",
        TIME,
        ["purchases", *MEAN_FEATURES.values()],
        maxima=list(MODE_FEATURES.values()),
    )
    return cumulative.select(
        *ITEM_AND_TIME,
        F.col("purchases_before").alias("earlier_purchases"),
        *(
            safe_ratio(f"{a}_before", "purchases_before").alias(name)
            for name, a in MEAN_FEATURES.items()
        ),
        *(
            (-F.col(f"{a}_before.negated")).cast("int").alias(name)
            for name, a in MODE_FEATURES.items()
        ),
    )


def _get_mode_candidates(rows: DataFrame) -> DataFrame:
    """Return the maximum ``(running count, -code)`` among purchases per item, timestamp and attribute.

    Counts never decrease, so the running maximum of these pairs identifies the running mode.
    """
    keys = ["item_id", "attribute", "code"]
    unpivoted = rows.filter(is_purchase()).unpivot(
        ITEM_AND_TIME, list(MODE_FEATURES.values()), *keys[1:]
    )
    running_counts = running_totals(
        group_counts(unpivoted, [*keys, TIME], "votes"), keys, TIME, ["votes"]
    )
    sort_key = F.struct(
        (F.col("votes_before") + F.col("votes")).alias("tally"),
        (-F.col("code").cast("bigint")).alias("negated"),
    )
    return running_counts.groupBy(ITEM_AND_TIME).agg(
        *(
            F.max(F.when(F.col("attribute") == a, sort_key)).alias(a)
            for a in MODE_FEATURES.values()
        )
    )


@scratch_scope()
def upsert_daily_profiles(
    rows: DataFrame, table_folder: str, tz: str = "UTC"
) -> DataFrame:
    """Merge the purchases into a stored profile table one date at a time, and return the table.

    Each date is recorded in the same commit as its rows and is never reapplied, so an interrupted
    run resumes from the first unprocessed date. Pass only dates that have ended.
    """
    table = StoredTable(rows.sparkSession, table_folder, keys=["item_id"])
    purchases = rows.filter(is_purchase()).select(
        "item_id", *PROFILE_FEATURES.values(), local_date(TIME, tz).alias("date")
    )
    unpivoted = purchases.unpivot(
        ["item_id", "date"], list(PROFILE_FEATURES.values()), "attribute", "code"
    )
    counts = materialize(
        group_counts(unpivoted, ["item_id", "attribute", "code", "date"], "buyers"),
        "tallies",
        "date",
    )
    if not table.commits():
        table.replace(_build_profiles_from_counts(counts.limit(0)))

    dates = counts.select(F.col("date").cast("string")).distinct()
    processed_dates = table.labels()
    for (date,) in dates.orderBy("date").toLocalIterator():
        if date in processed_dates:
            continue
        batch = counts.filter(F.col("date") == date)
        existing_counts = table.read_matching(batch, "item_id").select(
            "item_id", F.inline("tallies"), F.col("last_purchase_date").alias("date")
        )
        table.upsert(
            _build_profiles_from_counts(batch.unionByName(existing_counts)), label=date
        )
    return table.read().drop("tallies")


def _build_profiles_from_counts(counts: DataFrame) -> DataFrame:
    """Aggregate buyer counts per item, attribute and code into profiles, keeping the counts as ``tallies``.

    A mode alone cannot be updated incrementally, so the counts are needed to merge profiles.
    """

    def when_attribute(attribute: str, value: Column) -> Column:
        return F.when(F.col("attribute") == attribute, value)

    code, buyers = F.col("code"), F.col("buyers")
    purchases = F.sum(when_attribute("user_age_level", buyers))
    merged = counts.groupBy("item_id", "attribute", "code").agg(
        F.sum(buyers).alias("buyers"), F.max("date").alias("date")
    )
    return merged.groupBy("item_id").agg(
        purchases.alias("purchases"),
        F.max("date").alias("last_purchase_date"),
        *(
            (F.sum(when_attribute(a, code * buyers)) / purchases).alias(name)
            for name, a in MEAN_FEATURES.items()
        ),
        *(
            mode_from_counts(when_attribute(a, code), buyers).alias(name)
            for name, a in MODE_FEATURES.items()
        ),
        F.collect_list(F.struct("attribute", "code", "buyers")).alias("tallies"),
    )
