"""Data quality reports for the impression log and its derived features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.clock import local_date
from tabwright.operators.cleaning import (
    UNKNOWN_SENTINEL,
    deduplicate,
    is_complete,
    is_missing,
    is_sentinel,
)
from tabwright.operators.joins import join_aggregate, semi_join
from tabwright.operators.projection import append_rows
from tabwright.operators.sketches import (
    approx_column_quantiles,
    approx_cumulative_distinct,
)
from tabwright.plans.conversion.features import MODEL_FEATURES
from tabwright.plans.conversion.log import (
    GENDER,
    LABEL,
    TIME,
    USER_AND_ITEM,
    drop_incomplete_rows,
    is_purchase,
)
from tabwright.workspace import materialize

COUNT_FEATURES = (
    "category_match",
    "property_match",
    "num_user_buy_item",
    "user_query_day",
    "user_query_day_hour",
    "hour",
)
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def summarize_missing_values(log: DataFrame) -> DataFrame:
    """For each column, count missing values and the distinct rows and purchases dropped by cleaning."""
    missing_kinds = F.array(
        *(
            F.when(is_missing(f), "null").when(is_sentinel(f), "sentinel")
            for f in log.schema
        )
    )
    # Most rows are complete and affect no counts, so filter them out before the shuffle.
    incomplete_rows = deduplicate(
        log.filter(~is_complete(log, sentinel=UNKNOWN_SENTINEL))
    )
    unknown_gender = is_sentinel(log.schema[GENDER]).cast("int")
    missing_values = incomplete_rows.withColumn("kinds", missing_kinds).select(
        LABEL,
        (F.size(F.array_compact("kinds")) - unknown_gender).alias("causes"),
        F.explode(F.map_from_arrays(F.lit(log.columns), "kinds")).alias(
            "column_name", "kind"
        ),
    )
    is_null = F.col("kind") == "null"
    is_unknown = F.col("kind") == "sentinel"
    drops_row = is_null | (is_unknown & (F.col("column_name") != GENDER))
    counts = missing_values.groupBy("column_name").agg(
        F.count_if(is_null).alias("null_rows"),
        F.count_if(is_unknown).alias("sentinel_rows"),
        F.count_if(drops_row).alias("lost_rows"),
        F.count_if(drops_row & is_purchase()).alias("lost_purchases"),
        F.count_if(drops_row & (F.col("causes") == 1)).alias("sole_cause_rows"),
    )
    column_names = log.sparkSession.range(1).select(
        F.explode(F.lit(log.columns)).alias("column_name")
    )
    return column_names.join(counts, "column_name", "left").fillna(0)


def find_duplicate_instances(log: DataFrame) -> DataFrame:
    """List duplicated instance ids, distinguishing exact duplicates from conflicting versions."""
    duplicate_ids = log.groupBy("instance_id").count().filter("count > 1")
    versions = deduplicate(
        semi_join(log, duplicate_ids, "instance_id"), count_as="copies"
    )

    def name_if_differing(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(partly_null | (F.min(name) != F.max(name)), name)

    has_label_conflict = F.bool_or(is_purchase()) & F.bool_or(
        F.col(LABEL).eqNullSafe(0)
    )
    differing_cols = F.array_compact(
        F.array(*map(name_if_differing, sorted(log.columns)))
    )
    return versions.groupBy("instance_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        differing_cols.alias("differing_columns"),
        has_label_conflict.alias("label_conflict"),
    )


def compute_scoring_coverage(new_log: DataFrame, log: DataFrame) -> DataFrame:
    """Count new impressions by the status of their item and user in the training log."""
    pairs = (
        drop_incomplete_rows(log)
        .groupBy(*USER_AND_ITEM)
        .agg(F.bool_or(is_purchase()).alias("pair"))
    )
    pairs = materialize(pairs, "known-pairs")
    items = pairs.groupBy("item_id").agg(F.bool_or("pair").alias("item"))
    users = pairs.groupBy("user_id").agg(F.lit(True).alias("user"))

    coverage = new_log.groupBy(*USER_AND_ITEM).count()
    for lookup, keys in (
        (pairs, USER_AND_ITEM),
        (items, "item_id"),
        (users, "user_id"),
    ):
        coverage = join_aggregate(coverage, lookup, keys)
    item, pair = F.col("item"), F.col("pair")
    item_status = F.when(item, "bought").when(~item, "shown")
    user_status = (
        F.when(pair, "bought_item").when(~pair, "saw_item").when(F.col("user"), "known")
    )
    counts = coverage.groupBy(
        item_status.otherwise("unseen").alias("item_status"),
        user_status.otherwise("unseen").alias("user_status"),
    ).agg(F.sum("count").alias("n_rows"))
    global_window = Window.partitionBy()
    return counts.withColumn(
        "row_share", F.col("n_rows") / F.sum("n_rows").over(global_window)
    )


def compute_purchase_rates(
    features: DataFrame, feature_cols: Sequence[str] = COUNT_FEATURES
) -> DataFrame:
    """Compute the purchase rate per value of the given integer features to show their predictive signal."""
    unpivoted = features.unpivot(LABEL, list(feature_cols), "feature", "value")
    return (
        unpivoted.groupBy(
            "feature", F.col("value").cast("bigint").alias("feature_value")
        )
        .agg(F.count("*").alias("n_rows"), F.count_if(is_purchase()).alias("purchases"))
        .withColumn("purchase_rate", F.col("purchases") / F.col("n_rows"))
    )


def compute_feature_drift(
    training: DataFrame, scoring: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of every model feature for both the training and scoring data."""
    return append_rows(
        *(
            approx_column_quantiles(rows, MODEL_FEATURES, percentiles).select(
                F.lit(dataset).alias("dataset"), "*"
            )
            for dataset, rows in (("training", training), ("scoring", scoring))
        )
    )


def estimate_lookup_growth(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Estimate cumulative distinct users, items and purchased pairs by date, to size the lookup tables."""
    user, item = map(F.col, USER_AND_ITEM)
    is_purchased_pair = is_purchase() & user.isNotNull() & item.isNotNull()
    return approx_cumulative_distinct(
        log.withColumn("log_date", local_date(TIME, tz)),
        "log_date",
        {
            "users_to_date": user,
            "items_to_date": item,
            "bought_pairs_to_date": F.when(is_purchased_pair, F.xxhash64(user, item)),
        },
    )
