"""Incremental counts over the streaming log. Late-arriving rows update the affected counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.operators.activity import DAILY_ACTIVITY_COL, HOURLY_ACTIVITY_COL
from tabwright.operators.history import prior_event_count
from tabwright.plans.conversion.features import PURCHASE_COUNT
from tabwright.plans.conversion.log import (
    TIME,
    USER_AND_ITEM,
    drop_incomplete_rows,
    is_purchase,
    with_day_and_hour,
)
from tabwright.schemas import IMPRESSIONS
from tabwright.streaming.runner import StreamJob
from tabwright.workspace import materialize


def track_user_activity(job: StreamJob, tz: str = "UTC") -> StreamingQuery:
    """Maintain a table of impression counts per user, day of the month and hour.

    The state holds 24 counters per user and day, so one aggregation yields both hourly and daily
    counts. Partial aggregation before the shuffle limits skew from very active users.
    """
    impressions_df = with_day_and_hour(
        job.read_parquet(IMPRESSIONS).dropna(subset="user_id"), tz
    )
    daily_df = impressions_df.groupBy("user_id", "day").agg(
        F.array(*(F.count_if(F.col("hour") == hour) for hour in range(24))).alias(
            "hours"
        ),
        F.count("*").alias(DAILY_ACTIVITY_COL),
    )
    hourly_df = daily_df.select(
        "user_id",
        "day",
        F.posexplode("hours").alias("hour", HOURLY_ACTIVITY_COL),
        DAILY_ACTIVITY_COL,
    )
    table = job.table(keys=["user_id", "day", "hour"])
    return job.write_stateful(
        hourly_df.filter(F.col(HOURLY_ACTIVITY_COL) > 0), table.upsert
    )


def track_prior_purchases(job: StreamJob) -> StreamingQuery:
    """Maintain prior purchase counts per user, item and timestamp, ignoring incomplete rows.

    The table also serves as the purchase history: ``purchased`` flags timestamps with a purchase.
    Each micro-batch recomputes the counts for its user-item pairs and upserts new or changed rows.
    """
    keys = [*USER_AND_ITEM, TIME]
    table = job.table(keys=keys)
    purchased = F.col("purchased")
    value_struct = F.struct(purchased, PURCHASE_COUNT)

    def process_batch(batch_df: DataFrame, commit_label: str) -> None:
        events_df = batch_df.withColumn("stored", F.lit(None))
        if table.commits():
            existing_df = table.read_matching(batch_df, USER_AND_ITEM)
            events_df = events_df.unionByName(
                existing_df.select(*batch_df.columns, value_struct.alias("stored"))
            )
        merged_df = events_df.groupBy(*keys).agg(
            F.bool_or("purchased").alias("purchased"), F.max("stored").alias("stored")
        )
        affected_df = materialize(merged_df, "touched-seconds")
        counts_df = prior_event_count(
            affected_df, USER_AND_ITEM, TIME, purchased, PURCHASE_COUNT
        )
        table.upsert(
            counts_df.filter(~value_struct.eqNullSafe(F.col("stored"))).drop("stored"),
            commit_label,
        )

    impressions_df = drop_incomplete_rows(job.read_parquet(IMPRESSIONS))
    return job.for_each_batch(
        impressions_df.select(*keys, is_purchase().alias("purchased")), process_batch
    )
