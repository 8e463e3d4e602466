"""Per-user daily and hourly row counts, including rows later in the same day or hour.

The counts are aggregated and joined back. A window partitioned by user would be more concise, but
would send all rows of a heavily skewed user to one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.aggregates import group_counts
from tabwright.operators.joins import join_aggregate

DAILY_ACTIVITY_COL = "user_query_day"
HOURLY_ACTIVITY_COL = "user_query_day_hour"


def add_daily_activity(
    df: DataFrame, user: str = "user_id", day: str = "day"
) -> DataFrame:
    """Add the user's row count for the row's day; null for a null user."""
    return join_aggregate(
        df, group_counts(df, [user, day], DAILY_ACTIVITY_COL), [user, day]
    )


def add_hourly_activity(
    df: DataFrame, user: str = "user_id", day: str = "day", hour: str = "hour"
) -> DataFrame:
    """Add the user's row count for the row's clock hour; null for a null user."""
    keys = [user, day, hour]
    return join_aggregate(df, group_counts(df, keys, HOURLY_ACTIVITY_COL), keys)


def user_activity(
    df: DataFrame,
    counted: DataFrame | None = None,
    user: str = "user_id",
    day: str = "day",
    hour: str = "hour",
) -> DataFrame:
    """Add daily and hourly counts with a single join, computed from ``counted`` if provided."""
    keys = [user, day, hour]
    hourly_df = group_counts(
        df if counted is None else counted, keys, HOURLY_ACTIVITY_COL
    )
    daily_count = F.sum(HOURLY_ACTIVITY_COL).over(Window.partitionBy(user, day))
    return join_aggregate(
        df,
        hourly_df.select(
            *keys, daily_count.alias(DAILY_ACTIVITY_COL), HOURLY_ACTIVITY_COL
        ),
        keys,
    )
