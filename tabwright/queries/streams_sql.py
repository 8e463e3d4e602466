"""DuckDB SQL reference queries for the expected final output of :mod:`.streams`."""

from tabwright.queries.features_sql import PRIOR_PURCHASES, SCORING_FEATURES
from tabwright.queries.impressions_sql import DAY, HOUR

ACTIVITY_BY_HOUR = f"""
    SELECT user_id, day, hour, count(*) AS user_query_day_hour,
           (sum(count(*)) OVER (PARTITION BY user_id, day))::BIGINT AS user_query_day
    FROM (SELECT user_id, {DAY} AS day, {HOUR} AS hour FROM impressions WHERE user_id IS NOT NULL)
    GROUP BY user_id, day, hour
"""

PRIOR_PURCHASES_BY_SECOND = f"""
    SELECT DISTINCT user_id, item_id, context_timestamp, num_user_buy_item FROM ({PRIOR_PURCHASES})
"""

SCORING_LOOKUPS = f"""
    SELECT instance_id, user_id, item_id, context_timestamp, num_user_buy_item,
           item_user_mean_age_level, item_user_mean_star_level, item_user_gender_mode,
           item_user_occupation_mode, category_match, property_match, buy_show_rate
    FROM ({SCORING_FEATURES})
"""
