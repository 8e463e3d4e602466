"""DuckDB SQL equivalents of the queries in :mod:`.features`, written for readability."""

from tabwright.plans.conversion.features import (
    MODEL_FEATURES,
    SCORING_COLUMNS,
    TRAINING_COLUMNS,
)
from tabwright.plans.conversion.reports import COUNT_FEATURES
from tabwright.queries.impressions_sql import (
    CATEGORY_MATCH,
    CLEAN_IMPRESSIONS,
    DAY,
    HOUR,
    PROPERTY_MATCH,
    UTC_TIME,
    build_complete_rows_sql,
)

# With ORDER BY, mode() breaks ties by returning the first value in sort order.
_PROFILE_AGGREGATES = """
    avg(user_age_level - 1000) AS item_user_mean_age_level,
    avg(user_star_level - 3000) AS item_user_mean_star_level,
    mode(user_gender_id ORDER BY user_gender_id) AS item_user_gender_mode,
    mode(user_occupation_id - 2000 ORDER BY user_occupation_id) AS item_user_occupation_mode
"""
_PROFILE_OR_FALLBACK = ", ".join(
    f"coalesce(profiles.{name}, (SELECT {name} FROM fallback)) AS {name}"
    for name in (
        "item_user_mean_age_level",
        "item_user_mean_star_level",
        "item_user_gender_mode",
        "item_user_occupation_mode",
    )
)
_PURCHASE_COUNT = """(
    SELECT count(DISTINCT past.context_timestamp) FROM clean AS past
    WHERE past.is_trade = 1 AND past.user_id = shown.user_id AND past.item_id = shown.item_id
      AND past.context_timestamp < shown.context_timestamp
) AS num_user_buy_item"""


def _with_activity(source: str) -> str:
    return f"""
        SELECT *,
               if(user_id IS NULL, NULL, count(*) OVER (PARTITION BY user_id, day))
                   AS user_query_day,
               if(user_id IS NULL, NULL, count(*) OVER (PARTITION BY user_id, day, hour))
                   AS user_query_day_hour
        FROM (SELECT *, {DAY} AS day, {HOUR} AS hour FROM {source})
    """


def _build_training_ctes(log: str) -> str:
    distinct_rows = _with_activity(f"(SELECT DISTINCT * FROM {log})")
    return f"""
        WITH clean AS ({build_complete_rows_sql(f"({distinct_rows})")}),
        profiles AS (
            SELECT item_id, count(*) AS purchases, {_PROFILE_AGGREGATES}
            FROM clean WHERE is_trade = 1 GROUP BY item_id
        ),
        fallback AS (SELECT {_PROFILE_AGGREGATES} FROM clean)
    """


def _build_features_sql(log: str, rows: str, columns: tuple[str, ...]) -> str:
    return f"""
        {_build_training_ctes(log)}
        SELECT {", ".join(columns)} FROM (
            SELECT shown.* REPLACE (
                       user_age_level - 1000 AS user_age_level,
                       user_occupation_id - 2000 AS user_occupation_id,
                       user_star_level - 3000 AS user_star_level
                   ),
                   {_PURCHASE_COUNT}, {_PROFILE_OR_FALLBACK},
                   item_sales_level / nullif(item_pv_level, 0) AS buy_show_rate,
                   {CATEGORY_MATCH} AS category_match, {PROPERTY_MATCH} AS property_match
            FROM {rows} AS shown LEFT JOIN profiles ON profiles.item_id = shown.item_id
        )
    """


def build_training_features_sql(log: str) -> str:
    """Build the training feature SQL for a table or subquery with the impression log schema."""
    return _build_features_sql(log, "clean", TRAINING_COLUMNS)


_TRAINING_CTES = _build_training_ctes("impressions")

TRAINING_FEATURES = build_training_features_sql("impressions")

SCORING_FEATURES = _build_features_sql(
    "impressions", f"({_with_activity('new_impressions')})", SCORING_COLUMNS
)

FEATURE_MATRIX = f"""
    SELECT instance_id, (is_trade = 1)::INTEGER AS label,
           [{", ".join(f"coalesce({name}::DOUBLE, -999)" for name in MODEL_FEATURES)}] AS features
    FROM ({TRAINING_FEATURES})
"""

USER_ACTIVITY = f"""
    SELECT instance_id, user_id, context_timestamp, day, hour, user_query_day, user_query_day_hour
    FROM ({_with_activity("(SELECT DISTINCT * FROM impressions)")})
"""

PRIOR_PURCHASES = f"""
    {_TRAINING_CTES}
    SELECT instance_id, user_id, item_id, context_timestamp, is_trade, {_PURCHASE_COUNT}
    FROM clean AS shown
"""

PURCHASES_BEFORE_NEW_IMPRESSIONS = f"""
    {_TRAINING_CTES}
    SELECT instance_id, user_id, item_id, context_timestamp, {_PURCHASE_COUNT}
    FROM new_impressions AS shown
"""

ALL_HISTORY_MATCHES = f"""
    SELECT shown.instance_id, user_id, item_id, past.context_timestamp AS history_timestamp,
           coalesce(num_user_buy_item, 0) AS num_user_buy_item
    FROM new_impressions AS shown LEFT JOIN ({PRIOR_PURCHASES}) AS past USING (user_id, item_id)
"""

ITEM_PROFILES = f"""
    {_TRAINING_CTES}
    SELECT item_id, coalesce(profiles.purchases, 0) AS purchases, {_PROFILE_OR_FALLBACK},
           profiles.purchases IS NULL AS is_fallback
    FROM (SELECT DISTINCT item_id FROM clean) LEFT JOIN profiles USING (item_id)
"""

POINT_IN_TIME_PROFILES = f"""
    {_TRAINING_CTES},
    moments AS (SELECT DISTINCT item_id, context_timestamp FROM clean),
    so_far AS (
        SELECT moments.*, count(past.item_id) AS earlier_purchases, {_PROFILE_AGGREGATES}
        FROM moments LEFT JOIN (SELECT * FROM clean WHERE is_trade = 1) AS past
          ON past.item_id = moments.item_id AND past.context_timestamp < moments.context_timestamp
        GROUP BY ALL
    )
    SELECT instance_id, so_far.* FROM clean JOIN so_far USING (item_id, context_timestamp)
"""

PURCHASED_ITEM_PROFILES = f"""
    SELECT item_id, count(*) AS purchases, max({UTC_TIME}::DATE) AS last_purchase_date, {_PROFILE_AGGREGATES}
    FROM ({CLEAN_IMPRESSIONS}) WHERE is_trade = 1 GROUP BY item_id
"""

IMPUTED_USER_ATTRIBUTES = f"""
    WITH clean AS ({CLEAN_IMPRESSIONS})
    SELECT instance_id,
           coalesce(age, (SELECT avg(user_age_level) FROM clean)) AS user_age_level,
           coalesce(star, (SELECT avg(user_star_level) FROM clean)) AS user_star_level,
           coalesce(gender, (SELECT mode(user_gender_id ORDER BY user_gender_id) FROM clean))
               AS user_gender_id,
           coalesce(job, (SELECT mode(user_occupation_id ORDER BY user_occupation_id) FROM clean))
               AS user_occupation_id,
           (4 - list_count([age, star, gender, job]))::INTEGER AS n_filled
    FROM (
        SELECT instance_id, nullif(user_age_level, -1) AS age, nullif(user_star_level, -1) AS star,
               if(user_gender_id = -1, 0, user_gender_id) AS gender,
               nullif(user_occupation_id, -1) AS job
        FROM new_impressions
    )
"""

PURCHASE_RATES = f"""
    SELECT feature, value::BIGINT AS feature_value, count(*) AS n_rows,
           count(*) FILTER (is_trade = 1) AS purchases, purchases / n_rows AS purchase_rate
    FROM ({TRAINING_FEATURES}) UNPIVOT (value FOR feature IN ({", ".join(COUNT_FEATURES)}))
    GROUP BY feature, value
"""

SCORING_COVERAGE = f"""
    WITH clean AS ({CLEAN_IMPRESSIONS}), bought AS (SELECT * FROM clean WHERE is_trade = 1)
    SELECT item_status, user_status, count(*) AS n_rows,
           count(*) / (SELECT count(*) FROM new_impressions) AS row_share
    FROM (
        SELECT CASE WHEN item_id IN (SELECT item_id FROM bought) THEN 'bought'
                    WHEN item_id IN (SELECT item_id FROM clean) THEN 'shown'
                    ELSE 'unseen' END AS item_status,
               CASE WHEN [user_id, item_id] IN (SELECT [user_id, item_id] FROM bought)
                        THEN 'bought_item'
                    WHEN [user_id, item_id] IN (SELECT [user_id, item_id] FROM clean)
                        THEN 'saw_item'
                    WHEN user_id IN (SELECT user_id FROM clean) THEN 'known'
                    ELSE 'unseen' END AS user_status
        FROM new_impressions
    )
    GROUP BY item_status, user_status
"""
