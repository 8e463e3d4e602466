"""DuckDB SQL reference implementations of the non-random queries in :mod:`.steps`."""

from tabwright.queries import impressions_sql as log
from tabwright.queries.features_sql import ITEM_PROFILES
from tabwright.queries.records_sql import (
    CLASS_DISTRIBUTION,
    FREQUENT_RECORDS,
    MEASUREMENTS,
    SEX_CODE,
)


def _fill_missing(expr: str) -> str:
    return f"if({expr} IS NULL OR isnan(({expr})::DOUBLE), -999, {expr})"


def _with_shop_rate(table: str) -> str:
    return f"""
        SELECT *, coalesce(
            (SELECT avg(is_trade) FROM impressions AS past WHERE past.shop_id = shown.shop_id),
            (SELECT avg(is_trade) FROM impressions)
        ) AS predicted_score
        FROM {table} AS shown
    """


ALL_IMPRESSIONS = "SELECT * FROM impressions"
ALL_RECORDS = "SELECT * FROM patient_records"
SHOP_RATE_SCORES = f"""
    SELECT instance_id, predicted_score FROM ({_with_shop_rate("new_impressions")})
"""

IDS_AND_LABEL = "SELECT instance_id, item_id, is_trade AS purchased FROM impressions"
RECORD_FEATURES = "SELECT * EXCLUDE (record_id, source, diagnosis) FROM patient_records"
OUTPATIENTS = "SELECT * FROM patient_records WHERE source = 'Outpatient'"
SHOP_ITEMS = "SELECT DISTINCT shop_id, item_id FROM impressions"
COMBINED_RECORDS = """
    SELECT * EXCLUDE (diagnosis) FROM patient_records UNION ALL SELECT * FROM new_patient_records
"""
DISTINCT_NEW_IMPRESSIONS = "SELECT DISTINCT * FROM new_impressions"
RECODED_GENDER = """
    SELECT * REPLACE (if(user_gender_id = -1, 0, user_gender_id) AS user_gender_id) FROM impressions
"""
NULLED_SENTINELS = f"""
    SELECT * REPLACE ({", ".join(f"nullif({name}, -1) AS {name}" for name in log.NUMERIC_COLUMNS)})
    FROM impressions
"""
COMPLETE_RECORDS = """
    SELECT * FROM patient_records
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(rest_hours) AND NOT isnan(marker)
"""
FILLED_RECORDS = f"""
    SELECT * REPLACE ({", ".join(f"{_fill_missing(name)} AS {name}" for name in MEASUREMENTS)})
    FROM patient_records
"""
SEX_CODES = f"SELECT record_id, sex, {SEX_CODE} AS sex_code FROM patient_records"
INTEGER_MEASUREMENTS = """
    SELECT record_id, try_cast(trunc(rest_hours) AS BIGINT) AS rest_hours,
           try_cast(trunc(marker) AS BIGINT) AS marker
    FROM patient_records
"""
IMPUTED_AGE = """
    SELECT record_id, coalesce(age, (SELECT avg(age) FROM patient_records)) AS age
    FROM new_patient_records
"""
IMPUTED_SEX = """
    SELECT record_id, coalesce(sex, (SELECT mode(sex ORDER BY sex) FROM patient_records)) AS sex
    FROM new_patient_records
"""

USER_SHOP_COUNTS = """
    SELECT user_id, shop_id, count(*) AS n_rows FROM impressions
    WHERE user_id IS NOT NULL AND shop_id IS NOT NULL GROUP BY ALL
"""
MEAN_PRICE_SOLD = """
    SELECT shop_id, avg(item_price_level) AS mean FROM impressions
    WHERE is_trade = 1 AND shop_id IS NOT NULL AND item_price_level IS NOT NULL GROUP BY ALL
"""
BEST_SELLERS = """
    SELECT shop_id, mode(item_id ORDER BY item_id) AS best_seller FROM impressions
    WHERE is_trade = 1 AND shop_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
"""
SHOP_IMPRESSION_COUNTS = """
    SELECT instance_id, shop_id, nullif(count(shop_id) OVER (PARTITION BY shop_id), 0) AS n_rows
    FROM impressions
"""
KNOWN_CATEGORY_LISTS = """
    SELECT instance_id, item_id, item_category_list, known_item_category_list
    FROM new_impressions LEFT JOIN (
        SELECT DISTINCT item_id, item_category_list AS known_item_category_list FROM impressions
    ) USING (item_id)
"""
TRAINED_PROFILES = f"""
    SELECT instance_id, item_id, known.* EXCLUDE (item_id, purchases, is_fallback)
    FROM new_impressions LEFT JOIN ({ITEM_PROFILES}) AS known USING (item_id)
"""
KNOWN_LABELS = """
    SELECT instance_id, coalesce(is_trade, 0) AS is_trade
    FROM new_impressions
    LEFT JOIN (SELECT DISTINCT instance_id, is_trade FROM impressions) USING (instance_id)
"""
RECORDS_OF_FREQUENT_CLASSES = f"SELECT * EXCLUDE (label_code) FROM ({FREQUENT_RECORDS})"
DAILY_ACTIVITY = f"""
    SELECT *, nullif(count(user_id) OVER (PARTITION BY user_id, log_date), 0) AS user_query_day
    FROM (SELECT instance_id, user_id, {log.UTC_TIME}::DATE AS log_date FROM new_impressions)
"""
HOURLY_ACTIVITY = f"""
    SELECT *,
           nullif(count(user_id) OVER (PARTITION BY user_id, day, hour), 0) AS user_query_day_hour
    FROM (SELECT instance_id, user_id, {log.DAY} AS day, {log.HOUR} AS hour FROM new_impressions)
"""
PRIOR_SHOP_PURCHASES = """
    SELECT instance_id, user_id, shop_id, context_timestamp, is_trade, (
        SELECT count(DISTINCT past.context_timestamp) FROM impressions AS past
        WHERE past.is_trade = 1 AND past.user_id = shown.user_id AND past.shop_id = shown.shop_id
          AND past.context_timestamp < shown.context_timestamp
    ) AS earlier_events
    FROM impressions AS shown
"""
PRIOR_ITEM_PURCHASES = """
    SELECT instance_id, item_id, context_timestamp, (
        SELECT count(DISTINCT past.context_timestamp) FROM impressions AS past
        WHERE past.is_trade = 1 AND past.item_id = shown.item_id
          AND past.context_timestamp < shown.context_timestamp
    ) AS earlier_events
    FROM new_impressions AS shown
"""

UTC_TIMES = f"""
    SELECT instance_id, strftime({log.UTC_TIME}, '%Y-%m-%d %H:%M:%S') AS utc_time FROM impressions
"""
DAYS_AND_HOURS = (
    f"SELECT instance_id, {log.DAY} AS day, {log.HOUR} AS hour FROM impressions"
)
ITEM_PROPERTIES = """
    SELECT instance_id, string_split(item_property_list, ';') AS properties FROM impressions
"""
GUESSES = f"SELECT instance_id, {log.SEARCH_PREDICTIONS} AS guesses FROM impressions"
GUESSED_CATEGORIES = (
    f"SELECT instance_id, {log.PREDICTED_CATEGORIES} AS categories FROM impressions"
)
PREDICTED_PROPERTIES = (
    f"SELECT instance_id, {log.FLATTENED_PROPERTIES} AS properties FROM impressions"
)
CATEGORY_MATCHES = (
    f"SELECT instance_id, {log.CATEGORY_MATCH} AS category_match FROM impressions"
)
PROPERTY_MATCHES = (
    f"SELECT instance_id, {log.PROPERTY_MATCH} AS property_match FROM impressions"
)
SALES_PER_VIEW = """
    SELECT instance_id, item_sales_level / nullif(item_pv_level, 0) AS buy_show_rate
    FROM impressions
"""
REBASED_CODES = """
    SELECT instance_id, user_age_level - 1000 AS user_age_level,
           user_occupation_id - 2000 AS user_occupation_id,
           user_star_level - 3000 AS user_star_level
    FROM impressions
"""

FREQUENT_CLASSES = (
    f"SELECT diagnosis, n_records FROM ({CLASS_DISTRIBUTION}) WHERE is_frequent"
)
CLASS_DEFICITS = f"""
    SELECT diagnosis, n_records, max(n_records) OVER () - n_records AS deficit
    FROM ({CLASS_DISTRIBUTION})
"""
CLASS_CODES = (
    f"SELECT diagnosis, label_code FROM ({CLASS_DISTRIBUTION}) WHERE is_frequent"
)
DECODED_LABELS = f"SELECT record_id, label_code, diagnosis FROM ({FREQUENT_RECORDS})"
_FINITE_VALUES = ", ".join(
    f"if(isfinite(({expr})::DOUBLE), ({expr})::DOUBLE, -999)"
    for expr in (SEX_CODE, *MEASUREMENTS)
)
FEATURE_ARRAYS = (
    f"SELECT record_id, [{_FINITE_VALUES}] AS features FROM patient_records"
)
SHOP_RATE_LOSS = f"""
    SELECT count(*) AS n_rows, avg(-ln(if(is_trade = 1, p, 1 - p))) AS log_loss
    FROM (
        SELECT is_trade, least(greatest(predicted_score, 1e-15), 1 - 1e-15) AS p
        FROM ({_with_shop_rate("impressions")}) WHERE is_trade IN (0, 1)
    )
"""
SINGLE_FEATURE_PREDICTIONS = """
    SELECT record_id, diagnosis AS actual, predicted,
           coalesce(diagnosis = predicted, false) AS is_correct
    FROM patient_records LEFT JOIN (
        SELECT score_1, mode(diagnosis ORDER BY diagnosis) AS predicted
        FROM patient_records GROUP BY ALL
    ) USING (score_1)
"""
SINGLE_FEATURE_ACCURACY = f"""
    SELECT count(*) AS n_rows, count(*) FILTER (is_correct) AS n_correct,
           n_correct / nullif(n_rows, 0) AS accuracy
    FROM ({SINGLE_FEATURE_PREDICTIONS})
"""
MOST_ACCURATE_SOURCE = f"""
    SELECT source, count(*) AS n_rows, count(*) FILTER (is_correct) AS n_correct,
           n_correct / n_rows AS accuracy
    FROM ({SINGLE_FEATURE_PREDICTIONS}) JOIN patient_records USING (record_id)
    WHERE source IS NOT NULL GROUP BY source ORDER BY accuracy DESC, source LIMIT 1
"""
