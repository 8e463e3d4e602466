"""DuckDB SQL reference implementations of the queries in :mod:`.impressions`."""

from pyspark.sql.types import NumericType

from tabwright.schemas import IMPRESSIONS

COLUMNS = IMPRESSIONS.names
NUMERIC_COLUMNS = [
    field.name for field in IMPRESSIONS if isinstance(field.dataType, NumericType)
]

UTC_TIME = "make_timestamp(context_timestamp * 1000000)"
DAY = f"day({UTC_TIME})::INTEGER"
HOUR = f"hour({UTC_TIME})::INTEGER"

SEARCH_PREDICTIONS = "[string_split(entry, ':') FOR entry IN string_split(predict_category_property, ';')]"
PREDICTED_CATEGORIES = f"[guess[1] FOR guess IN {SEARCH_PREDICTIONS}]"
PREDICTED_PROPERTIES = f"[guess[2] FOR guess IN {SEARCH_PREDICTIONS} IF len(guess) > 1]"
FLATTENED_PROPERTIES = (
    f"flatten([string_split(packed, ',') FOR packed IN {PREDICTED_PROPERTIES}])"
)


def _count_matches(column: str, predictions: str) -> str:
    matches = f"[token FOR token IN string_split({column}, ';') IF list_contains({predictions}, token)]"
    return f"CASE WHEN predict_category_property IS NOT NULL THEN len({matches})::INTEGER END"


CATEGORY_MATCH = _count_matches("item_category_list", PREDICTED_CATEGORIES)
PROPERTY_MATCH = _count_matches("item_property_list", PREDICTED_PROPERTIES)


def _is_null(name: str) -> str:
    return (
        f"({name} IS NULL OR isnan({name}::DOUBLE))"
        if name in NUMERIC_COLUMNS
        else f"({name} IS NULL)"
    )


def _is_unknown(name: str) -> str:
    return f"({name} IS NOT DISTINCT FROM -1)" if name in NUMERIC_COLUMNS else "false"


def _is_missing(name: str) -> str:
    if name == "user_gender_id":
        return _is_null(name)
    return f"({_is_null(name)} OR {_is_unknown(name)})"


def build_complete_rows_sql(source: str) -> str:
    """Build SQL that selects the complete rows of ``source`` and recodes unknown gender to 0."""
    return f"""
        SELECT * REPLACE (if(user_gender_id = -1, 0, user_gender_id) AS user_gender_id)
        FROM {source} WHERE NOT ({" OR ".join(map(_is_missing, COLUMNS))})
    """


DISTINCT_IMPRESSIONS = "SELECT *, count(*) AS copies FROM impressions GROUP BY ALL"

CLEAN_IMPRESSIONS = build_complete_rows_sql("(SELECT DISTINCT * FROM impressions)")

_MISSING_COLUMN_COUNT = " + ".join(f"{_is_missing(name)}::INTEGER" for name in COLUMNS)
MISSING_VALUES = f"""
    WITH log AS (SELECT *, {_MISSING_COLUMN_COUNT} AS causes FROM (SELECT DISTINCT * FROM impressions))
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER ({_is_null(name)}) AS null_rows,
           count(*) FILTER ({_is_unknown(name)}) AS sentinel_rows,
           count(*) FILTER ({_is_missing(name)}) AS lost_rows,
           count(*) FILTER ({_is_missing(name)} AND is_trade = 1) AS lost_purchases,
           count(*) FILTER ({_is_missing(name)} AND causes = 1) AS sole_cause_rows
    FROM log
    """ for name in COLUMNS
)

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in COLUMNS
)
DUPLICATE_INSTANCES = f"""
    SELECT instance_id, n_rows, n_versions,
           list_sort([name FOR name IN differing IF name IS NOT NULL]) AS differing_columns,
           label_conflict
    FROM (
        SELECT instance_id, count(*) AS n_rows, count(DISTINCT impressions) AS n_versions,
               [{_CONFLICTING_COLUMNS}] AS differing,
               count(DISTINCT is_trade) FILTER (is_trade IN (0, 1)) = 2 AS label_conflict
        FROM impressions GROUP BY instance_id HAVING count(*) > 1
    )
"""

SHANGHAI_TIMES = """
    SELECT instance_id, context_timestamp, strftime(moment, '%Y-%m-%d %H:%M:%S') AS local_time,
           day(moment)::INTEGER AS day, hour(moment)::INTEGER AS hour
    FROM (
        SELECT *, timezone('Asia/Shanghai', to_timestamp(context_timestamp)) AS moment
        FROM impressions
    )
"""

PARSED_LISTS = f"""
    SELECT instance_id,
           string_split(item_category_list, ';') AS item_category,
           string_split(item_property_list, ';') AS item_property,
           {SEARCH_PREDICTIONS} AS category_property,
           {PREDICTED_CATEGORIES} AS predict_category,
           {PREDICTED_PROPERTIES} AS predict_property
    FROM impressions
"""

SEARCH_MATCHES = f"""
    SELECT instance_id, item_id,
           {CATEGORY_MATCH} AS category_match, {PROPERTY_MATCH} AS property_match,
           {_count_matches("item_property_list", FLATTENED_PROPERTIES)} AS property_match_split
    FROM impressions
"""

ITEM_VERSIONS = f"""
    SELECT *,
           string_split(item_category_list, ';') AS item_category,
           string_split(item_property_list, ';') AS item_property,
           count(*) OVER (PARTITION BY item_id) AS n_versions
    FROM (
        SELECT DISTINCT item_id, item_category_list, item_property_list FROM ({CLEAN_IMPRESSIONS})
    )
"""

IMPRESSIONS_BY_ITEM_VERSION = """
    SELECT shown.instance_id, shown.item_id,
           string_split(known.item_category_list, ';') AS item_category,
           string_split(known.item_property_list, ';') AS item_property,
           known.item_id IS NOT NULL
               AND shown.item_category_list IS NOT DISTINCT FROM known.item_category_list
               AND shown.item_property_list IS NOT DISTINCT FROM known.item_property_list
               AS is_own_version
    FROM impressions AS shown
    LEFT JOIN (SELECT DISTINCT item_id, item_category_list, item_property_list FROM impressions)
        AS known ON known.item_id = shown.item_id
"""

SPLIT_BY_DAY = f"""
    SELECT instance_id, context_timestamp, is_trade, {DAY} AS day,
           if({DAY} < 24, 'train', 'holdout') AS side
    FROM impressions
"""
