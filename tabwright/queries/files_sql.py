"""DuckDB SQL equivalents of the log file queries in :mod:`.files`, written for readability."""

from tabwright.queries.features_sql import build_training_features_sql
from tabwright.queries.impressions_sql import COLUMNS, NUMERIC_COLUMNS
from tabwright.schemas import IMPRESSIONS

_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in IMPRESSIONS}
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_LINES_CTE = r"""
    lines AS (
        SELECT *, regexp_replace(line_text, '\r$', '') AS text, string_split(text, ' ') AS fields
        FROM log_lines
    ),
    headers AS (SELECT file_name, text AS header, fields AS names FROM lines WHERE line_no = 1)
"""


def _extract_raw_field(name: str) -> str:
    field = f"nullif(fields[list_position(names, '{name}')], '')"
    return f"if(list_contains(needed, '{name}'), {field}, NULL) AS {name}"


def _is_malformed(name: str) -> str:
    pattern = _DECIMAL_PATTERN if _COLUMN_TYPES[name] == "double" else _INTEGER_PATTERN
    in_range = (
        f"coalesce(isfinite(try_cast({name} AS {_COLUMN_TYPES[name]})::DOUBLE), false)"
    )
    return f"({name} IS NOT NULL AND NOT (regexp_full_match({name}, '{pattern}') AND {in_range}))"


_VALIDATED_LINES = f"""
    WITH {_LINES_CTE},
    spelled AS (
        SELECT *, list_sort([
                   name FOR name IN needed IF NOT list_contains(coalesce(names, []), name)
               ]) AS missing_columns,
               {", ".join(map(_extract_raw_field, COLUMNS))}
        FROM (
            SELECT *, [
                name FOR name IN {COLUMNS} IF name <> 'is_trade' OR file_name LIKE 'train/%'
            ] AS needed
            FROM lines LEFT JOIN headers USING (file_name)
            WHERE file_name LIKE 'train/%' OR file_name LIKE 'score/%'
        )
    )
    SELECT *, CASE WHEN line_no = 1 OR text = '' THEN NULL
                   WHEN len(missing_columns) > 0 THEN 'bad_header'
                   WHEN len(fields) <> len(names) THEN 'bad_field_count'
                   WHEN {" OR ".join(map(_is_malformed, NUMERIC_COLUMNS))} THEN 'bad_number'
                   WHEN instance_id IS NULL OR context_timestamp IS NULL THEN 'empty_key'
                   ELSE 'accepted' END AS outcome
    FROM spelled
"""

ACCEPTED_LINES = f"""
    SELECT file_name, line_no,
           {", ".join(f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in _COLUMN_TYPES.items())}
    FROM ({_VALIDATED_LINES}) WHERE outcome = 'accepted'
"""

REJECTED_LINES = f"""
    SELECT file_name, line_no, outcome AS reason, line_text
    FROM ({_VALIDATED_LINES}) WHERE outcome <> 'accepted'
"""

FILE_OUTCOMES = f"""
    SELECT file_name, missing_columns, count(outcome) AS data_lines,
           count(*) FILTER (outcome = 'bad_header') AS bad_header,
           count(*) FILTER (outcome = 'bad_field_count') AS bad_field_count,
           count(*) FILTER (outcome = 'bad_number') AS bad_number,
           count(*) FILTER (outcome = 'empty_key') AS empty_key,
           count(*) FILTER (outcome = 'accepted') AS accepted
    FROM ({_VALIDATED_LINES}) GROUP BY ALL
"""

INFERRED_LOG_COLUMNS = f"""
    WITH {_LINES_CTE},
    cells AS (
        SELECT split_part(file_name, '/', 1) AS folder, column_name,
               if(text NOT IN ('', header) AND len(fields) = len(names),
                  fields[list_position(names, column_name)], NULL) AS value,
               CASE WHEN value = '' THEN 'empty'
                    WHEN regexp_full_match(value, '{_INTEGER_PATTERN}')
                        AND try_cast(value AS BIGINT) IS NOT NULL THEN 'integer'
                    WHEN regexp_full_match(value, '{_DECIMAL_PATTERN}') THEN 'decimal'
                    WHEN value IS NOT NULL THEN 'text' END AS kind
        FROM lines JOIN (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers)
            USING (file_name)
        WHERE column_name <> ''
    ),
    counts AS (
        SELECT folder, column_name,
               count(*) FILTER (kind = 'empty') AS empty_values,
               count(*) FILTER (kind = 'integer') AS integer_values,
               count(*) FILTER (kind = 'decimal') AS decimal_values,
               count(*) FILTER (kind = 'text') AS text_values
        FROM cells GROUP BY ALL
    )
    SELECT folder, column_name,
           CASE WHEN text_values > 0 OR integer_values + decimal_values = 0 THEN 'string'
                WHEN decimal_values > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
           empty_values, integer_values, decimal_values, text_values
    FROM counts
"""

_LABELLED_LINES = f"""
    SELECT * EXCLUDE (file_name, line_no) FROM ({ACCEPTED_LINES}) WHERE file_name LIKE 'train/%'
"""

FEATURES_FROM_FILES = build_training_features_sql(f"({_LABELLED_LINES})")

FEATURES_WITH_LATE_ROWS = build_training_features_sql(
    f"(SELECT * FROM impressions UNION ALL {_LABELLED_LINES})"
)

MERGED_LOG = f"""
    SELECT DISTINCT *, false AS inserted FROM impressions
    UNION ALL SELECT *, true FROM ({_LABELLED_LINES} EXCEPT SELECT * FROM impressions)
"""
