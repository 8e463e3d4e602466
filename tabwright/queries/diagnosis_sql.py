"""DuckDB SQL equivalent of the baseline query in :mod:`.diagnosis`."""

from tabwright.queries.records_sql import FREQUENT_RECORDS

MAJORITY_ACCURACY = f"""
    WITH used AS ({FREQUENT_RECORDS}),
    guessed AS (
        SELECT *, (
            SELECT diagnosis FROM used WHERE source = 'Outpatient'
            GROUP BY diagnosis ORDER BY count(*) DESC, diagnosis LIMIT 1
        ) AS predicted
        FROM used WHERE source IS NOT NULL
    )
    SELECT source, predicted, count(*) AS n_records,
           count(*) FILTER (diagnosis = predicted) AS n_correct, n_correct / n_records AS accuracy
    FROM guessed GROUP BY source, predicted
"""
