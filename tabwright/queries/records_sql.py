"""DuckDB SQL reference implementations of the non-random queries in :mod:`.records`."""

from tabwright.plans.diagnosis.cohort import RECORD_FEATURES

SEX_CODE = "CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END"
MEASUREMENTS = [name for name in RECORD_FEATURES if name != "sex"]

CLASS_DISTRIBUTION = """
    SELECT diagnosis, n_records, frequency_rank, n_records > 5 AS is_frequent,
           if(is_frequent, frequency_rank - 1, NULL)::INTEGER AS label_code,
           if(is_frequent, largest - n_records, NULL) AS deficit
    FROM (
        SELECT diagnosis, count(*) AS n_records, max(count(*)) OVER () AS largest,
               row_number() OVER (ORDER BY count(*) DESC, diagnosis) AS frequency_rank
        FROM patient_records WHERE diagnosis IS NOT NULL GROUP BY diagnosis
    )
"""

FREQUENT_RECORDS = f"""
    SELECT patient_records.*, label_code
    FROM patient_records JOIN ({CLASS_DISTRIBUTION}) USING (diagnosis) WHERE is_frequent
"""

ENCODED_OUTPATIENTS = f"""
    SELECT record_id, diagnosis, label_code, {SEX_CODE} AS sex_code, {", ".join(MEASUREMENTS)}
    FROM ({FREQUENT_RECORDS}) WHERE source = 'Outpatient'
"""


def _string_code(name: str) -> str:
    return f"""(
        SELECT if(bool_or(known = form.{name}), count(*) FILTER (known < form.{name}), count(known))
        FROM (SELECT DISTINCT {name} AS known FROM patient_records)
    )::INTEGER AS {name}_code"""


STRING_CODES = f"""
    SELECT dataset, record_id, {_string_code("source")}, {_string_code("sex")}
    FROM (
        SELECT 'labelled' AS dataset, record_id, source, sex FROM patient_records
        UNION ALL SELECT 'new', record_id, source, sex FROM new_patient_records
    ) AS form
"""

_BIGINT_CASTS = ", ".join(
    f"coalesce(try_cast(trunc({expr}) AS BIGINT), -999)"
    for expr in (SEX_CODE, *MEASUREMENTS)
)
INTEGER_FEATURES = f"""
    SELECT record_id, diagnosis, [{_BIGINT_CASTS}] AS features FROM patient_records
"""
