"""DuckDB reference queries for the ingestion and validation jobs."""

from cohortline.plans.common_sql import (
    COLUMN_NAMES,
    MEASURE_NAMES,
    SPLIT_LABEL,
    STUDY_COLUMNS,
    SUBJECTS,
    cleaned_sql,
)

TYPED_INGEST = f"SELECT subject_id, {STUDY_COLUMNS} FROM {SUBJECTS}"

_FIELDS = [
    (f"fields[{position}]", name, "DOUBLE" if name in MEASURE_NAMES else "INT")
    for position, name in enumerate(COLUMN_NAMES, start=1)
]
_NUMBER_PATTERNS = {
    "INT": "[+-]?[0-9]+",
    "DOUBLE": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}
_ALL_VALID = " AND ".join(
    f"""(regexp_full_match({field}, '|[nN][aA][nN]?|[nN][uU][lL][lL]')
         OR regexp_full_match({field}, '{_NUMBER_PATTERNS[sql_type]}')
            AND coalesce(isfinite(TRY_CAST({field} AS {sql_type})), false))"""
    for field, _, sql_type in _FIELDS
)
_PARSED_COLUMNS = ", ".join(
    f"""CASE WHEN status = 'ok' AND regexp_matches({field}, '[0-9]')
             THEN TRY_CAST({field} AS {sql_type}) END AS {name}"""
    for field, name, sql_type in _FIELDS
)

TEXT_INGEST = f"""
WITH split AS (
    SELECT line_id,
        [trim(f, ' ' || chr(9) || chr(13)) FOR f IN string_split(raw_line, ',')] AS fields
    FROM intake_lines WHERE raw_line IS NOT NULL
), judged AS (
    SELECT *, CASE WHEN len(fields) <> 27 THEN 'field_count'
                   WHEN {_ALL_VALID} THEN 'ok' ELSE 'bad_value' END AS status
    FROM split WHERE fields <> [''] AND NOT regexp_full_match(fields[1], '[aA][gG][eE]')
)
SELECT line_id, status, {_PARSED_COLUMNS} FROM judged"""

_VALIDATED_CELLS_CTES = f"""
domains(names, low, high, whole, or_zero) AS (VALUES
    (['age'], 18e0, 80e0, false, false),
    (['pir'], 0.5e0, 5, false, false),
    (['sleep_hrs'], 4, 10, false, false),
    (['sleep_quality', 'stress_score', 'mental_score'], 1, 10, false, false),
    (['calories'], 1200, 5000, false, false),
    (['protein_g'], 20, 300, false, false),
    (['sugar_g'], 10, 300, false, false),
    (['fiber_g'], 2, 60, false, false),
    (['sodium_mg'], 500, 7000, false, false),
    (['bmi'], 15, 50, false, false),
    (['waist_cm'], 55, 150, false, false),
    (['sbp'], 80, 200, false, false),
    (['dbp'], 50, 120, false, false),
    (['run_km_session'], 1, 42, false, true),
    (['weekly_km'], 1, 252, false, true),
    (['pace_min_km'], 3.2e0, 11.95e0, false, true),
    (['run_days_wk'], 0, 6, true, false),
    (['run_years'], 0, 19, true, false),
    (['race_level'], 0, 4, true, false),
    (['sex', 'is_runner', 'obese', 'htn', 'diabetes_risk', 'ckd_risk'], 0, 1, true, false)
), cells AS (
    SELECT subject_id, unnest({COLUMN_NAMES}) AS column_name,
        unnest([{STUDY_COLUMNS}]::DOUBLE[]) AS v
    FROM subjects
), judged AS (
    SELECT subject_id, column_name, v,
        v BETWEEN low AND high AND (NOT whole OR v = floor(v)) OR or_zero AND v = 0 AS valid
    FROM (SELECT unnest(names) AS column_name, * FROM domains) LEFT JOIN cells USING (column_name)
)"""

RANGE_AUDIT = f"""
WITH {_VALIDATED_CELLS_CTES}
SELECT column_name, (SELECT count(*) FROM subjects) - count(v) AS n_null,
    count(*) FILTER (NOT isfinite(v)) AS n_nonfinite, count(*) FILTER (valid) AS n_valid,
    count(*) FILTER (isfinite(v) AND NOT valid) AS n_invalid,
    min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value
FROM judged GROUP BY column_name"""

_PIVOT_COLUMNS = ", ".join(
    f"max(v) FILTER (column_name = '{name}')::{sql_type} AS {name}"
    for _, name, sql_type in _FIELDS
)

CLEAN_SUBJECTS = f"""
WITH {_VALIDATED_CELLS_CTES}, blanked AS (
    SELECT subject_id, column_name, CASE WHEN valid THEN v END AS kept,
        max(v) FILTER (valid AND column_name = 'is_runner') OVER (PARTITION BY subject_id) AS runs
    FROM judged WHERE subject_id IS NOT NULL
), medians AS (
    SELECT runs AS donors_run, column_name AS measure, quantile_disc(kept, 0.5) AS typical
    FROM blanked
    WHERE {SPLIT_LABEL} = 'train'
        AND column_name NOT IN ('is_runner', 'obese', 'htn', 'diabetes_risk', 'ckd_risk')
    GROUP BY ALL
), filled AS (
    SELECT subject_id, {_PIVOT_COLUMNS}, (27 - count(kept))::INT AS n_gaps
    FROM (
        SELECT *, coalesce(kept, typical) AS v FROM blanked
        LEFT JOIN medians ON measure = column_name AND runs IS NOT DISTINCT FROM donors_run)
    GROUP BY subject_id
)
SELECT *, (n_gaps - 27 + list_count([{STUDY_COLUMNS}]))::INT AS n_filled
FROM (
    SELECT * REPLACE (coalesce(obese, (bmi >= 30)::INT) AS obese,
                      coalesce(htn, (sbp >= 130 OR dbp >= 80)::INT) AS htn)
    FROM filled)"""

RULE_AUDIT = f"""
WITH s AS {SUBJECTS}
SELECT subject_id, 'weekly_km' AS rule_name, weekly_km AS stored_value,
    run_days_wk * run_km_session AS expected_value
FROM s WHERE abs(weekly_km - run_days_wk * run_km_session) > 0.01e0
UNION ALL
SELECT subject_id, 'non_runner', weekly_km, 0 FROM s WHERE is_runner = 0 AND weekly_km <> 0
UNION ALL
SELECT subject_id, 'race_level', race_level, trunc(run_years / 4) + 0e0
FROM s WHERE race_level > trunc(run_years / 4)
UNION ALL
SELECT subject_id, 'obese', obese, (bmi >= 30)::INT FROM s WHERE obese <> (bmi >= 30)::INT
UNION ALL
SELECT subject_id, 'htn', htn, (sbp >= 130 OR dbp >= 80)::INT
FROM s WHERE sbp IS NOT NULL AND dbp IS NOT NULL AND htn <> (sbp >= 130 OR dbp >= 80)::INT"""

MERGE_SUBJECT_UPDATES = f"""
WITH versions AS (
    SELECT *, false AS withdrawn FROM subjects UNION ALL BY NAME SELECT * FROM subject_updates
), winners AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY subject_id ORDER BY recorded_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
)
SELECT subject_id, update_id, site_id, {STUDY_COLUMNS}
FROM {cleaned_sql("winners")} WHERE NOT withdrawn"""
