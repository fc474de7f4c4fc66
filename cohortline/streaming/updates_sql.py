"""DuckDB SQL queries for the final results of the subject update streaming jobs."""

from cohortline.plans.common_sql import (
    DERIVED_COLUMNS,
    activity_outcomes_sql,
    enriched_sql,
)
from cohortline.plans.ingest_sql import MERGE_SUBJECT_UPDATES

_ACTIVE_RECORDS = enriched_sql(
    "(SELECT DISTINCT * FROM subject_updates WHERE NOT withdrawn)"
)

ENRICHED_UPDATES = (
    f"SELECT update_id, subject_id, {DERIVED_COLUMNS} FROM {_ACTIVE_RECORDS}"
)

MONTHLY_PREVALENCE = f"""
SELECT strftime(recorded_at, '%Y-%m') AS month, runner_cat, count(*) AS n,
    count(*) FILTER (received_at - recorded_at > INTERVAL 168 HOURS) AS n_late,
    100 * avg(obese) AS obesity_pct, 100 * avg(htn) AS hypertension_pct,
    100 * avg(diabetes_risk) AS diabetes_pct, 100 * avg(ckd_risk) AS ckd_risk_pct
FROM {_ACTIVE_RECORDS} GROUP BY ALL"""

ACTIVITY_OUTCOMES = activity_outcomes_sql(enriched_sql(f"({MERGE_SUBJECT_UPDATES})"))
