"""DuckDB reference SQL that computes each streaming job's final output in a single batch."""

from bounceback.queries.cohort_sql import UTILIZATION_WINDOWS
from bounceback.queries.inputs_sql import (
    ADMISSIONS,
    CASES,
    confusion_counts,
    encode_features,
    labelled_admissions,
    money,
    explode_subgroups,
    tree_scores,
    to_utc,
)
from bounceback.queries.records_sql import VALIDATED_ENCOUNTER_LINES, LATEST_UPDATES

FILE_AUDIT_LOG = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (problem IS NULL) AS n_loaded,
    count(*) FILTER (problem = 'header') AS n_bad_header,
    count(*) FILTER (problem = 'shape') AS n_bad_shape,
    count(*) FILTER (problem = 'key') AS n_bad_key,
    count(*) FILTER (problem = 'value') AS n_bad_value, max(start_time) AS latest_start
FROM ({VALIDATED_ENCOUNTER_LINES}) GROUP BY file_name"""

UPDATE_OUTCOMES = f"""
SELECT id,
    CASE WHEN is_deleted THEN 'deleted' WHEN id IN (SELECT id FROM encounters) THEN 'replaced'
         ELSE 'inserted' END AS outcome,
    (SELECT count(DISTINCT update_id) FROM encounter_updates u WHERE u.id = w.id) AS n_updates,
    update_id, patient, start_time, stop_time, encounterclass
FROM ({LATEST_UPDATES}) w"""

READMISSION_LABELS = f"""
SELECT id AS encounter_id, patient AS patient_id, stop_time AS discharge_time, y AS readmitted_30d
FROM {labelled_admissions()}"""

READMISSION_ALERTS = f"""
WITH {ADMISSIONS}
SELECT a.id AS encounter_id, a.patient AS patient_id, b.id AS previous_encounter_id,
    (epoch_us(a.start_time) - epoch_us(b.stop_time)) / 3600e6 AS hours_since_discharge,
    a.organization = b.organization AS same_organization
FROM admissions a JOIN admissions b ON b.patient = a.patient AND b.id <> a.id
WHERE b.stop_time < a.start_time AND hours_since_discharge <= 720
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.stop_time DESC, b.id) = 1"""

PRIOR_UTILIZATION = f"""
SELECT encounter_id, patient AS patient_id, encounters_365d AS encounters_prior_year
FROM ({UTILIZATION_WINDOWS}) JOIN encounters ON id = encounter_id"""

CLINICAL_COUNTS = f"""
WITH {ADMISSIONS}
SELECT * FROM (
    SELECT id AS encounter_id,
        (SELECT count(*) FROM conditions WHERE encounter = a.id) AS n_conditions,
        (SELECT count(*) FROM medications WHERE encounter = a.id) AS n_medications,
        (SELECT count(*) FROM clinical_procedures WHERE encounter = a.id) AS n_procedures
    FROM admissions a
)
WHERE n_conditions + n_medications + n_procedures > 0"""

DAILY_ACTIVITY = f"""
WITH {ADMISSIONS}
SELECT {to_utc("moment")}::DATE AS activity_date, encounterclass AS encounter_class,
    count(*) FILTER (arrives) AS admissions, count(*) FILTER (NOT arrives) AS discharges,
    {money("total_claim_cost", "arrives")} AS claim_cost
FROM (
    SELECT *, start_time AS moment, true AS arrives FROM admissions
    UNION ALL
    SELECT *, stop_time, false FROM admissions
)
WHERE moment IS NOT NULL GROUP BY activity_date, encounter_class"""

ARRIVAL_SCORES = f"""
SELECT *, proba > 0.5 AS flagged
FROM {tree_scores(encode_features("study_cohort"), "encounter_id, patient_id, admit_time")}"""

MONTHLY_ERROR_RATES = f"""
WITH {CASES}
SELECT model, date_trunc('month', {to_utc("scored_at")})::DATE AS score_month, dimension, "group",
    {confusion_counts("(proba >= 0.5)")}, fn / nullif(tp + fn, 0) AS fnr, fp / nullif(fp + tn, 0) AS fpr
FROM {explode_subgroups("cases", {"gender": "gender", "race": "race"})}
GROUP BY model, score_month, dimension, "group"
"""
