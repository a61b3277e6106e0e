"""Reference DuckDB SQL for the cohort queries."""

from bounceback.queries.inputs_sql import (
    ADMISSIONS,
    days_between,
    labelled_admissions,
    money,
    number,
    to_utc,
)
from bounceback.queries.records_sql import CORRECTED_ENCOUNTERS


def _dataset_sql(encounters: str) -> str:
    return f"""
SELECT a.id AS encounter_id, a.patient AS patient_id,
    a.start_time AS admit_time, a.stop_time AS discharge_time,
    (floor(epoch(a.stop_time) / 3600) - floor(epoch(a.start_time) / 3600)) / 24
        AS length_of_stay_days,
    a.encounterclass AS encounter_class, a.reasondescription AS admit_reason,
    a.total_claim_cost, a.payer_coverage,
    p.gender, p.race, p.ethnicity, p.marital AS marital_status,
    year({to_utc("a.start_time")}) - year(p.birthdate) AS age_at_admit, p.income,
    (SELECT count(*) FROM {encounters} v WHERE v.patient = a.patient
        AND epoch_us(a.start_time) - epoch_us(v.start_time) BETWEEN 1 AND 365 * 86400e6
    ) AS encounters_prior_year,
    (SELECT count(*) FROM conditions WHERE encounter = a.id) AS n_conditions,
    (SELECT count(*) FROM medications WHERE encounter = a.id) AS n_medications,
    (SELECT count(*) FROM clinical_procedures WHERE encounter = a.id) AS n_procedures,
    a.y AS readmitted_30d
FROM {labelled_admissions(encounters)} a JOIN patients p ON p.id = a.patient"""


READMISSION_DATASET = _dataset_sql("encounters")

CORRECTED_DATASET = (
    f"WITH corrected AS ({CORRECTED_ENCOUNTERS}) {_dataset_sql('corrected')}"
)

YEARLY_CONTROL_TOTALS = f"""
SELECT year({to_utc("admit_time")})::INTEGER AS admit_year, count(*) AS admissions,
    count(DISTINCT patient_id) AS patients, sum(readmitted_30d)::BIGINT AS readmissions,
    sum(encounters_prior_year)::BIGINT AS prior_encounters,
    sum(n_conditions + n_medications + n_procedures)::BIGINT AS clinical_rows
FROM ({READMISSION_DATASET}) GROUP BY ALL"""

DATASET_CHANGES = f"""
WITH was AS (SELECT d.encounter_id, d AS record FROM ({READMISSION_DATASET}) d),
now AS (SELECT d.encounter_id, d AS record FROM ({CORRECTED_DATASET}) d)
SELECT encounter_id,
    CASE WHEN was.record IS NULL THEN 'insert' WHEN now.record IS NULL THEN 'delete'
         ELSE 'update' END AS change,
    was.record.readmitted_30d AS old_readmitted, now.record.readmitted_30d AS new_readmitted,
    was.record.encounters_prior_year AS old_prior, now.record.encounters_prior_year AS new_prior
FROM was FULL JOIN now USING (encounter_id)
WHERE was.record IS DISTINCT FROM now.record"""

READMISSION_HORIZONS = f"""
WITH {ADMISSIONS}
SELECT a.id AS encounter_id, b.id AS next_encounter_id,
    {days_between("a.stop_time", "b.start_time")} AS days_to_next,
    coalesce(days_to_next <= 7, false)::INTEGER AS readmitted_7d,
    coalesce(days_to_next <= 30, false)::INTEGER AS readmitted_30d,
    coalesce(days_to_next <= 90, false)::INTEGER AS readmitted_90d
FROM admissions a LEFT JOIN admissions b ON b.patient = a.patient AND b.start_time > a.stop_time
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.start_time, b.id) = 1"""

FOLLOW_UP_STATUS = f"""
SELECT a.id AS encounter_id, CASE
    WHEN a.y = 1 THEN 'readmitted'
    WHEN a.stop_time IS NULL THEN 'open'
    WHEN p.deathdate <= ({to_utc("a.stop_time")} + INTERVAL 720 HOUR)::DATE THEN 'died'
    WHEN {to_utc("a.stop_time")} + INTERVAL 720 HOUR
        > (SELECT max({to_utc("start_time")}) FROM encounters) THEN 'censored'
    ELSE 'not_readmitted' END AS status
FROM {labelled_admissions()} a JOIN patients p ON p.id = a.patient"""

UTILIZATION_WINDOWS = f"""
WITH {ADMISSIONS},
earlier AS (
    SELECT a.id, v.encounterclass, v.total_claim_cost,
        {days_between("v.start_time", "a.start_time")} AS days
    FROM admissions a
    LEFT JOIN encounters v ON v.patient = a.patient AND v.start_time < a.start_time
)
SELECT id AS encounter_id,
    count(*) FILTER (days <= 30) AS encounters_30d,
    count(*) FILTER (days <= 90) AS encounters_90d,
    count(*) FILTER (days <= 365) AS encounters_365d,
    count(*) FILTER (days <= 365 AND encounterclass = 'emergency') AS emergency_365d,
    count(*) FILTER (days <= 365 AND encounterclass = 'inpatient') AS inpatient_365d,
    {money("total_claim_cost", "days <= 365")} AS cost_365d,
    min(days) AS days_since_last
FROM earlier GROUP BY id"""

ACTIVE_HISTORY = f"""
WITH {ADMISSIONS}
SELECT a.id AS encounter_id,
    (SELECT count(DISTINCT c.code) FROM conditions c
     WHERE c.patient = a.patient AND c.start_date < {to_utc("a.start_time")}::DATE
       AND (c.stop_date IS NULL OR c.stop_date >= {to_utc("a.start_time")}::DATE)
    ) AS active_conditions,
    (SELECT count(DISTINCT m.code) FROM medications m
     WHERE m.patient = a.patient AND m.start_time < a.start_time
       AND (m.stop_time IS NULL OR m.stop_time > a.start_time)
    ) AS active_medications
FROM admissions a"""

LATEST_OBSERVATIONS = f"""
WITH {ADMISSIONS},
readings AS (SELECT patient, code, obs_time, {number("obs_value")} AS reading FROM observations)
SELECT a.id AS encounter_id, r.code, r.obs_time, r.reading
FROM admissions a JOIN readings r ON r.patient = a.patient
WHERE r.code IS NOT NULL AND r.reading IS NOT NULL
  AND {days_between("r.obs_time", "a.stop_time")} BETWEEN 0 AND 365
QUALIFY row_number() OVER (PARTITION BY a.id, r.code ORDER BY obs_time DESC, reading DESC) = 1"""

CARE_EPISODES = f"""
WITH {ADMISSIONS},
stays AS (SELECT * FROM admissions WHERE start_time <= stop_time),
openings AS (
    SELECT DISTINCT patient, start_time FROM stays a
    WHERE NOT EXISTS (
        SELECT 1 FROM stays b
        WHERE b.patient = a.patient AND b.start_time < a.start_time AND b.stop_time >= a.start_time
    )
),
episodes AS (
    SELECT s.patient AS patient_id, o.start_time AS episode_start, max(s.stop_time) AS episode_stop,
        first(s.id ORDER BY s.start_time, s.id) AS first_encounter_id, count(*) AS n_admissions
    FROM stays s ASOF JOIN openings o ON s.patient = o.patient AND s.start_time >= o.start_time
    GROUP BY ALL
)
SELECT e.*, EXISTS (
    SELECT 1 FROM episodes f
    WHERE f.patient_id = e.patient_id AND f.episode_start > e.episode_stop
      AND {days_between("e.episode_stop", "f.episode_start")} <= 30
)::INTEGER AS readmitted_30d
FROM episodes e"""

READMISSION_CHAINS = f"""
WITH RECURSIVE {ADMISSIONS},
stays AS (SELECT * FROM admissions WHERE start_time <= stop_time),
successors AS (
    SELECT a.id, first(b.id ORDER BY b.start_time, b.id) AS successor
    FROM stays a JOIN stays b ON b.patient = a.patient AND b.start_time > a.stop_time
    WHERE {days_between("a.stop_time", "b.start_time")} <= 30
    GROUP BY a.id
),
walks AS (
    SELECT id AS origin, id AS reached, 0::BIGINT AS moves FROM stays
    UNION ALL
    SELECT origin, successor, moves + 1 FROM walks JOIN successors ON id = reached
)
SELECT origin AS encounter_id, reached AS last_encounter_id, moves AS n_readmissions,
    {days_between("a.start_time", "b.stop_time")} AS chain_days
FROM walks JOIN stays a ON a.id = origin JOIN stays b ON b.id = reached
WHERE reached NOT IN (SELECT id FROM successors)"""
