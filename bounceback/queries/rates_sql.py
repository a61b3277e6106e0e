"""DuckDB reference SQL for the readmission rate queries."""

from bounceback.queries.cohort_sql import READMISSION_HORIZONS
from bounceback.queries.evaluation_sql import MODEL_METRICS
from bounceback.queries.inputs_sql import (
    ADMISSIONS,
    age_band,
    days_between,
    labelled_admissions,
    money,
    to_utc,
)

_ADMISSIONS_WITH_DEMOGRAPHICS = f"""
known AS (
    SELECT a.*, p.gender, p.race, year({to_utc("a.start_time")}) - year(p.birthdate) AS age,
        {age_band("age")} AS age_band
    FROM {labelled_admissions()} a JOIN patients p ON p.id = a.patient
)"""

OVERVIEW = f"""
WITH {_ADMISSIONS_WITH_DEMOGRAPHICS},
best AS (
    SELECT * FROM ({MODEL_METRICS}) WHERE roc_auc IS NOT NULL ORDER BY roc_auc DESC, model LIMIT 1
)
SELECT count(*) AS encounters, count(*) FILTER (y = 1) AS readmissions,
    count(*) FILTER (y = 0) AS no_readmissions, avg(y) AS readmission_rate,
    (SELECT model FROM best) AS best_model, (SELECT roc_auc FROM best) AS best_roc_auc
FROM known"""

RATES_BY_REASON = f"""
SELECT e.reasondescription AS admit_reason, count(*) AS admissions,
    count(DISTINCT e.patient) AS patients, sum(h.readmitted_30d)::BIGINT AS readmissions,
    avg(h.readmitted_30d) AS readmission_rate,
    median(h.days_to_next) FILTER (h.readmitted_30d = 1) AS median_days_to_return
FROM ({READMISSION_HORIZONS}) h JOIN encounters e ON e.id = h.encounter_id
GROUP BY ALL"""

RATES_BY_DEMOGRAPHICS = f"""
WITH {_ADMISSIONS_WITH_DEMOGRAPHICS}
SELECT grouping(gender, race, age_band)::INTEGER AS rolled_up, gender, race, age_band,
    count(*) AS admissions, count(DISTINCT patient) AS patients, sum(y)::BIGINT AS readmissions,
    avg(y) AS readmission_rate
FROM known GROUP BY CUBE (gender, race, age_band) HAVING count(*) > 0"""

MONTHLY_TREND = f"""
WITH discharged AS (SELECT date_trunc('month', {to_utc("stop_time")}) AS month, y FROM {labelled_admissions()}),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM discharged
)
SELECT c.month::DATE AS discharge_month,
    count(*) FILTER (d.month = c.month) AS discharges,
    count(*) FILTER (d.month = c.month AND y = 1) AS readmissions,
    avg(y) FILTER (d.month = c.month) AS readmission_rate, avg(y) AS trailing_rate
FROM calendar c LEFT JOIN discharged d ON d.month BETWEEN c.month - INTERVAL 11 MONTH AND c.month
GROUP BY c.month"""

ORGANIZATION_RATIOS = f"""
WITH {_ADMISSIONS_WITH_DEMOGRAPHICS}
SELECT organization, count(*) AS admissions, sum(y)::BIGINT AS observed,
    sum(stratum_rate) AS expected, observed / nullif(expected, 0) AS ratio
FROM (
    SELECT *, avg(y) OVER (PARTITION BY encounterclass, gender, age_band) AS stratum_rate FROM known
)
GROUP BY organization"""

COST_BY_PAYER = f"""
WITH {ADMISSIONS},
marked AS (
    SELECT a.*, EXISTS (
        SELECT 1 FROM admissions b WHERE b.patient = a.patient AND b.stop_time < a.start_time
          AND {days_between("b.stop_time", "a.start_time")} <= 30
    ) AS is_return
    FROM admissions a WHERE a.start_time IS NOT NULL
)
SELECT payer, year({to_utc("start_time")})::INTEGER AS admit_year, count(*) AS admissions,
    count(*) FILTER (is_return) AS return_stays, {money("total_claim_cost")} AS total_cost,
    {money("total_claim_cost", "is_return")} AS return_cost,
    {money("payer_coverage", "is_return")} AS return_coverage
FROM marked GROUP BY payer, admit_year"""

INCIDENCE_CURVE = f"""
WITH followed AS (
    SELECT e.encounterclass AS encounter_class,
        least(90, floor({days_between("e.stop_time", "end_of_data")})) AS last_day,
        p.deathdate - {to_utc("e.stop_time")}::DATE AS days_left,
        CASE WHEN days_to_next <= last_day
            AND (days_left IS NULL OR days_to_next <= greatest(days_left, 1))
            THEN ceil(days_to_next) END AS return_day,
        CASE WHEN return_day IS NULL AND days_left <= last_day AND last_day >= 1
            THEN greatest(days_left, 1) END AS death_day
    FROM ({READMISSION_HORIZONS}) JOIN encounters e ON e.id = encounter_id
    JOIN patients p ON p.id = e.patient, (SELECT max(start_time) AS end_of_data FROM encounters)
    WHERE e.stop_time IS NOT NULL
),
days AS (
    SELECT encounter_class, day::INTEGER AS day, count(*) AS at_risk,
        count(*) FILTER (return_day = day) AS readmissions,
        count(*) FILTER (death_day = day) AS deaths
    FROM followed JOIN range(1, 91) AS t(day) ON day <= coalesce(return_day, death_day, last_day)
    GROUP BY ALL
)
SELECT * EXCLUDE (at_home), sum(coalesce(at_home, 1) * readmissions / at_risk)
    OVER (PARTITION BY encounter_class ORDER BY day) AS cumulative_rate
FROM (
    SELECT *, (
        SELECT product(1 - (b.readmissions + b.deaths) / b.at_risk)
        FROM days b WHERE b.encounter_class = a.encounter_class AND b.day < a.day
    ) AS at_home
    FROM days a WHERE readmissions + deaths > 0
)"""

RATES_BY_FOLLOW_UP = f"""
WITH {ADMISSIONS},
later AS (
    SELECT a.id, a.encounterclass AS encounter_class, v.encounterclass AS kind,
        {days_between("a.stop_time", "v.start_time")} AS days
    FROM admissions a JOIN patients p ON p.id = a.patient
    LEFT JOIN encounters v ON v.patient = a.patient AND v.start_time > a.stop_time
    WHERE {days_between("a.stop_time", "(SELECT max(start_time) FROM encounters)")} >= 30
      AND (p.deathdate IS NULL OR p.deathdate - {to_utc("a.stop_time")}::DATE > 7)
),
firsts AS (
    SELECT id, encounter_class,
        coalesce(min(days) FILTER (kind IN ('inpatient', 'emergency')), 'inf') AS returned,
        coalesce(min(days) FILTER (
            kind IN ('ambulatory', 'home', 'outpatient', 'virtual', 'wellness')
        ), 'inf') AS seen
    FROM later GROUP BY ALL
)
SELECT encounter_class, seen <= 7 AS had_follow_up, count(*) AS discharges,
    count(*) FILTER (returned <= 30) AS readmissions, readmissions / discharges AS readmission_rate
FROM firsts WHERE returned > 7 GROUP BY encounter_class, had_follow_up"""

READMISSION_FLOWS = f"""
SELECT a.organization, b.organization AS returned_to, count(*) AS readmissions,
    avg(days_to_next) AS mean_days_to_return
FROM ({READMISSION_HORIZONS}) JOIN encounters a ON a.id = encounter_id
JOIN encounters b ON b.id = next_encounter_id
WHERE readmitted_30d = 1 GROUP BY ALL"""

CODE_PATTERNS = f"""
WITH RECURSIVE stays AS {labelled_admissions()},
everyone AS (SELECT greatest(10, count(*) / 1000) AS enough, avg(y) AS usual_rate FROM stays),
items AS (
    SELECT id, y, item FROM stays JOIN (
        SELECT encounter AS id, 'conditions:' || code AS item FROM conditions
        UNION SELECT encounter, 'medications:' || code FROM medications
        UNION SELECT encounter, 'clinical_procedures:' || code FROM clinical_procedures
    ) USING (id) WHERE item IS NOT NULL
),
found AS (
    SELECT id, y, item AS pattern, item, 1 AS n_items FROM items, everyone
    QUALIFY count(*) OVER (PARTITION BY item) >= enough
    UNION ALL
    SELECT f.id, f.y, f.pattern || '|' || i.item, i.item, n_items + 1
    FROM found f JOIN items i ON i.id = f.id AND i.item > f.item, everyone
    QUALIFY count(*) OVER (PARTITION BY f.pattern, i.item) >= enough
)
SELECT pattern, n_items, count(*) AS admissions, sum(y)::BIGINT AS readmissions,
    avg(y) AS readmission_rate, avg(y) / nullif(any_value(usual_rate), 0) AS lift
FROM found, everyone GROUP BY pattern, n_items"""

HISTORICAL_RATES = f"""
WITH stays AS {labelled_admissions()},
history AS (
    SELECT a.id, h.y, a.reasondescription IS NOT DISTINCT FROM h.reasondescription AS same_reason,
        a.organization IS NOT DISTINCT FROM h.organization AS same_hospital
    FROM stays a LEFT JOIN stays h ON h.start_time < a.start_time
        AND epoch_us(h.stop_time) + 720 * 3600000000 < epoch_us(a.start_time)
)
SELECT id AS encounter_id,
    count(y) AS overall_n, CASE WHEN overall_n >= 10 THEN avg(y) END AS overall_rate,
    count(y) FILTER (same_reason) AS reason_n,
    CASE WHEN reason_n >= 10 THEN avg(y) FILTER (same_reason) END AS reason_rate,
    count(y) FILTER (same_hospital) AS organization_n,
    CASE WHEN organization_n >= 10 THEN avg(y) FILTER (same_hospital) END AS organization_rate
FROM history GROUP BY id"""
