"""DuckDB reference SQL for the modelling queries that need no iterative training."""

from bounceback.definitions import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from bounceback.queries.cohort_sql import READMISSION_DATASET
from bounceback.queries.inputs_sql import (
    SLOTS,
    deciles,
    encode_features,
    unpivot_numeric_features,
    tree_scores,
    to_utc,
)


def _unpivot_categorical_features(relation: str) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS feature, {name} AS value FROM {relation}"
        for name in CATEGORICAL_FEATURES
    )


CLASS_WEIGHTS = """
SELECT encounter_id, readmitted_30d,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY readmitted_30d)) AS balanced_weight,
    CASE WHEN readmitted_30d = 0 THEN 1
         ELSE sum(1 - readmitted_30d) OVER () / sum(readmitted_30d) OVER () END AS positive_weight
FROM study_cohort WHERE readmitted_30d IS NOT NULL"""

FITTED_SLOTS = f"""
WITH filled AS (
    SELECT * REPLACE (coalesce(marital_status, 'unknown') AS marital_status) FROM study_cohort
),
learned AS (
    SELECT feature AS source, 'num__' || feature AS name, count(value) AS n_rows,
        avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature)
    LEFT JOIN {unpivot_numeric_features("filled")} USING (feature) GROUP BY feature
    UNION ALL
    SELECT feature, 'cat__' || feature || '_' || value, count(*), NULL, NULL
    FROM ({_unpivot_categorical_features("filled")}) WHERE value IS NOT NULL GROUP BY feature, value
)
SELECT (row_number() OVER (ORDER BY list_position({list(FEATURES)}, source), name) - 1)::INTEGER
    AS slot_index, name AS feature, n_rows, center, spread
FROM learned"""

ENCODED_FEATURES = f"""
WITH {SLOTS}
SELECT encounter_id, x AS features,
    (5 - count(*) FILTER (NOT is_numeric AND x[place] = 1))::INTEGER AS n_unmatched
FROM {encode_features("study_cohort")}, slots GROUP BY ALL"""

FEATURE_DRIFT = f"""
WITH dated AS (SELECT *, year({to_utc("admit_time")})::INTEGER AS admit_year FROM study_cohort),
baseline AS (SELECT * FROM dated WHERE admit_year < 2022),
cuts AS {deciles("baseline")},
binned AS (
    SELECT feature, admit_year, CASE WHEN value IS NOT NULL THEN
        (SELECT count(*) FROM cuts WHERE cuts.feature = v.feature AND cut < value)::VARCHAR
    END AS bin
    FROM {unpivot_numeric_features("dated")} v
    UNION ALL
    SELECT feature, admit_year, value FROM ({_unpivot_categorical_features("dated")})
),
years AS (SELECT admit_year, count(*) AS n FROM dated WHERE admit_year >= 2022 GROUP BY ALL),
shares AS (
    SELECT feature, y.admit_year, n, bin,
        greatest(count(*) FILTER (b.admit_year = y.admit_year) / n, 1e-4) AS a,
        greatest(count(*) FILTER (b.admit_year < 2022) / (SELECT count(*) FROM baseline), 1e-4) AS b
    FROM binned b, years y WHERE EXISTS (FROM baseline) GROUP BY feature, y.admit_year, n, bin
)
SELECT feature, admit_year, n, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL"""

STORED_MODEL_SCORES = f"""
WITH {SLOTS},
linear AS (
    SELECT encounter_id, CASE WHEN count(x[place]) = count(*)
        THEN 1 / (1 + exp(-sum(coefficient * x[place]))) END AS logistic_proba
    FROM {encode_features("study_cohort")}, slots GROUP BY encounter_id
)
SELECT encounter_id, logistic_proba, proba AS boosted_proba, (proba > 0.5)::INTEGER AS predicted
FROM linear JOIN {tree_scores(encode_features("study_cohort"), "encounter_id")} USING (encounter_id)"""

ADMISSION_SCORES = f"""
WITH dataset AS MATERIALIZED ({READMISSION_DATASET})
SELECT *, (proba > 0.5)::INTEGER AS predicted
FROM {tree_scores(encode_features("dataset"), "encounter_id, patient_id")}"""

FOLLOW_UP_WORKLIST = f"""
WITH candidates AS (
    SELECT s.*, e.organization, date_trunc('month', {to_utc("e.stop_time")})::DATE AS discharge_month
    FROM ({ADMISSION_SCORES}) s JOIN encounters e ON e.id = s.encounter_id
    WHERE e.organization IS NOT NULL AND e.stop_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY organization, discharge_month, patient_id
        ORDER BY round(proba, 9) DESC, encounter_id
    ) = 1
)
SELECT organization, discharge_month,
    (row_number() OVER (list ORDER BY round(proba, 9) DESC, encounter_id))::INTEGER AS risk_rank,
    patient_id, encounter_id, proba
FROM candidates WINDOW list AS (PARTITION BY organization, discharge_month)
QUALIFY risk_rank <= ceil(count(*) OVER list / 10)"""

_CORRELATION_COLUMNS = ", ".join((*NUMERIC_FEATURES, "readmitted_30d"))

FEATURE_CORRELATIONS = f"""
WITH names AS (SELECT unnest(string_split('{_CORRELATION_COLUMNS}', ', ')) AS name),
cells AS (
    SELECT encounter_id, unnest(string_split('{_CORRELATION_COLUMNS}', ', ')) AS name,
        unnest([{_CORRELATION_COLUMNS}]::DOUBLE[]) AS x
    FROM study_cohort WHERE list_count([{_CORRELATION_COLUMNS}]) = 9
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY name ORDER BY x)
        + (count(*) OVER (PARTITION BY name, x) - 1) / 2 AS r
    FROM cells
)
SELECT m.name AS column_a, o.name AS column_b, count(b.x) AS n,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(a.r, b.r) END AS spearman
FROM names m JOIN names o ON m.name < o.name
LEFT JOIN ranked a ON a.name = m.name
LEFT JOIN ranked b ON b.name = o.name AND b.encounter_id = a.encounter_id
GROUP BY m.name, o.name"""
