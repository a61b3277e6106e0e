"""DuckDB reference SQL for the fairness queries."""

from bounceback.queries.inputs_sql import (
    CASES,
    ROC_AUC,
    age_band,
    confusion_counts,
    encode_features,
    ranked_cases,
    explode_subgroups,
    tree_scores,
)

_GENDER_AND_RACE = {"gender": "gender", "race": "race"}
_DEMOGRAPHICS = {**_GENDER_AND_RACE, "age_band": age_band("age_at_admit")}
_REPORT_DIMENSIONS = {
    "Gender": "gender",
    "Race": "race",
    "Age Group": """CASE
        WHEN age_at_admit BETWEEN 0 AND 17 THEN '<18'
        WHEN age_at_admit BETWEEN 18 AND 34 THEN '18-34'
        WHEN age_at_admit BETWEEN 35 AND 49 THEN '35-49'
        WHEN age_at_admit BETWEEN 50 AND 64 THEN '50-64'
        WHEN age_at_admit BETWEEN 65 AND 199 THEN '65+' END""",
}

_FALSE_NEGATIVE_RATE = (
    "count(*) FILTER (y = 1 AND proba < 0.5) / nullif(count(*) FILTER (y = 1), 0)"
)
_FALSE_POSITIVE_RATE = (
    "count(*) FILTER (y = 0 AND proba >= 0.5) / nullif(count(*) FILTER (y = 0), 0)"
)


def _suppress_small_groups(metric_expr: str) -> str:
    return f"CASE WHEN count(*) >= 10 THEN {metric_expr} END"


def _round_and_suppress(metric_expr: str) -> str:
    return _suppress_small_groups(f"round_even(({metric_expr}) * 1000, 0) / 1000")


BIAS_AUDIT = f"""
WITH {CASES},
boosted AS (SELECT * FROM cases WHERE model = 'boosted')
SELECT dimension, "group", count(*) AS n,
    {_round_and_suppress("sum(y) / count(*)")} AS positive_rate,
    {_round_and_suppress(ROC_AUC)} AS roc_auc,
    {_round_and_suppress(f"coalesce({_FALSE_NEGATIVE_RATE}, 0)")} AS false_negative_rate,
    {_round_and_suppress(f"coalesce({_FALSE_POSITIVE_RATE}, 0)")} AS false_positive_rate,
    CASE WHEN count(*) < 10 THEN 'sample too small (<10) for a reliable estimate' END AS note
FROM {ranked_cases(explode_subgroups("boosted", _DEMOGRAPHICS), 'dimension, "group"')} GROUP BY ALL"""

FAIRNESS_REPORT = f"""
WITH scored AS (
    SELECT *, readmitted_30d AS y
    FROM study_cohort
    JOIN {tree_scores(encode_features("study_cohort"), "encounter_id")} USING (encounter_id)
    WHERE readmitted_30d IS NOT NULL
),
counts AS (
    SELECT dimension, "group", count(*) AS n, {confusion_counts("(proba > 0.5)")}
    FROM {explode_subgroups("scored", _REPORT_DIMENSIONS)} GROUP BY ALL
)
SELECT dimension, "group", n, tp + fn AS actual_readmissions, tp + fp AS predicted_readmissions,
    (tp + fn) / n AS readmission_rate, (tp + tn) / n AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS tpr,
    fn / nullif(tp + fn, 0) AS fnr, fp / nullif(fp + tn, 0) AS fpr, tn / nullif(fp + tn, 0) AS tnr
FROM counts"""

FAIRNESS_SERIES = f"""
SELECT dimension, "group",
    unnest(['readmission_rate', 'precision', 'tpr', 'fnr', 'fpr']) AS metric,
    unnest([readmission_rate, "precision", tpr, fnr, fpr]) AS metric_value
FROM ({FAIRNESS_REPORT})"""

FAIRNESS_GAPS = f"""
WITH {CASES},
shares AS (
    SELECT model, dimension, "group", avg((proba >= 0.5)::INTEGER) AS flagged,
        avg((proba >= 0.5)::INTEGER) FILTER (y = 1) AS tpr,
        avg((proba >= 0.5)::INTEGER) FILTER (y = 0) AS fpr
    FROM {explode_subgroups("cases", _DEMOGRAPHICS)} GROUP BY ALL HAVING count(*) >= 10
)
SELECT model, dimension, count(*) AS n_groups, max(flagged) - min(flagged) AS selection_gap,
    min(flagged) / nullif(max(flagged), 0) AS selection_ratio,
    max(tpr) - min(tpr) AS tpr_gap, max(fpr) - min(fpr) AS fpr_gap
FROM shares GROUP BY ALL"""

INTERSECTIONAL_AUDIT = f"""
WITH {CASES},
placed AS (
    SELECT *, {age_band("age_at_admit")} AS age_band
    FROM cases WHERE gender IS NOT NULL AND race IS NOT NULL
)
SELECT model, gender, race, age_band, count(*) AS n,
    {_suppress_small_groups("avg(y)")} AS positive_rate, {_suppress_small_groups(ROC_AUC)} AS roc_auc,
    {_suppress_small_groups(_FALSE_NEGATIVE_RATE)} AS false_negative_rate, {_suppress_small_groups(_FALSE_POSITIVE_RATE)} AS false_positive_rate
FROM {ranked_cases("placed", "model, gender, race, age_band")} GROUP BY ALL"""

SUBGROUP_CALIBRATION = f"""
WITH {CASES}
SELECT model, dimension, "group", count(*) AS n, sum(y)::BIGINT AS observed, sum(proba) AS expected,
    avg((proba - y) ** 2) AS brier, observed / nullif(expected, 0) AS ratio
FROM {explode_subgroups("cases", _DEMOGRAPHICS)} GROUP BY model, dimension, "group" HAVING count(*) >= 10"""

EQUAL_OPPORTUNITY_THRESHOLDS = f"""
WITH {CASES},
members AS {explode_subgroups("cases", _GENDER_AND_RACE)},
thresholds AS (
    SELECT model, dimension, "group",
        list(proba ORDER BY proba DESC)[(4 * count(*) + 4) // 5] AS threshold
    FROM members WHERE y = 1 GROUP BY ALL
)
SELECT model, dimension, "group", count(*) AS n, threshold,
    count(*) FILTER (proba >= threshold) AS flagged,
    avg((proba >= threshold)::INTEGER) FILTER (y = 1) AS tpr,
    avg((proba >= threshold)::INTEGER) FILTER (y = 0) AS fpr
FROM members JOIN thresholds USING (model, dimension, "group") GROUP BY ALL"""

DEMOGRAPHIC_FLIPS = f"""
WITH flips AS (SELECT * FROM feature_slots WHERE source_column IN ('gender', 'race')),
flipped AS (
    SELECT f.slot_id AS flip, c.* REPLACE (
        if(f.source_column = 'gender', f.category, c.gender) AS gender,
        if(f.source_column = 'race', f.category, c.race) AS race
    )
    FROM study_cohort c, flips f
    WHERE if(f.source_column = 'gender', c.gender, c.race) IS DISTINCT FROM f.category
),
effects AS (
    SELECT flip, was.proba AS was, now.proba AS now
    FROM {tree_scores(encode_features("study_cohort"), "encounter_id")} was
    JOIN {tree_scores(encode_features("flipped"), "encounter_id, flip")} now USING (encounter_id)
)
SELECT source_column, category, count(flip) AS n,
    avg(was) AS mean_proba_before, avg(now) AS mean_proba_after,
    count(*) FILTER (was <= 0.5 AND now > 0.5) AS newly_flagged,
    count(*) FILTER (was > 0.5 AND now <= 0.5) AS newly_cleared
FROM flips LEFT JOIN effects ON flip = slot_id GROUP BY ALL"""
