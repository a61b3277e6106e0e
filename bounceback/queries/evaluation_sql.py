"""Reference DuckDB SQL for the evaluation queries."""

from bounceback.queries.inputs_sql import (
    CASES,
    PR_AUC,
    ROC_AUC,
    confusion_counts,
    ranked_cases,
    to_utc,
)

SCORE_COVERAGE = """
SELECT model_name AS model, count(*) AS n_rows,
    count(*) - count(DISTINCT s.encounter_id) AS n_repeats,
    count(DISTINCT s.encounter_id) FILTER (c.encounter_id IS NULL) AS n_unknown,
    count(DISTINCT c.encounter_id) FILTER (proba IS NULL) AS n_null,
    count(DISTINCT c.encounter_id) FILTER (proba IS NOT NULL) AS n_scored,
    (SELECT count(*) FROM study_cohort) - count(DISTINCT c.encounter_id) AS n_missing
FROM risk_scores s LEFT JOIN study_cohort c ON c.encounter_id = s.encounter_id
GROUP BY model_name"""

MODEL_METRICS = f"""
WITH {CASES}
SELECT model, count(*) AS n, sum(y)::BIGINT AS positives, avg(y) AS baseline,
    {ROC_AUC} AS roc_auc, {PR_AUC} AS pr_auc, avg(((proba >= 0.5) = (y = 1))::INTEGER) AS accuracy
FROM {ranked_cases("cases", "model")} GROUP BY model"""

GAINS_OVER_BASELINE = f"""
WITH {CASES},
shared AS (
    SELECT a.*, b.proba AS baseline
    FROM cases a JOIN cases b ON b.encounter_id = a.encounter_id AND b.model = 'logistic'
),
own AS (
    SELECT model, count(*) AS n, {ROC_AUC} AS roc_auc, {PR_AUC} AS pr_auc
    FROM {ranked_cases("shared", "model")} GROUP BY model
),
base AS (
    SELECT model, {ROC_AUC} AS roc_auc, {PR_AUC} AS pr_auc
    FROM {ranked_cases("shared", "model", "baseline")} GROUP BY model
)
SELECT own.*, own.roc_auc - base.roc_auc AS roc_auc_gain, own.pr_auc - base.pr_auc AS pr_auc_gain
FROM own JOIN base USING (model)"""

AUC_DIFFERENCES = f"""
WITH {CASES},
shared AS (
    SELECT a.model AS model_a, b.model AS model_b, a.encounter_id, a.y, a.proba AS a, b.proba AS b
    FROM cases a JOIN cases b ON b.encounter_id = a.encounter_id AND a.model < b.model
),
shifts AS (
    SELECT model_a, model_b, own.encounter_id, own.y,
        avg((sign(own.a - other.a) - sign(own.b - other.b)) * (own.y - other.y)) / 2 AS d
    FROM shared own JOIN shared other USING (model_a, model_b) WHERE own.y <> other.y
    GROUP BY ALL
)
SELECT model_a, model_b, count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
    avg(d) FILTER (y = 1) AS auc_difference,
    sqrt(var_samp(d) FILTER (y = 1) / positives + var_samp(d) FILTER (y = 0) / negatives)
        AS std_error,
    auc_difference / nullif(std_error, 0) AS z
FROM shifts GROUP BY model_a, model_b HAVING positives >= 2 AND negatives >= 2"""

QUARTERLY_METRICS = f"""
WITH {CASES},
dated AS (
    SELECT *, date_trunc('quarter', {to_utc("admit_time")})::DATE AS quarter_start
    FROM cases WHERE admit_time IS NOT NULL
)
SELECT model, encounter_class, quarter_start, count(*) AS n, sum(y)::BIGINT AS positives,
    avg(proba) AS mean_proba, {ROC_AUC} AS roc_auc, {PR_AUC} AS pr_auc
FROM {ranked_cases("dated", "model, encounter_class, quarter_start")} GROUP BY ALL"""

CLASS_REPORT = f"""
WITH {CASES},
decided AS (SELECT model, y, (proba >= 0.5)::INTEGER AS guess FROM cases),
classes AS (
    SELECT model, class::VARCHAR AS entry,
        coalesce(avg((y = class)::INTEGER) FILTER (guess = class), 0) AS "precision",
        coalesce(avg((guess = class)::INTEGER) FILTER (y = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (y = class) AS support
    FROM decided, range(2) AS labels(class) GROUP BY model, class
)
SELECT * FROM classes
UNION ALL
SELECT model, 'accuracy', NULL, NULL, avg((y = guess)::INTEGER), count(*)
FROM decided GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model"""

RANKING_CURVES = f"""
WITH {CASES}
SELECT DISTINCT model, proba AS threshold,
    (sum(y) OVER at_least)::BIGINT AS tp, (sum(1 - y) OVER at_least)::BIGINT AS fp,
    tp / nullif(sum(y) OVER everyone, 0) AS tpr, fp / nullif(sum(1 - y) OVER everyone, 0) AS fpr,
    tp / (tp + fp) AS "precision"
FROM cases
WINDOW everyone AS (PARTITION BY model), at_least AS (PARTITION BY model ORDER BY proba DESC)"""

THRESHOLD_SWEEP = f"""
WITH {CASES}
SELECT model, pct::INTEGER AS threshold_pct, {confusion_counts("(proba >= pct / 100)")},
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    (tp - fp * (pct / 100) / (1 - pct / 100)) / count(*) AS net_benefit
FROM cases, range(1, 100) AS thresholds(pct) GROUP BY model, pct"""

DECILE_LIFT = f"""
WITH {CASES},
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY model ORDER BY proba DESC, encounter_id) - 1) * 10
        // count(*) OVER (PARTITION BY model) + 1 AS decile,
        avg(y) OVER (PARTITION BY model) AS base_rate
    FROM cases
)
SELECT model, decile::INTEGER AS decile, count(*) AS n, sum(y)::BIGINT AS positives,
    min(proba) AS min_proba, avg(y) / nullif(min(base_rate), 0) AS lift,
    sum(sum(y)) OVER (PARTITION BY model ORDER BY decile)
        / nullif(sum(sum(y)) OVER (PARTITION BY model), 0) AS captured
FROM placed GROUP BY model, decile"""

CALIBRATION_TABLE = f"""
WITH {CASES}
SELECT model, least(floor(proba * 10), 9)::INTEGER AS bin, count(*) AS n,
    sum(y)::BIGINT AS positives, avg(proba) AS mean_proba, avg(y) AS observed_rate,
    avg((proba - y) ** 2) AS brier
FROM cases GROUP BY ALL"""

# Max-min formula for isotonic regression: the fit at a score is the maximum, over interval starts
# at or below it, of the minimum positive rate over interval ends at or above it.
ISOTONIC_CALIBRATION = f"""
WITH {CASES},
levels AS (
    SELECT model, proba, count(*) AS n, sum(y)::BIGINT AS positives,
        (sum(count(*)) OVER rising)::BIGINT AS n_so_far,
        (sum(sum(y)) OVER rising)::BIGINT AS positives_so_far
    FROM cases GROUP BY model, proba WINDOW rising AS (PARTITION BY model ORDER BY proba)
),
runs AS (
    SELECT a.model, a.proba, a.n, a.positives,
        min((b.positives_so_far - a.positives_so_far + a.positives)
            / (b.n_so_far - a.n_so_far + a.n)) AS least_rate
    FROM levels a JOIN levels b ON b.model = a.model AND b.proba >= a.proba GROUP BY ALL
)
SELECT model, proba, n, positives,
    max(least_rate) OVER (PARTITION BY model ORDER BY proba) AS calibrated
FROM runs"""
