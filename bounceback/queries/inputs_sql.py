"""Shared DuckDB SQL fragments used to build the reference queries."""

from bounceback.definitions import CATEGORICAL_FEATURES, NUMERIC_FEATURES

ADMISSIONS = """
admissions AS (SELECT * FROM encounters WHERE encounterclass IN ('inpatient', 'emergency'))"""

CASES = """
cases AS (
    SELECT c.*, c.readmitted_30d AS y, s.model_name AS model, s.proba, s.scored_at
    FROM study_cohort c JOIN (SELECT DISTINCT * FROM risk_scores) s USING (encounter_id)
    WHERE c.readmitted_30d IS NOT NULL AND s.proba IS NOT NULL
)"""

SLOTS = """
slots AS (
    SELECT *, row_number() OVER (ORDER BY slot_id) AS place,
        CASE WHEN is_numeric THEN 'num__' || source_column
             ELSE 'cat__' || source_column || '_' || category END AS feature
    FROM feature_slots
)"""

# Aggregate expressions over the output of ``ranked_cases``.
ROC_AUC = (
    "sum(y * (negatives_below + negatives_tied / 2)) / nullif(sum(y) * sum(1 - y), 0)"
)
PR_AUC = "sum(y * precision_here) / nullif(sum(y), 0)"


def to_utc(timestamp_expr: str) -> str:
    """Build an expression converting a timestamp to UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def days_between(start: str, stop: str) -> str:
    """Build an expression for the time between two timestamps in fractional 24-hour days."""
    return f"((epoch_us({stop}) - epoch_us({start})) / 86400e6)"


def age_band(age_expr: str) -> str:
    """Build an expression that buckets an age into one of four age bands."""
    return f"""CASE WHEN {age_expr} < 18 THEN '0-17' WHEN {age_expr} < 40 THEN '18-39'
        WHEN {age_expr} < 65 THEN '40-64' ELSE '65+' END"""


def number(text_expr: str) -> str:
    """Build an expression that parses a string as a finite double, or null if it is invalid."""
    return f"""CASE WHEN isfinite(try_cast({text_expr} AS DOUBLE)) AND regexp_full_match(
        {text_expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'
    ) THEN try_cast({text_expr} AS DOUBLE) END"""


def money(amount_expr: str, where: str = "true") -> str:
    """Build an exact decimal sum of monetary amounts, cast to double and 0 if no rows match."""
    return f"coalesce(sum({amount_expr}::DECIMAL(18, 2)) FILTER ({where}), 0)::DOUBLE"


def labelled_admissions(encounters: str = "encounters") -> str:
    """Build a subquery of the admissions in ``encounters`` with 30-day readmission label ``y``."""
    return f"""(
    SELECT a.*, EXISTS (
        SELECT 1 FROM {encounters} b
        WHERE b.encounterclass IN ('inpatient', 'emergency') AND b.patient = a.patient
          AND epoch_us(b.start_time) - epoch_us(a.stop_time) BETWEEN 1 AND 30 * 86400e6
    )::INTEGER AS y
    FROM {encounters} a WHERE a.encounterclass IN ('inpatient', 'emergency')
)"""


def explode_subgroups(relation: str, dimensions: dict[str, str]) -> str:
    """Build a subquery with one row per input row and dimension, dropping null groups."""
    selects = [
        f"""SELECT *, '{name}' AS dimension, {group_expr} AS "group" FROM {relation}"""
        for name, group_expr in dimensions.items()
    ]
    return (
        f"""(SELECT * FROM ({" UNION ALL ".join(selects)}) WHERE "group" IS NOT NULL)"""
    )


def ranked_cases(relation: str, partition_by: str, score_col: str = "proba") -> str:
    """Build a subquery adding the per-group rank statistics used by ``ROC_AUC`` and ``PR_AUC``."""
    return f"""(
    SELECT *,
        sum(1 - y) OVER (PARTITION BY {partition_by}, {score_col}) AS negatives_tied,
        sum(1 - y) OVER (PARTITION BY {partition_by} ORDER BY {score_col}) - negatives_tied AS negatives_below,
        avg(y) OVER (PARTITION BY {partition_by} ORDER BY {score_col} DESC) AS precision_here
    FROM {relation}
)"""


def confusion_counts(predicted_positive: str) -> str:
    """Build aggregates for the confusion-matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    return f"""count(*) FILTER (y = 1 AND {predicted_positive}) AS tp,
        count(*) FILTER (y = 0 AND {predicted_positive}) AS fp,
        count(*) FILTER (y = 1 AND NOT {predicted_positive}) AS fn,
        count(*) FILTER (y = 0 AND NOT {predicted_positive}) AS tn"""


def unpivot_numeric_features(relation: str) -> str:
    """Build a subquery that unpivots the numeric features into ``feature`` and ``value``."""
    selects = [
        f"SELECT *, '{name}' AS feature, {name}::DOUBLE AS value FROM {relation}"
        for name in NUMERIC_FEATURES
    ]
    return f"({' UNION ALL '.join(selects)})"


def deciles(relation: str) -> str:
    """Build a subquery of the nine decile cut points per numeric feature with non-null values."""
    return f"""(
    SELECT feature, sorted[(k * len(sorted) + 9) // 10] AS cut
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted
        FROM {unpivot_numeric_features(relation)} WHERE value IS NOT NULL GROUP BY feature
    ), range(1, 10) AS tenths(k)
)"""


def encode_features(relation: str) -> str:
    """Build a subquery that adds the standardized and one-hot encoded feature vector ``x``."""
    numeric_branches = " ".join(
        f"WHEN '{name}' THEN r.{name}::DOUBLE" for name in NUMERIC_FEATURES
    )
    categorical_branches = " ".join(
        f"WHEN '{name}' THEN r.{name}" for name in CATEGORICAL_FEATURES
    )
    return f"""(
    SELECT r.*, list_transform(
        all_slots,
        lambda s: CASE
            WHEN s.is_numeric THEN (CASE s.source_column {numeric_branches} END - s.center) / s.spread
            WHEN s.source_column = 'marital_status' AND r.marital_status IS NULL
                THEN (s.category = 'unknown')::DOUBLE
            ELSE (CASE s.source_column {categorical_branches} END IS NOT DISTINCT FROM s.category)::DOUBLE
        END
    ) AS x
    FROM {relation} r, (SELECT list(f ORDER BY slot_id) AS all_slots FROM feature_slots f)
)"""


def tree_scores(encoded_relation: str, key_cols: str, depth: int = 4) -> str:
    """Build a subquery that scores each feature vector with the saved tree model as ``proba``.

    ``key_cols`` must uniquely identify each input row.
    """
    traversal_joins = "".join(f"""
    JOIN nodes n{level + 1} ON n{level + 1}.node_id = CASE
        WHEN n{level}.is_leaf THEN n{level}.node_id
        WHEN coalesce(v.x[n{level}.place] < n{level}.threshold, n{level}.missing_left)
            THEN n{level}.left_id
        ELSE n{level}.right_id END""" for level in range(depth))
    return f"""(
    WITH {SLOTS},
    nodes AS (SELECT t.*, s.place FROM tree_nodes t LEFT JOIN slots s USING (slot_id))
    SELECT {key_cols}, 1 / (1 + exp(-sum(n{depth}.leaf_value))) AS proba
    FROM {encoded_relation} v JOIN nodes n0 ON n0.node_depth = 0 {traversal_joins}
    GROUP BY ALL
)"""
