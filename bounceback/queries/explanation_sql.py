"""DuckDB reference SQL for the explainability queries, with exact SHAP by coalition enumeration."""

from bounceback.definitions import NUMERIC_FEATURES
from bounceback.queries.inputs_sql import SLOTS, deciles, encode_features, tree_scores

# Each leaf is treated as a Shapley game whose players are the feature slots on its decision path,
# with one bit per slot. ``worth`` is the leaf's expected contribution when a coalition's features
# are known and satisfy the path's splits. ``patterns`` holds, per row and leaf, the bitmask of
# slots whose splits the row satisfies.
_LEAF_COALITION_CTES = f"""{SLOTS},
ancestry AS (
    SELECT node_id AS leaf, node_id AS below FROM tree_nodes WHERE is_leaf
    UNION ALL
    SELECT leaf, parent FROM ancestry JOIN (
        SELECT node_id AS parent, unnest([left_id, right_id]) AS below
        FROM tree_nodes WHERE NOT is_leaf
    ) USING (below)
),
turns AS (
    SELECT a.leaf, p.slot_id, p.threshold, p.missing_left, p.left_id = c.node_id AS is_left,
        c.cover / p.cover AS share
    FROM ancestry a JOIN tree_nodes c ON c.node_id = a.below
    JOIN (SELECT *, unnest([left_id, right_id]) AS below FROM tree_nodes WHERE NOT is_leaf) p
        ON p.below = a.below
),
players AS MATERIALIZED (
    SELECT leaf, place, product(share) AS share,
        coalesce(max(threshold) FILTER (NOT is_left), '-inf') AS low,
        coalesce(min(threshold) FILTER (is_left), 'inf') AS high,
        bool_and(missing_left = is_left) AS takes_missing,
        1 << (row_number() OVER (PARTITION BY leaf ORDER BY place) - 1) AS flag,
        (count(*) OVER (PARTITION BY leaf))::INTEGER AS d
    FROM turns JOIN slots USING (slot_id) GROUP BY leaf, place
),
worth AS (
    SELECT leaf, coalition, pattern,
        min(leaf_value) * product(if(coalition & flag = 0, share, 1)) AS worth
    FROM players JOIN tree_nodes ON node_id = leaf, range(16) c(coalition), range(16) p(pattern)
    WHERE pattern < 1 << d AND coalition & pattern = coalition GROUP BY ALL
),
patterns AS (
    SELECT encounter_id, leaf,
        bit_or(flag * coalesce(x[place] >= low AND x[place] < high, takes_missing)::INTEGER)
            AS pattern
    FROM {encode_features("study_cohort")}, players GROUP BY ALL
)"""

SHAP_VALUES = f"""
WITH RECURSIVE {_LEAF_COALITION_CTES},
payoffs AS (
    SELECT leaf, pattern, place, sum(
        if(coalition & flag = 0, -worth, worth) * factorial(s) * factorial(d - s - 1) / factorial(d)
    ) AS payoff
    FROM (SELECT *, bit_count(coalition & ~flag) AS s FROM worth JOIN players USING (leaf))
    GROUP BY ALL
),
totals AS (
    SELECT encounter_id, place, sum(payoff) AS shap
    FROM patterns JOIN payoffs USING (leaf, pattern) GROUP BY ALL
)
SELECT encounter_id, feature, coalesce(shap, 0) AS shap, (
    SELECT sum(n.leaf_value * n.cover / root.cover)
    FROM tree_nodes n JOIN tree_nodes root USING (tree_id) WHERE n.is_leaf AND root.node_depth = 0
) AS base_value
FROM study_cohort CROSS JOIN slots LEFT JOIN totals USING (encounter_id, place)"""

FEATURE_IMPORTANCE = f"""
WITH {SLOTS},
gains AS (SELECT slot_id, avg(gain) AS gain FROM tree_nodes WHERE NOT is_leaf GROUP BY ALL),
sizes AS (SELECT feature, avg(abs(shap)) AS size FROM ({SHAP_VALUES}) GROUP BY ALL)
SELECT feature, coalesce(gain / sum(gain) OVER (), 0) AS importance,
    if(gain IS NULL, 0, size) AS mean_abs_shap
FROM slots LEFT JOIN gains USING (slot_id) LEFT JOIN sizes USING (feature)"""

TOP_FEATURES = f"""
SELECT measure,
    (row_number() OVER (PARTITION BY measure ORDER BY round(score, 9) DESC, feature))::INTEGER
        AS feature_rank,
    feature, score
FROM (
    SELECT feature, unnest(['importance', 'mean_abs_shap']) AS measure,
        unnest([importance, mean_abs_shap]) AS score
    FROM ({FEATURE_IMPORTANCE})
)
WHERE score IS NOT NULL QUALIFY feature_rank <= 20"""

TOP_REASONS = f"""
WITH {SLOTS},
contributions AS (
    SELECT encounter_id, source_column, sum(shap) AS contribution
    FROM ({SHAP_VALUES}) JOIN slots USING (feature) GROUP BY ALL
)
SELECT encounter_id, (row_number() OVER (
        PARTITION BY encounter_id ORDER BY round(contribution, 9) DESC, source_column
    ))::INTEGER AS reason_rank, source_column, contribution
FROM contributions JOIN {tree_scores(encode_features("study_cohort"), "encounter_id")} USING (encounter_id)
WHERE proba > 0.5 AND round(contribution, 9) > 0 QUALIFY reason_rank <= 3"""

SHAP_BY_SUBGROUP = f"""
SELECT dimension, "group", feature, count(*) AS n, avg(shap) AS mean_shap,
    avg(abs(shap)) AS mean_abs_shap
FROM ({SHAP_VALUES}) JOIN (
    SELECT encounter_id, unnest(['gender', 'race']) AS dimension, unnest([gender, race]) AS "group"
    FROM study_cohort
) USING (encounter_id)
WHERE "group" IS NOT NULL GROUP BY ALL"""

INTERACTION_STRENGTH = f"""
WITH RECURSIVE {_LEAF_COALITION_CTES},
pairs AS (
    SELECT a.leaf, a.d, a.place AS place_a, b.place AS place_b, a.flag | b.flag AS flags
    FROM players a JOIN players b ON b.leaf = a.leaf AND b.place > a.place
),
payoffs AS (
    SELECT leaf, pattern, place_a, place_b, sum(
        if(bit_count(coalition & flags) = 1, -worth, worth)
        * factorial(s) * factorial(d - s - 2) / (2 * factorial(d - 1))
    ) AS payoff
    FROM (SELECT *, bit_count(coalition & ~flags) AS s FROM worth JOIN pairs USING (leaf))
    GROUP BY ALL
),
totals AS (
    SELECT encounter_id, place_a, place_b, sum(payoff) AS interaction
    FROM patterns JOIN payoffs USING (leaf, pattern) GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    avg(abs(interaction)) AS mean_abs_interaction
FROM (SELECT DISTINCT place_a, place_b FROM pairs) LEFT JOIN totals USING (place_a, place_b)
JOIN slots a ON a.place = place_a JOIN slots b ON b.place = place_b
GROUP BY ALL"""

_SET_TO_GRID_VALUE = ", ".join(
    f"if(feature = '{name}', grid_value, {name}) AS {name}" for name in NUMERIC_FEATURES
)

PARTIAL_DEPENDENCE = f"""
WITH grid AS (SELECT DISTINCT feature, cut AS grid_value FROM {deciles("study_cohort")}),
changed AS (SELECT * REPLACE ({_SET_TO_GRID_VALUE}) FROM study_cohort, grid)
SELECT feature, grid_value, avg(proba) AS mean_proba
FROM {tree_scores(encode_features("changed"), "feature, grid_value, encounter_id")} GROUP BY ALL"""
