"""Feature importance for tree models: split gain and SHAP values in log-odds.

SHAP values are computed within each partition. Only per-feature partial sums are shuffled.
"""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.definitions import FEATURES, KEY, SEED
from bounceback.functions.columns import ColumnOrName
from bounceback.functions.numbers import ratio_or_zero, deterministic_uniform
from bounceback.models.lookups import MAX_DEPTH, ShapleyTables
from bounceback.models.trees import TreeModel, make_batched_udf
from bounceback.operators.reshape import SUBGROUP_COLUMNS, explode_subgroups
from bounceback.sources.tables import create_small_df

_ROW_BATCH_SIZE = 10_000


def _build_shapley_tables(model: TreeModel, order: int) -> ShapleyTables:
    if any(len(leaf.path) > MAX_DEPTH for tree in model.trees for leaf in tree):
        raise ValueError(f"Cannot attribute trees deeper than {MAX_DEPTH}")
    return ShapleyTables(model.trees, order)


def _slot_name(model: TreeModel) -> Column:
    names = F.lit([slot.name for slot in model.encoder.slots]).cast("array<string>")
    return F.get(names, "position").alias("feature")


def attributions(model: TreeModel, tables: ShapleyTables | None = None) -> Column:
    """Return an array column with one SHAP value per slot; 0 for slots not used in any split."""
    tables = tables or _build_shapley_tables(model, 1)
    used_positions = [position for (position,) in tables.targets]

    def compute_shap(batch: np.ndarray) -> np.ndarray:
        values = np.zeros(batch.shape)
        values[:, used_positions] = tables.attribute(batch)
        return values

    return make_batched_udf(compute_shap, "array<double>", _ROW_BATCH_SIZE)(
        model.encoder.vector()
    )


def base_value(model: TreeModel) -> float:
    """Return the model's expected log-odds, the baseline to which a row's SHAP values are added."""
    return math.fsum(
        leaf.value * math.prod(step.share for step in leaf.path)
        for tree in model.trees
        for leaf in tree
    )


def _explode_shap_values(
    df: DataFrame, values: ColumnOrName, *keep_columns: str
) -> DataFrame:
    return df.select(*keep_columns, F.posexplode(values).alias("position", "shap"))


def shap_values(model: TreeModel, admissions: DataFrame) -> DataFrame:
    """Return one SHAP value per admission and slot.

    An admission's log-odds equal ``base_value`` plus the sum of its SHAP values.
    """
    return _explode_shap_values(admissions, attributions(model), KEY).select(
        KEY, _slot_name(model), "shap", F.lit(base_value(model)).alias("base_value")
    )


def gain_importance(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return each slot's mean split gain, normalised to sum to 1; 0 if it is never split on."""
    splits = model.node_table(spark).where(~F.col("is_leaf"))
    gains = splits.groupBy("slot_id").agg(F.avg("gain").alias("gain"))
    importance = ratio_or_zero("gain", gains.select(F.sum("gain")).scalar())
    slots = model.encoder.table(spark).join(gains, "slot_id", "left")
    return slots.select("position", "feature", importance.alias("importance"))


def feature_importance(model: TreeModel, admissions: DataFrame) -> DataFrame:
    """Return each slot's gain ``importance`` and its ``mean_abs_shap`` over the admissions."""
    return feature_importance_from_shap(
        model, _explode_shap_values(admissions, attributions(model)), "position"
    )


def feature_importance_from_shap(
    model: TreeModel, shap_df: DataFrame, join_key: str = "feature"
) -> DataFrame:
    """Compute ``feature_importance`` from precomputed values, such as ``shap_values`` output."""
    shap_means = shap_df.groupBy(join_key).agg(F.avg(F.abs("shap")).alias("size"))
    mean_abs_shap = F.when(F.col("importance") == 0, 0.0).otherwise(F.col("size"))
    joined = gain_importance(shap_df.sparkSession, model).join(
        shap_means, join_key, "left"
    )
    return joined.select("feature", "importance", mean_abs_shap.alias("mean_abs_shap"))


def shap_by_subgroup(
    model: TreeModel, admissions: DataFrame, dimensions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return the mean and mean absolute SHAP value per subgroup and slot."""
    subgroups = explode_subgroups(
        admissions.withColumn("values", attributions(model)), dimensions
    )
    return (
        _explode_shap_values(subgroups, "values", *SUBGROUP_COLUMNS)
        .groupBy(*SUBGROUP_COLUMNS, "position")
        .agg(
            F.count("*").alias("n"),
            F.avg("shap").alias("mean_shap"),
            F.avg(F.abs("shap")).alias("mean_abs_shap"),
        )
        .select(*SUBGROUP_COLUMNS, _slot_name(model), "n", "mean_shap", "mean_abs_shap")
    )


def top_reasons(model: TreeModel, admissions: DataFrame, top_k: int = 3) -> DataFrame:
    """Return up to ``top_k`` features that most increase the risk of each flagged admission.

    A feature's ``contribution`` is the sum of its slots' SHAP values. Contributions are compared to
    nine decimal places, with ties broken by feature name. SHAP values are computed only for flagged
    rows, and no shuffle is needed.
    """

    def build_reason(feature: str) -> Column:
        slot_values = (
            F.col("values")[position] for position in model.encoder.positions(feature)
        )
        contribution = sum(slot_values, F.lit(0.0))
        return F.struct(
            (-F.rint(contribution * 1e9)).alias("falling"),
            F.lit(feature).alias("source_column"),
            contribution.alias("contribution"),
        )

    top_features = F.slice(
        F.sort_array(F.array(*map(build_reason, FEATURES))), 1, top_k
    )
    return (
        model.score(admissions)
        .where("predicted = 1")
        .select(KEY, attributions(model).alias("values"))
        .select(KEY, F.posexplode(top_features).alias("position", "reason"))
        .where("reason.falling < 0")
        .withColumn("reason_rank", F.col("position") + 1)
        .select(KEY, "reason_rank", "reason.source_column", "reason.contribution")
    )


def interaction_strength(model: TreeModel, admissions: DataFrame) -> DataFrame:
    """Return the mean absolute SHAP interaction value of each slot pair that shares a tree path."""
    tables = _build_shapley_tables(model, 2)
    interaction_udf = make_batched_udf(
        tables.attribute, "array<double>", _ROW_BATCH_SIZE
    )
    strengths = (
        _explode_shap_values(admissions, interaction_udf(model.encoder.vector()))
        .groupBy("position")
        .agg(F.avg(F.abs("shap")).alias("mean_abs_interaction"))
    )
    slots = model.encoder.slots
    pairs = create_small_df(
        admissions.sparkSession,
        [
            (index, slots[a].name, slots[b].name)
            for index, (a, b) in enumerate(tables.targets)
        ],
        {"position": "int", "feature_a": "string", "feature_b": "string"},
    )
    return pairs.join(strengths, "position", "left").drop("position")


def sampled_shap_importance(
    model: TreeModel,
    admissions: DataFrame,
    relative_error: float = 0.05,
    absolute_error: float = 0.002,
    first_sample: int = 25_000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each slot's ``mean_abs_shap`` from a deterministic sample of the admissions.

    The sample grows until every slot's margin of error is within the larger of the relative and
    absolute tolerances. The margin is five standard errors plus the effect of three unsampled rows
    with the most extreme possible SHAP value. The required sample size therefore depends on the
    model and not on the number of admissions.
    """
    tables = _build_shapley_tables(model, 1)
    shap_bounds = {
        position: bound
        for (position,), bound in zip(tables.targets, tables.extremes(), strict=True)
    }
    values = attributions(model, tables)
    abs_shap = F.abs("shap")
    n_rows = admissions.count()
    sample_size = first_sample

    def is_within_tolerance(position: int, n: int, mean: float, stddev: float) -> bool:
        margin = 5 * stddev / math.sqrt(n) + 3 * shap_bounds.get(position, 0.0) / n
        return margin <= max(relative_error * (mean - margin), absolute_error)

    while True:
        sample = admissions.where(
            deterministic_uniform(KEY, seed=seed) * n_rows < sample_size
        )
        by_slot = _explode_shap_values(sample, values).groupBy("position")
        stats = by_slot.agg(
            F.count("*"), F.avg(abs_shap).alias("mean"), F.stddev_pop(abs_shap)
        ).collect()
        if sample_size >= n_rows or (
            stats and all(is_within_tolerance(*row) for row in stats)
        ):
            break
        sample_size *= 4
    means = {row.position: row.mean for row in stats}
    estimates = [
        (slot.name, n_rows, means.get(position) if position in shap_bounds else 0.0)
        for position, slot in enumerate(model.encoder.slots)
    ]
    schema = {"feature": "string", "n_rows": "bigint", "mean_abs_shap": "double"}
    return create_small_df(admissions.sparkSession, estimates, schema)
