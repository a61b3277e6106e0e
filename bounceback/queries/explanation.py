"""Explainability queries for the boosted tree model."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.models import attribution, what_if
from bounceback.models.boosting import DEFAULT_BOOSTING, Boosting
from bounceback.models.trees import TreeModel
from bounceback.operators.fairness import GENDER_AND_RACE
from bounceback.plans import explanation, layout
from bounceback.plans.training import train_trees
from bounceback.queries import inputs
from bounceback.sources.scratch import new_scratch_path
from bounceback.sources.tables import table_path


def _load_model_and_cohort(
    spark: SparkSession, data_dir: str
) -> tuple[TreeModel, DataFrame]:
    return TreeModel.load(spark, data_dir), inputs.load_repartitioned_cohort(
        spark, data_dir
    )


def explain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the saved model's split gain and mean absolute SHAP per feature slot."""
    holdout_path = table_path(data_dir, "study_cohort")
    output_dir = new_scratch_path(spark, "explanation")
    ranked_df = explanation.explain_model(spark, data_dir, holdout_path, output_dir)
    return ranked_df.select("feature", "importance", "mean_abs_shap")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gain and SHAP rankings and return the top 20 feature slots from each."""
    holdout_path = table_path(data_dir, "study_cohort")
    output_dir = new_scratch_path(spark, "explanation")
    explanation.explain_model(spark, data_dir, holdout_path, output_dir)
    return explanation.leading_features(spark, output_dir)


def tree_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each admission's log-odds into a base value and exact per-slot SHAP values."""
    return attribution.shap_values(*_load_model_and_cohort(spark, data_dir))


def top_reasons_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase the risk of each flagged admission."""
    return attribution.top_reasons(*_load_model_and_cohort(spark, data_dir))


def shap_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model's SHAP feature importance across gender and race subgroups."""
    return attribution.shap_by_subgroup(
        *_load_model_and_cohort(spark, data_dir), GENDER_AND_RACE
    )


def shap_interaction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SHAP interaction strength for pairs of feature slots that interact."""
    return attribution.interaction_strength(*_load_model_and_cohort(spark, data_dir))


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial dependence of the saved model's predicted risk on each numeric feature."""
    return what_if.partial_dependence(*_load_model_and_cohort(spark, data_dir))


def explain_trained_trees(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Train, save and reload the boosted model, then compute SHAP values for the holdout.

    Returns one row per holdout admission and feature slot, with the SHAP value, the slot's gain
    importance and mean absolute SHAP, and its rank by each metric.
    """
    cohort = inputs.cohort(spark, data_dir)
    output_dir = new_scratch_path(spark, "explanation")
    model, split_df = train_trees(
        cohort, f"{output_dir}/{layout.BOOSTED_MODEL}", boosting
    )
    return explanation.explain_admissions(
        model, split_df.where("split = 'test'"), output_dir
    )
