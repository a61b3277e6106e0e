"""Approximate queries based on sketches, sampling and resampling, with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.definitions import LABEL, NUMERIC_FEATURES
from bounceback.models import attribution, what_if
from bounceback.models.trees import TreeModel
from bounceback.operators import sketches
from bounceback.operators.fairness import GENDER_AND_RACE
from bounceback.operators.reshape import SUBGROUP_COLUMNS, explode_subgroups
from bounceback.operators.splits import filter_labelled_rows
from bounceback.operators.uncertainty import bootstrap_auc
from bounceback.queries import inputs
from bounceback.sources.tables import read_table


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC within 0.002 and average precision within 0.01, with no sort."""
    return sketches.binned_ranking_metrics(inputs.cases(spark, data_dir), ["model"])


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each numeric feature, grouped by readmission label."""
    labelled_df = filter_labelled_rows(inputs.cohort(spark, data_dir))
    return sketches.estimate_feature_quantiles(labelled_df, NUMERIC_FEATURES, [LABEL])


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts by hospital and year, and in total."""
    return sketches.estimate_distinct_patients(
        read_table(spark, data_dir, "encounters")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patients, hospitals, payers and reasons that appear in at least 1% of encounters."""
    columns = ("patient", "organization", "payer", "reasondescription")
    return sketches.find_frequent_values(
        read_table(spark, data_dir, "encounters"), columns
    )


def approx_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean absolute SHAP per feature slot within 5% or 0.002, from a minimal sample."""
    model = TreeModel.load(spark, data_dir)
    return attribution.sampled_shap_importance(model, inputs.cohort(spark, data_dir))


def bootstrap_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model's ROC-AUC, overall and by gender and race."""
    dimensions = {**GENDER_AND_RACE, "all": F.lit("all")}
    subgroup_cases = explode_subgroups(inputs.cases(spark, data_dir), dimensions)
    return bootstrap_auc(subgroup_cases, ["model", *SUBGROUP_COLUMNS])


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree model's drop in ROC-AUC when each feature is permuted across rows."""
    model = TreeModel.load(spark, data_dir)
    return what_if.permutation_importance(model, inputs.cohort(spark, data_dir))
