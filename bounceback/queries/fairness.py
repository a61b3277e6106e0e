"""Fairness queries that compare model performance across demographic subgroups."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.models.trees import TreeModel
from bounceback.models.what_if import flip_test
from bounceback.operators import fairness
from bounceback.plans.audits import audit_bias, fairness_series, report_fairness
from bounceback.queries import inputs
from bounceback.sources.scratch import new_scratch_path
from bounceback.sources.tables import table_path


def bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the boosted model's logged scores by race, gender and age band.

    Metrics for small groups are suppressed and replaced with a note.
    """
    return audit_bias(
        spark, data_dir, holdout="study_cohort.parquet", scores="risk_scores.parquet"
    )


def fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree model's confusion-matrix rates by gender, race and age group."""
    holdout_path = table_path(data_dir, "study_cohort")
    return report_fairness(
        spark, data_dir, holdout_path, new_scratch_path(spark, "fairness")
    )


def fairness_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fairness report and unpivot it into one series per metric for charting."""
    report_path = new_scratch_path(spark, "fairness")
    report_fairness(spark, data_dir, table_path(data_dir, "study_cohort"), report_path)
    return fairness_series(spark, report_path)


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's largest gaps between subgroups in selection rate, TPR and FPR."""
    return fairness.fairness_gaps(inputs.cases(spark, data_dir))


def intersectional_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each model by combination of gender, race and age band.

    This exposes disparities that single-attribute audits can miss.
    """
    return fairness.intersectional_audit(inputs.cases(spark, data_dir))


def subgroup_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected readmissions for each model and subgroup."""
    return fairness.subgroup_calibration(inputs.cases(spark, data_dir))


def equal_opportunity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that reaches 80% recall in each subgroup, and the resulting FPR."""
    return fairness.equal_opportunity_thresholds(inputs.cases(spark, data_dir))


def demographic_flip_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the saved tree model's predictions change when only gender or race is changed."""
    return flip_test(
        TreeModel.load(spark, data_dir),
        inputs.load_repartitioned_cohort(spark, data_dir),
    )
