"""Evaluate the deployed models' logged scores against observed readmissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.times import utc_quarter
from bounceback.operators import (
    calibration,
    classification,
    ranking,
    scores,
    uncertainty,
)
from bounceback.plans.dashboard import publish_curves, publish_metrics
from bounceback.queries import inputs
from bounceback.sources.scratch import materialize_if_large, new_scratch_path
from bounceback.sources.tables import read_table, overwrite_table


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the score log with the cohort: count scored, missing, duplicate and unknown IDs."""
    score_log = read_table(spark, data_dir, "risk_scores")
    return scores.score_coverage(inputs.cohort(spark, data_dir), score_log)


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROC-AUC, average precision and accuracy per model, writing the first two as JSON."""
    metrics = publish_metrics(
        inputs.cases(spark, data_dir), new_scratch_path(spark, "metrics")
    )
    baseline = F.col("positive_rate").alias("baseline")
    return metrics.select(
        "model", "n", "positives", baseline, "roc_auc", "pr_auc", "accuracy"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's AUCs and signed gain over the logistic baseline on shared admissions."""
    return ranking.compare_with_baseline(inputs.load_scored_cohort(spark, data_dir))


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairwise ROC-AUC differences for significance on admissions scored by both models."""
    return uncertainty.auc_differences(inputs.load_scored_cohort(spark, data_dir))


def model_performance_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ranking metrics by admission quarter and encounter class."""
    group_cols = ["model", "encounter_class", "quarter_start"]
    cases = inputs.cases(spark, data_dir).where(F.col("admit_time").isNotNull())
    cases_with_quarter = cases.withColumn("quarter_start", utc_quarter("admit_time"))
    metrics = ranking.ranking_metrics(cases_with_quarter, group_cols)
    return metrics.select(
        *group_cols, "n", "positives", "mean_proba", "roc_auc", "pr_auc"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class precision, recall and F1 at 0.5, with accuracy and averages."""
    return classification.class_report(inputs.cases(spark, data_dir), ["model"])


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC and PR curves, also writing them as CSV with a preview."""
    return publish_curves(
        inputs.cases(spark, data_dir), new_scratch_path(spark, "curves")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false negatives and false positives at each threshold from 1% to 99%."""
    return classification.threshold_sweep(inputs.cases(spark, data_dir), ["model"])


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lift and cumulative share of readmissions captured by decile, highest risk first."""
    return ranking.decile_lift(inputs.cases(spark, data_dir), ["model"])


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed readmission rates."""
    return calibration.calibration_table(inputs.cases(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and apply an isotonic calibration of each model's scores."""
    outcome_counts = materialize_if_large(
        calibration.count_outcomes_by_score(inputs.cases(spark, data_dir))
    )
    calibration_steps = overwrite_table(
        calibration.fit_calibration(outcome_counts),
        new_scratch_path(spark, "calibration"),
    )
    return calibration.apply_calibration(outcome_counts, calibration_steps)
