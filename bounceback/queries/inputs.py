"""Shared loaders for the input DataFrames that queries read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.operators.admissions import select_index_admissions
from bounceback.operators.scores import logged_cases, scored_admissions
from bounceback.sources.sizing import repartition_for_parallelism
from bounceback.sources.tables import read_table


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inpatient and emergency encounters."""
    return select_index_admissions(read_table(spark, data_dir, "encounters"))


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the study cohort: admissions with the features and labels used by the model jobs."""
    return read_table(spark, data_dir, "study_cohort")


def load_repartitioned_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort and repartition it to parallelize expensive per-row computation."""
    return repartition_for_parallelism(cohort(spark, data_dir))


def load_scored_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled cohort rows joined with the scores logged by the deployed models."""
    return scored_admissions(
        cohort(spark, data_dir), read_table(spark, data_dir, "risk_scores")
    )


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per labelled admission and deployed model that logged a score for it."""
    return logged_cases(
        cohort(spark, data_dir), read_table(spark, data_dir, "risk_scores")
    )
