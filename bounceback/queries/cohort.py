"""Cohort queries: admission labels, patient history and care episodes."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.operators import admissions, dataset, episodes, history, utilization
from bounceback.plans.corrections import refresh_dataset, get_or_create_dataset_table
from bounceback.plans.dataset import build_dataset, publish_by_year, read_dataset
from bounceback.queries import inputs
from bounceback.sources.records import export_records, read_records
from bounceback.sources.scratch import new_scratch_path, staging_folder
from bounceback.sources.tables import read_table


def admission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feature row per admission from the Parquet tables, without writing output."""
    return dataset.readmission_dataset(read_records(spark, data_dir))


def readmission_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``admission_features`` rows from five CSV exports as one CSV in admission order."""
    output_path = new_scratch_path(spark, "dataset")
    with staging_folder(spark) as export_dir:
        export_records(spark, data_dir, export_dir)
        build_dataset(spark, export_dir, output_path)
    return read_dataset(spark, output_path)


def publish_dataset_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset partitioned by admission year and return the output's control totals."""
    return publish_by_year(spark, data_dir, new_scratch_path(spark, "dataset-by-year"))


def refresh_readmission_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset, apply the encounter corrections and return the changed rows."""
    records = read_records(spark, data_dir)
    table = get_or_create_dataset_table(records, new_scratch_path(spark, "dataset"))
    return refresh_dataset(
        table, records, read_table(spark, data_dir, "encounter_updates")
    )


def readmission_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next admission after each discharge, with 7-, 30- and 90-day labels."""
    return admissions.readmission_horizons(inputs.admissions(spark, data_dir))


def label_follow_up_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish confirmed negative labels from those due to an open stay, death or censoring."""
    encounters = read_table(spark, data_dir, "encounters")
    return admissions.follow_up_status(
        encounters, read_table(spark, data_dir, "patients")
    )


def prior_utilization_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits in the 30, 90 and 365 days before each admission, with acute visits and cost."""
    return utilization.utilization_windows(read_table(spark, data_dir, "encounters"))


def active_history_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct conditions and medications already active at each admission."""
    return history.count_active_history(
        inputs.admissions(spark, data_dir),
        read_table(spark, data_dir, "conditions"),
        read_table(spark, data_dir, "medications"),
    )


def latest_observations_at_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each vital sign and test in the year up to each discharge."""
    observations = read_table(spark, data_dir, "observations")
    return history.get_latest_observations(
        inputs.admissions(spark, data_dir), observations
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transfers and overlapping stays into episodes, with episode-level readmission labels."""
    return episodes.build_care_episodes(inputs.admissions(spark, data_dir))


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each admission's run of 30-day readmissions ends, and how long it is."""
    return episodes.build_readmission_chains(inputs.admissions(spark, data_dir))
