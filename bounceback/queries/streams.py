"""Backfills that replay stored tables through the streaming jobs in several micro-batches.

Each query returns its job's output table once the replay has finished.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bounceback.concurrency import map_concurrently
from bounceback.models.trees import TreeModel
from bounceback.operators.ingest import filter_by_folder
from bounceback.queries import inputs
from bounceback.sources.scratch import new_scratch_path, staging_folder
from bounceback.sources.tables import read_table
from bounceback.streaming import ingest, monitors, timelines
from bounceback.streaming.feeds import replay_files, replay_table
from bounceback.streaming.scoring import score_admission_stream
from bounceback.streaming.timelines import STAY_COLUMNS, VISIT_COLUMNS


@contextmanager
def _replay_as_stream(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> Iterator[DataFrame]:
    """Yield a table as a streaming DataFrame with the given columns (all by default)."""
    df = read_table(spark, data_dir, table)
    with staging_folder(spark) as landing_dir:
        yield replay_table(df.select(*columns) if columns else df, landing_dir)


def stream_encounter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each encounter CSV file exactly once on arrival and return the per-file audit log."""
    lines = filter_by_folder(read_table(spark, data_dir, "export_lines"), "encounters")
    with staging_folder(spark) as landing_dir:
        file_stream = replay_files(lines, landing_dir)
        return ingest.ingest_file_stream(file_stream, new_scratch_path(spark, "loaded"))


def stream_encounter_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply out-of-order CDC updates to the encounters table and return the outcome per id."""
    encounters = read_table(spark, data_dir, "encounters")
    output_dir = new_scratch_path(spark, "corrected")
    with _replay_as_stream(spark, data_dir, "encounter_updates") as updates:
        outcomes = ingest.apply_cdc_stream(updates, encounters, output_dir)
    visit_columns = ("patient", "start_time", "stop_time", "encounterclass")
    return outcomes.select("id", "outcome", "n_updates", "update_id", *visit_columns)


def stream_readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each admission's 30-day label, updating it on a readmission or late-arriving record."""
    with _replay_as_stream(spark, data_dir, "encounters", *STAY_COLUMNS) as encounters:
        return timelines.track_labels(encounters, new_scratch_path(spark, "labels"))


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each admission within 30 days of a discharge, referencing the prior stay."""
    with _replay_as_stream(
        spark, data_dir, "encounters", *STAY_COLUMNS, "organization"
    ) as encounters:
        return timelines.track_alerts(encounters, new_scratch_path(spark, "alerts"))


def stream_prior_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each admission's prior-year visit count, updating it as visits arrive."""
    with _replay_as_stream(spark, data_dir, "encounters", *VISIT_COLUMNS) as encounters:
        return timelines.track_prior_utilization(
            encounters, new_scratch_path(spark, "utilization")
        )


def stream_clinical_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conditions, medications and procedures per admission from their streams."""
    tables = ("conditions", "medications", "clinical_procedures")
    encounters = read_table(spark, data_dir, "encounters")
    with staging_folder(spark) as landing_dir:

        def create_stream(table: str) -> DataFrame:
            df = read_table(spark, data_dir, table).select("encounter")
            return replay_table(df, f"{landing_dir}/{table}")

        streams = map_concurrently(spark, create_stream, tables)
        return monitors.track_clinical_counts(
            *streams, encounters, new_scratch_path(spark, "counts")
        )


def stream_daily_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions, discharges and claim cost by day and class for a live dashboard."""
    columns = ("encounterclass", "start_time", "stop_time", "total_claim_cost")
    with _replay_as_stream(spark, data_dir, "encounters", *columns) as encounters:
        return monitors.track_daily_activity(
            encounters, new_scratch_path(spark, "activity")
        )


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming admissions with the saved tree model and queue the high-risk ones."""
    model = TreeModel.load(spark, data_dir)
    with _replay_as_stream(spark, data_dir, "study_cohort") as admissions:
        return score_admission_stream(
            admissions, model, new_scratch_path(spark, "scores")
        )


def stream_fairness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track false negative and false positive rates by deployed model, subgroup and month."""
    cohort = inputs.cohort(spark, data_dir)
    with _replay_as_stream(spark, data_dir, "risk_scores") as scores:
        return monitors.track_error_rates(
            scores, cohort, new_scratch_path(spark, "error-rates")
        )
