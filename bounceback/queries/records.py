"""Queries that ingest, update, validate and search the source records."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.operators import explore
from bounceback.operators.ingest import filter_by_folder
from bounceback.operators.integrity import integrity_report
from bounceback.plans.corrections import (
    read_active_encounters,
    merge_updates,
    get_or_create_encounter_table,
)
from bounceback.plans.dashboard import export_search
from bounceback.plans.ingest import load_encounters, load_with_inferred_schema
from bounceback.sources.records import PatientRecords
from bounceback.sources.scratch import new_scratch_path
from bounceback.sources.tables import read_existing_tables, read_all_columns, read_table

ENCOUNTER_SEARCH_PATTERN = "diabetes|inpatient"
RECORD_SEARCH_PATTERN = "diabet(es|ic)|ölvenmark|^2024-02-29"


def load_encounter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw encounter exports by header name, quarantining invalid lines with a reason."""
    lines = filter_by_folder(read_table(spark, data_dir, "export_lines"), "encounters")
    return load_encounters(lines, new_scratch_path(spark, "loaded"))


def infer_claims_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the raw claims exports and write them as a typed table."""
    lines = filter_by_folder(read_table(spark, data_dir, "export_lines"), "claims")
    return load_with_inferred_schema(lines, new_scratch_path(spark, "claims"))


def merge_encounter_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encounters table, merge updates, inserts and deletes, and return the result."""
    encounters = read_table(spark, data_dir, "encounters")
    table = get_or_create_encounter_table(
        encounters, new_scratch_path(spark, "encounters")
    )
    merge_updates(table, read_table(spark, data_dir, "encounter_updates"))
    return read_active_encounters(table).select(
        "id",
        "patient",
        "start_time",
        "stop_time",
        "encounterclass",
        "reasondescription",
        "total_claim_cost",
        "payer_coverage",
        "update_id",
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each existing source table."""
    return explore.table_profile(read_existing_tables(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and top value frequency of every source column."""
    return explore.profile_columns(read_existing_tables(spark, data_dir))


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues that silently drop admissions or distort labels and clinical counts."""
    report = integrity_report(
        PatientRecords(**read_existing_tables(spark, data_dir, PatientRecords._fields))
    )
    return report.select("table_name", "check_name", "n_rows", "n_failed")


def observation_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, mean and max of each measurement, ignoring non-numeric values."""
    return explore.summarize_observations(read_table(spark, data_dir, "observations"))


def search_and_export(
    spark: SparkSession,
    data_dir: str,
    table: str = "encounters",
    pattern: str = ENCOUNTER_SEARCH_PATTERN,
) -> DataFrame:
    """Export the first 500 rows of a table that match a pattern in any column."""
    df = read_all_columns(spark, data_dir, table)
    return export_search(df, table, pattern, new_scratch_path(spark, "search"))


def search_all_tables(
    spark: SparkSession, data_dir: str, pattern: str = RECORD_SEARCH_PATTERN
) -> DataFrame:
    """Count the rows that match a pattern in any column, per source table and patient."""
    return explore.count_matches_by_patient(
        read_existing_tables(spark, data_dir), pattern
    )
