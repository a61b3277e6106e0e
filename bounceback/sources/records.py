"""Read and export the five health record tables used to build the admission dataset."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bounceback.concurrency import map_concurrently
from bounceback.sources import folders, schemas
from bounceback.sources.csv_files import read_csv, write_csv
from bounceback.sources.scratch import materialize_if_large
from bounceback.sources.tables import read_all_columns, read_table

# Columns the dataset requires from each table, in ``PatientRecords`` field order.
_REQUIRED_COLUMNS = {
    "patients": {
        name: dtype for name, dtype in schemas.PATIENTS.items() if name != "deathdate"
    },
    "encounters": schemas.ENCOUNTER_BASE_COLUMNS,
    "conditions": {"encounter": "string"},
    "medications": {"encounter": "string"},
    "clinical_procedures": {"encounter": "string"},
}
_FILE_NAME_ALIASES = {"clinical_procedures": "procedures"}


class PatientRecords(NamedTuple):
    """Patients, their encounters, and each encounter's conditions, medications and procedures."""

    patients: DataFrame
    encounters: DataFrame
    conditions: DataFrame
    medications: DataFrame
    clinical_procedures: DataFrame

    def create_views(self) -> None:
        """Register each table as a temporary view named after its field."""
        for name, df in self._asdict().items():
            df.createOrReplaceTempView(name)


def read_records(spark: SparkSession, folder: str) -> PatientRecords:
    """Read patient records from a directory of Parquet tables."""
    return PatientRecords(
        *[read_table(spark, folder, name) for name in PatientRecords._fields]
    )


def read_csv_records(spark: SparkSession, folder: str) -> PatientRecords:
    """Read patient records from ``<table>.csv`` files with standard or raw export headers.

    Jobs scan encounters more than once, so a large encounters table is materialized up front.
    """

    def read_csv_table(name: str) -> DataFrame:
        paths = [
            f"{folder}/{stem}.csv"
            for stem in (name, _FILE_NAME_ALIASES.get(name, name))
        ]
        path = next((path for path in paths if folders.exists(spark, path)), paths[0])
        return read_csv(spark, path, _REQUIRED_COLUMNS[name], schemas.ENCOUNTER_HEADERS)

    records = PatientRecords(
        *map_concurrently(spark, read_csv_table, PatientRecords._fields)
    )
    return records._replace(encounters=materialize_if_large(records.encounters))


def load_records(spark: SparkSession, folder: str) -> PatientRecords:
    """Read patient records, detecting whether the directory contains Parquet or CSV."""
    is_parquet = "encounters.parquet" in folders.list_directory(spark, folder)
    return (read_records if is_parquet else read_csv_records)(spark, folder)


def export_records(spark: SparkSession, folder: str, csv_folder: str) -> None:
    """Export all columns of the five Parquet tables to ``<table>.csv``."""

    def export_table(name: str) -> None:
        write_csv(read_all_columns(spark, folder, name), f"{csv_folder}/{name}.csv")

    map_concurrently(spark, export_table, PatientRecords._fields)
