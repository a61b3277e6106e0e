"""Build the admission dataset from a directory of health records and write it to storage."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bounceback.concurrency import map_concurrently
from bounceback.definitions import KEY, LABEL, LOOK_BACK_DAYS, READMISSION_DAYS
from bounceback.functions.columns import any_of
from bounceback.functions.times import DAY, utc_year
from bounceback.operators.admissions import select_index_admissions
from bounceback.operators.dataset import (
    CLINICAL_COUNTS,
    outcome_aggregates,
    readmission_dataset,
)
from bounceback.sources import folders, schemas
from bounceback.sources.csv_files import read_csv, read_csv_output, write_csv
from bounceback.sources.records import PatientRecords, load_records
from bounceback.sources.reports import log
from bounceback.sources.scratch import materialize, materialize_if_large
from bounceback.sources.tables import overwrite_table

Year = int | None

# Spark's partition directory name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_dataset(spark: SparkSession, records_dir: str, output_path: str) -> dict:
    """Write the dataset as CSV sorted by admission time, overwriting any existing output.

    ``records_dir`` contains the five source tables as CSV or Parquet. The returned and logged
    totals (``encounters``, ``readmissions``, ``no_readmissions``, ``readmission_rate``) are
    observed during the write. Null admission times sort last.
    """
    # A global sort scans its input twice, first to sample the range partition boundaries.
    dataset = materialize_if_large(
        readmission_dataset(load_records(spark, records_dir))
    )
    observation = Observation()
    sorted_df = dataset.orderBy(F.asc_nulls_last("admit_time"), KEY)
    write_csv(sorted_df.observe(observation, *outcome_aggregates()), output_path)
    totals = observation.get
    log.info(
        "%s holds %d admissions; %d were readmitted (%.1f%%)",
        output_path,
        totals["encounters"],
        totals["readmissions"],
        100 * (totals["readmission_rate"] or 0),
    )
    return totals


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset written by ``build_dataset``."""
    return read_csv_output(spark, path, schemas.DATASET)


def import_dataset(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Import an externally produced admissions CSV into a typed table and return its rows."""
    return overwrite_table(read_csv(spark, csv_path, schemas.STUDY_COHORT), output_path)


def publish_by_year(
    spark: SparkSession,
    records_dir: str,
    output_dir: str,
    years: Collection[Year] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Write the dataset as Parquet partitioned by UTC admission year; return ``control_totals``.

    ``years`` selects the partitions to overwrite, all by default; a None entry selects admissions
    with a null time. Each partition is committed independently, and ``resume`` skips those already
    committed.
    """
    records = load_records(spark, records_dir)
    input_ranges = _get_input_ranges_by_year(records)
    if years is None:
        years = {*input_ranges, *_list_partition_years(spark, output_dir)} or {None}
    pending_years = [
        year
        for year in set(years)
        if not (
            resume
            and folders.is_committed(spark, _year_partition_path(output_dir, year))
        )
    ]
    if pending_years:
        dataset = materialize(
            _build_dataset_for_years(records, pending_years, input_ranges),
            partition_by="admit_year",
        )

        def write_partition(year: Year) -> None:
            partition_df = dataset.where(F.col("admit_year").eqNullSafe(year)).drop(
                "admit_year"
            )
            overwrite_table(partition_df, _year_partition_path(output_dir, year))

        map_concurrently(spark, write_partition, pending_years)
    return control_totals(read_published(spark, output_dir))


def read_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the partitions written by ``publish_by_year``, including the ``admit_year`` column."""
    return spark.read.schema(
        schemas.to_ddl({**schemas.DATASET, "admit_year": "int"})
    ).parquet(base_dir)


def control_totals(published: DataFrame) -> DataFrame:
    """Compute per-year control totals for reconciling two copies of the dataset."""
    return published.groupBy("admit_year").agg(
        F.count("*").alias("admissions"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum(LABEL).alias("readmissions"),
        F.sum("encounters_prior_year").alias("prior_encounters"),
        F.sum(sum(map(F.col, CLINICAL_COUNTS))).alias("clinical_rows"),
    )


def _year_partition_path(base_dir: str, year: Year) -> str:
    return f"{base_dir}/admit_year={_NULL_PARTITION if year is None else year}"


def _list_partition_years(spark: SparkSession, base_dir: str) -> list[Year]:
    names = folders.list_directory(spark, base_dir)
    values = [name.split("=")[1] for name in names if name.startswith("admit_year=")]
    return [None if value == _NULL_PARTITION else int(value) for value in values]


def _get_input_ranges_by_year(
    records: PatientRecords,
) -> dict[Year, tuple[int | None, int | None]]:
    """Return the range of encounter start times that each admission year's rows can depend on."""
    admit_micros = F.unix_micros("admit_time")
    discharge_micros = F.unix_micros("discharge_time")
    input_ranges = (
        select_index_admissions(records.encounters)
        .groupBy(utc_year("admit_time"))
        .agg(
            F.min(F.least(admit_micros - LOOK_BACK_DAYS * DAY, discharge_micros)),
            F.max(F.greatest(admit_micros, discharge_micros + READMISSION_DAYS * DAY)),
        )
    )
    return {
        year: (min_start, max_start)
        for year, min_start, max_start in input_ranges.collect()
    }


def _build_dataset_for_years(
    records: PatientRecords, years: Collection[Year], input_ranges: dict
) -> DataFrame:
    """Build the dataset rows for ``years``, using only the encounters that can affect them."""
    bounds = [
        bound
        for year in years
        for bound in input_ranges.get(year, ())
        if bound is not None
    ] or [0]
    start_time = F.col("start_time")
    in_range = start_time.between(
        *[F.timestamp_micros(F.lit(bound)) for bound in (min(bounds), max(bounds))]
    )
    encounters = records.encounters.where(
        in_range | start_time.isNull() if None in years else in_range
    )
    dataset = readmission_dataset(records._replace(encounters=encounters))
    with_year = dataset.withColumn("admit_year", utc_year("admit_time"))
    return with_year.where(
        any_of(F.col("admit_year").eqNullSafe(year) for year in years)
    )
