"""Data quality checks for source errors that silently drop admissions or skew labels and counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import ADMISSION_CLASSES
from bounceback.functions.columns import backticked
from bounceback.functions.numbers import zero_if_null
from bounceback.functions.times import utc_date
from bounceback.operators.admissions import is_admission
from bounceback.operators.reshape import union_all
from bounceback.operators.skew import salted_join
from bounceback.sources.records import PatientRecords
from bounceback.sources.tables import create_small_df

_CLINICAL_TABLES = ("conditions", "medications", "clinical_procedures")


def integrity_report(records: PatientRecords) -> DataFrame:
    """Return total and failed row counts per table and check, including checks with no failures."""
    return _check_encounters(records).unionByName(_check_clinical_rows(records))


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in aggregates.items()]


def _unpivot_checks(totals_df: DataFrame) -> DataFrame:
    checks_df = totals_df.unpivot(
        ["table_name", "n_rows"], None, "check_name", "n_failed"
    )
    count_cols = [zero_if_null(name).alias(name) for name in ("n_rows", "n_failed")]
    return checks_df.select("table_name", "check_name", *count_cols)


def _check_encounters(records: PatientRecords) -> DataFrame:
    patients_df = records.patients.selectExpr(
        "id AS patient", "birthdate", "true AS _known"
    )
    start = F.col("start_time")
    stop = F.col("stop_time")
    matches_normalized_class = F.lower(F.trim("encounterclass")).isin(
        *ADMISSION_CLASSES
    )
    aggregates = {
        "table_name": F.lit("encounters"),
        "n_rows": F.count("*"),
        "unknown_patient": F.count_if(F.col("_known").isNull()),
        "missing_time": F.count_if(start.isNull() | stop.isNull()),
        "reversed_time": F.count_if(stop < start),
        "before_birth": F.count_if(utc_date(start) < F.col("birthdate")),
        "misspelled_class": F.count_if(matches_normalized_class & ~is_admission()),
    }
    joined_df = salted_join(
        records.encounters, patients_df, ["patient"], spread=["id"], how="left"
    )
    return _unpivot_checks(joined_df.agg(*_alias_aggregates(aggregates)))


def _check_clinical_rows(records: PatientRecords) -> DataFrame:
    """Check all clinical tables in a single join, pre-aggregating by encounter and patient."""

    def count_duplicates(name: str) -> DataFrame:
        df = getattr(records, name)
        counts_df = df.groupBy(*map(backticked, df.columns)).agg(
            F.count("*").alias("_copies")
        )
        return counts_df.select(
            F.lit(name).alias("table_name"), "encounter", "patient", "_copies"
        )

    row_counts_df = (
        union_all(map(count_duplicates, _CLINICAL_TABLES))
        .groupBy("table_name", "encounter", "patient")
        .agg(F.sum("_copies").alias("n"), F.count("*").alias("n_distinct"))
    )
    encounters_df = records.encounters.selectExpr("id", "patient AS owner")
    encounter = F.col("encounter")
    encounter_patient = F.col("owner")
    n = F.col("n")
    # Null encounters would all hash to one partition, so shuffle them by patient to avoid skew.
    join_cond = (
        F.coalesce(encounter, F.col("patient")) == F.col("id")
    ) & encounter.isNotNull()
    aggregates = {
        "n_rows": F.sum(n),
        "missing_encounter": F.sum(F.when(encounter.isNull(), n)),
        "unknown_encounter": F.sum(
            F.when(encounter.isNotNull() & encounter_patient.isNull(), n)
        ),
        "other_patient": F.sum(F.when(F.col("patient") != encounter_patient, n)),
        "repeated_row": F.sum(n - F.col("n_distinct")),
    }
    totals_df = (
        row_counts_df.join(encounters_df, join_cond, "left")
        .groupBy("table_name")
        .agg(*_alias_aggregates(aggregates))
    )
    tables_df = create_small_df(
        totals_df.sparkSession, zip(_CLINICAL_TABLES), {"table_name": "string"}
    )
    return _unpivot_checks(tables_df.join(totals_df, "table_name", "left"))
