"""The model-ready dataset: one row per admission, with features and the readmission label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import (
    ADMISSION_CLASSES,
    KEY,
    LABEL,
    LOOK_BACK_DAYS,
    READMISSION_DAYS,
)
from bounceback.functions.numbers import as_flag, ratio_or_null
from bounceback.functions.times import length_of_stay_days
from bounceback.operators.admissions import (
    attach_demographics,
    select_index_admissions,
    is_admission,
)
from bounceback.operators.reshape import union_all
from bounceback.operators.utilization import (
    days_after_discharge,
    days_before_admission,
    aggregate_history,
    total_between,
)
from bounceback.sources.records import PatientRecords
from bounceback.sources.schemas import DATASET

CLINICAL_COUNTS = ("n_conditions", "n_medications", "n_procedures")

# Maps each outcome's display label to its count column in the summary.
OUTCOME_COLUMNS = {
    "No readmission": "no_readmissions",
    "30-day readmission": "readmissions",
}


def clinical_counts(
    conditions: DataFrame, medications: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Count the rows of each clinical table per encounter, including duplicates."""
    return count_by_source(clinical_rows(conditions, medications, procedures))


def clinical_rows(
    conditions: DataFrame, medications: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Union the three clinical tables or streams into rows of encounter id and ``source``.

    The union lets them share one partial aggregation and one shuffle.
    """
    return union_all(
        table.select(F.col("encounter").alias(KEY), F.lit(source).alias("source"))
        for source, table in enumerate((conditions, medications, procedures))
    )


def count_by_source(clinical_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``clinical_rows`` into one count per source for each encounter."""
    counts = [
        F.count_if(F.col("source") == source).alias(name)
        for source, name in enumerate(CLINICAL_COUNTS)
    ]
    return clinical_df.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*counts)


def readmission_dataset(
    records: PatientRecords,
    extra: Sequence[str] = (),
    classes: Sequence[str] = ADMISSION_CLASSES,
    days: int = READMISSION_DAYS,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Build one row per admission of a known patient, with the columns of ``schemas.DATASET``.

    ``extra`` lists additional encounter columns to keep. Patient and encounter ids must be unique.

    The look-back and the label share one shuffle of narrow rows by patient: a stay was followed by
    a readmission if the last admission up to its horizon began after its discharge. Free-text
    columns are shuffled only in the joins.
    """
    history = aggregate_history(
        records.encounters,
        moments={
            "look_back": days_before_admission(look_back_days),
            "arrival": days_before_admission(0),
            "horizon": days_after_discharge(days),
        },
        measures={
            "visits": (F.sum, F.lit(1)),
            "last_admission": (
                F.max,
                F.when(is_admission(classes), F.col("start_time")),
            ),
        },
        classes=classes,
    )
    admissions = select_index_admissions(records.encounters, classes)
    counts = clinical_counts(
        records.conditions, records.medications, records.clinical_procedures
    )
    derived_columns = {
        "length_of_stay_days": length_of_stay_days("admit_time", "discharge_time"),
        "encounters_prior_year": total_between("visits", "look_back", "arrival"),
        LABEL: as_flag(
            F.col("last_admission_before_horizon") > F.col("discharge_time")
        ),
    }
    return (
        attach_demographics(admissions, records.patients, history.hot_patients)
        .join(history.rows, KEY)
        .join(counts, KEY, "left")
        .fillna(0, list(CLINICAL_COUNTS))
        .withColumns(derived_columns)
        .select(*DATASET, *extra)
    )


def outcome_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarise labelled admissions."""
    readmissions = F.count_if(F.col(LABEL) == 1)
    return [
        F.count("*").alias("encounters"),
        readmissions.alias("readmissions"),
        F.count_if(F.col(LABEL) == 0).alias("no_readmissions"),
        ratio_or_null(readmissions, F.count("*")).alias("readmission_rate"),
    ]


def cohort_summary(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the admission count, the count per outcome and the readmission rate."""
    return labelled_df.agg(*outcome_aggregates())


def outcome_distribution(summary: DataFrame) -> DataFrame:
    """Unpivot a ``cohort_summary`` to one row per outcome, including outcomes with a zero count."""
    outcomes = [
        F.struct(
            F.lit(outcome).alias("outcome"), F.col(count_column).alias("encounters")
        )
        for outcome, count_column in OUTCOME_COLUMNS.items()
    ]
    return summary.select(F.inline(F.array(*outcomes)))
