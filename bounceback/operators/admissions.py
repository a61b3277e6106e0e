"""Select and label admissions, and link each one to the patient's previous and next stays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import ADMISSION_CLASSES, KEY, LABEL, READMISSION_DAYS
from bounceback.functions.columns import ColumnOrName
from bounceback.functions.numbers import as_flag
from bounceback.functions.times import (
    DAY,
    MICROS_PER_HOUR,
    age_at,
    micros_between,
    shift_days,
    utc_date,
)
from bounceback.operators.asof import asof_join
from bounceback.operators.ordered import OrderedGroups, after
from bounceback.operators.skew import HotKeys, salted_join

_ADMISSION_COLUMN_MAP = {
    "id": KEY,
    "patient": "patient_id",
    "start_time": "admit_time",
    "stop_time": "discharge_time",
    "encounterclass": "encounter_class",
    "reasondescription": "admit_reason",
}


def is_admission(classes: Sequence[str] = ADMISSION_CLASSES) -> Column:
    """Return whether the encounter class exactly matches one of ``classes``."""
    return F.col("encounterclass").isin(*classes)


def select_index_admissions(
    encounters: DataFrame, classes: Sequence[str] = ADMISSION_CLASSES
) -> DataFrame:
    """Filter encounters to admissions and rename their columns to the study's schema."""
    return encounters.where(is_admission(classes)).withColumnsRenamed(
        _ADMISSION_COLUMN_MAP
    )


def attach_demographics(
    admissions: DataFrame, patients: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add patient columns and ``age_at_admit``, dropping admissions with no matching patient.

    The patients table grows with the data, so this uses ``salted_join``. See that function for
    ``hot_keys``.
    """
    demographics_df = patients.withColumnsRenamed(
        {"id": "patient_id", "marital": "marital_status"}
    )
    joined_df = salted_join(
        admissions, demographics_df, ["patient_id"], spread=[KEY], hot_keys=hot_keys
    )
    return joined_df.withColumn("age_at_admit", age_at("birthdate", "admit_time"))


def within_days(start: ColumnOrName, stop: ColumnOrName, days: int) -> Column:
    """Return whether ``stop`` is at most ``days`` days after ``start``; null if either is null."""
    return micros_between(start, stop) <= days * DAY


def add_next_admission(admissions: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Add ``next_admit_time``, the patient's first admission time strictly after discharge.

    Each of that admission's ``details`` columns is added as ``next_<name>``, and ties are broken by
    their smallest values. Unlike ``lead``, this skips nested stays and transfers at the exact
    discharge time. A stay that ends before it starts may match itself.
    """
    return asof_join(
        admissions,
        by=["patient_id"],
        row_at=F.unix_micros("discharge_time"),
        event_at=F.unix_micros("admit_time"),
        take={f"next_{name}": name for name in ("admit_time", *details)},
        forward=True,
        strict=True,
        spread=[KEY],
    )


def label_readmissions(
    admissions: DataFrame, days: int = READMISSION_DAYS, details: Sequence[str] = ()
) -> DataFrame:
    """Add the next admission and a label that is 1 if it falls in (discharge, discharge + days]."""
    is_readmitted = within_days("discharge_time", "next_admit_time", days)
    return add_next_admission(admissions, details).withColumn(
        LABEL, as_flag(is_readmitted)
    )


def labelled_with_demographics(
    admissions: DataFrame, patients: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Apply ``label_readmissions``, then ``attach_demographics``."""
    hot_patients = HotKeys.of(admissions, ["patient_id"])
    return attach_demographics(
        label_readmissions(admissions, days), patients, hot_patients
    )


def readmission_horizons(
    admissions: DataFrame, days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Return each admission's next admission, the gap in days, and one label per horizon."""
    gap_micros = micros_between("discharge_time", "next_admit_time")
    return add_next_admission(admissions, [KEY]).select(
        KEY,
        "next_encounter_id",
        (gap_micros / DAY).alias("days_to_next"),
        *[
            as_flag(gap_micros <= horizon * DAY).alias(f"readmitted_{horizon}d")
            for horizon in days
        ],
    )


def flag_return_admissions(
    admissions: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Add ``is_return``: whether the patient was discharged within ``days`` before admission."""
    joined_df = asof_join(
        admissions,
        by=["patient_id"],
        row_at=F.unix_micros("admit_time"),
        event_at=F.unix_micros("discharge_time"),
        take={"_last_discharge": "discharge_time"},
        strict=True,
        spread=[KEY],
    )
    is_return = F.coalesce(
        within_days("_last_discharge", "admit_time", days), F.lit(False)
    )
    return joined_df.withColumn("is_return", is_return).drop("_last_discharge")


def add_previous_stay(admissions: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Add ``previous``, the patient's latest *other* stay that ended strictly before admission.

    The struct holds that stay's ``encounter_id`` (the smallest on ties), ``discharge_time`` and
    ``details``. A stay that ends before it starts can match its own discharge, so each discharge
    also carries the preceding one as a fallback.
    """
    is_admit_event = F.col("_is_arrival")
    reverse_time = F.col("_ago")
    event_time = F.when(is_admit_event, F.col("admit_time")).otherwise(
        F.col("discharge_time")
    )
    events_df = (
        admissions.withColumn("_is_arrival", F.explode(F.lit([False, True])))
        .withColumn("_ago", -F.unix_micros(event_time))
        .where(is_admit_event | reverse_time.isNotNull())
    )
    stay = F.struct(KEY, "discharge_time", *details).alias("stay")
    matched_df = (
        OrderedGroups.of(events_df, ["patient_id"], ["_ago", "_is_arrival", KEY])
        .with_columns(
            _behind=after(F.min, F.when(~is_admit_event, F.struct(reverse_time, stay)))
        )
        .with_columns(
            _nearest=after(
                F.min, F.when(~is_admit_event, F.struct(reverse_time, stay, "_behind"))
            )
        )
        .rows()
    )
    is_self_match = F.col(f"_nearest.stay.{KEY}") == F.col(KEY)
    previous_stay = F.when(is_self_match, F.col("_nearest._behind.stay")).otherwise(
        F.col("_nearest.stay")
    )
    return matched_df.where(is_admit_event).select(
        *admissions.columns,
        F.when(reverse_time.isNotNull(), previous_stay).alias("previous"),
    )


def readmission_alerts(
    admissions: DataFrame, days: int = READMISSION_DAYS, details: Sequence[str] = ()
) -> DataFrame:
    """Return admissions within ``days`` of a previous stay's discharge, with that stay's details."""
    with_previous_df = add_previous_stay(admissions, ["organization", *details])
    gap_micros = micros_between("previous.discharge_time", "admit_time")
    return with_previous_df.where(gap_micros <= days * DAY).withColumns(
        {
            "previous_encounter_id": F.col(f"previous.{KEY}"),
            "hours_since_discharge": gap_micros / MICROS_PER_HOUR,
            "same_organization": F.col("organization")
            == F.col("previous.organization"),
        }
    )


def follow_up_status(
    encounters: DataFrame, patients: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return the follow-up status that explains the label of each admission of a known patient.

    Only ``not_readmitted`` is a reliable negative. ``open`` stays have no discharge yet, patients
    who ``died`` by the horizon could not be readmitted, and ``censored`` stays have a horizon later
    than the last encounter in the data.
    """
    labelled_df = labelled_with_demographics(
        select_index_admissions(encounters), patients, days
    )
    end_of_data = encounters.select(F.max("start_time")).scalar()
    horizon = shift_days("discharge_time", days)
    status = (
        F.when(F.col(LABEL) == 1, "readmitted")
        .when(F.col("discharge_time").isNull(), "open")
        .when(F.col("deathdate") <= utc_date(horizon), "died")
        .when(horizon > end_of_data, "censored")
        .otherwise("not_readmitted")
    )
    return labelled_df.select(KEY, status.alias("status"))
