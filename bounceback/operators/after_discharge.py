"""Post-discharge analysis: readmission incidence, follow-up care and flows between hospitals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bounceback.definitions import FOLLOW_UP_CLASSES, KEY, LABEL, READMISSION_DAYS
from bounceback.functions.numbers import as_flag, floor_div
from bounceback.functions.times import DAY, micros_between, shift_days, utc_date
from bounceback.operators.admissions import (
    select_index_admissions,
    is_admission,
    label_readmissions,
    labelled_with_demographics,
)
from bounceback.operators.skew import salted_join
from bounceback.operators.utilization import (
    days_after_discharge,
    aggregate_history,
    total_between,
)


def incidence_curve(
    encounters: DataFrame, patients: DataFrame, days: int = 90
) -> DataFrame:
    """Compute the daily cumulative incidence of readmission for each encounter class.

    A crude rate treats right-censored patients as never readmitted. This uses the Aalen-Johansen
    estimator, in which each discharge is at risk for the whole days it can be observed. Follow-up
    ends at the earliest of readmission, death and censoring, with same-day ties resolved in that
    order. Days with no readmissions or deaths are omitted.
    """
    stays_df = labelled_with_demographics(
        select_index_admissions(encounters), patients, days
    )
    end_of_data = encounters.select(F.max("start_time")).scalar()
    censoring_day = F.least(
        floor_div(micros_between("discharge_time", end_of_data), DAY), F.lit(days)
    )
    readmission_day = -floor_div(
        micros_between("next_admit_time", "discharge_time"), DAY
    )
    days_to_death = F.date_diff("deathdate", utc_date("discharge_time"))
    death_day = F.when(days_to_death < 1, 1).otherwise(days_to_death)
    is_readmitted = readmission_day.eqNullSafe(F.col("day"))
    daily_counts_df = (
        stays_df.where(F.col("discharge_time").isNotNull())
        .withColumn(
            "day", F.least(readmission_day, death_day, censoring_day).cast("int")
        )
        .where("day >= 1")
        .groupBy("encounter_class", "day")
        .agg(
            F.count("*").alias("exits"),
            F.count_if(is_readmitted).alias("readmissions"),
            F.count_if(~is_readmitted & (death_day == F.col("day"))).alias("deaths"),
        )
    )
    class_window = Window.partitionBy("encounter_class")
    at_risk = F.col("at_risk")
    running_window = class_window.orderBy("day")
    daily_survival = 1 - (F.col("readmissions") + F.col("deaths")) / at_risk
    prior_survival = F.product(daily_survival).over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_counts_df.withColumn(
            "at_risk", F.sum("exits").over(class_window.orderBy(F.desc("day")))
        )
        .withColumn(
            "returning",
            F.coalesce(prior_survival, F.lit(1)) * F.col("readmissions") / at_risk,
        )
        .withColumn("cumulative_rate", F.sum("returning").over(running_window))
        .where("readmissions + deaths > 0")
        .select(
            "encounter_class",
            "day",
            "at_risk",
            "readmissions",
            "deaths",
            "cumulative_rate",
        )
    )


def rates_by_follow_up(
    encounters: DataFrame,
    patients: DataFrame,
    visit_days: int = 7,
    days: int = READMISSION_DAYS,
) -> DataFrame:
    """Compute readmission rates per encounter class, with and without an early follow-up visit.

    This is a landmark analysis of known patients who are alive and not yet readmitted after
    ``visit_days``. The others had less time for a visit and would bias its estimated effect. Stays
    whose horizon is later than the last encounter in the data are also excluded, since their
    outcome is censored.
    """
    day_offsets = {"discharge": 0, "landmark": visit_days, "horizon": days}
    history = aggregate_history(
        encounters,
        {name: days_after_discharge(offset) for name, offset in day_offsets.items()},
        measures={
            "follow_ups": (
                F.sum,
                as_flag(F.col("encounterclass").isin(*FOLLOW_UP_CLASSES)),
            ),
            "admissions": (F.sum, as_flag(is_admission())),
        },
        keep=["patient", "encounterclass", "stop_time"],
    )
    death_dates_df = patients.select(F.col("id").alias("patient"), "deathdate")
    end_of_data = encounters.select(F.max("start_time")).scalar()
    is_uncensored = shift_days("stop_time", days) <= end_of_data
    died_by_landmark = F.col("deathdate") <= utc_date(
        shift_days("stop_time", visit_days)
    )
    no_early_readmission = total_between("admissions", "discharge", "landmark") == 0
    had_follow_up = total_between("follow_ups", "discharge", "landmark") > 0
    readmitted = as_flag(total_between("admissions", "landmark", "horizon") > 0)
    return (
        salted_join(
            history.rows,
            death_dates_df,
            ["patient"],
            [KEY],
            hot_keys=history.hot_patients,
        )
        .where(
            is_uncensored & no_early_readmission & ~died_by_landmark.eqNullSafe(True)
        )
        .groupBy(
            F.col("encounterclass").alias("encounter_class"),
            had_follow_up.alias("had_follow_up"),
        )
        .agg(
            F.count("*").alias("discharges"),
            F.sum(readmitted).alias("readmissions"),
            F.avg(readmitted).alias("readmission_rate"),
        )
    )


def readmission_flows(admissions: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Count readmissions by discharging and readmitting hospital, treating null as its own group.

    This includes readmissions to other hospitals, which a hospital's own records do not show.
    """
    gap_days = micros_between("discharge_time", "next_admit_time") / DAY
    return (
        label_readmissions(admissions, days, details=[KEY, "organization"])
        .where(F.col(LABEL) == 1)
        .groupBy("organization", F.col("next_organization").alias("returned_to"))
        .agg(
            F.count("*").alias("readmissions"),
            F.avg(gap_days).alias("mean_days_to_return"),
        )
    )
