"""Readmission rates and costs by reason, demographic group, month, hospital and payer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.definitions import LABEL
from bounceback.functions.demographics import age_band
from bounceback.functions.numbers import (
    ratio_or_null,
    to_cents,
    sum_cents_as_amount,
    zero_if_null,
)
from bounceback.functions.times import (
    DAY,
    micros_between,
    utc_date,
    utc_month,
    utc_year,
)
from bounceback.operators.admissions import label_readmissions, flag_return_admissions
from bounceback.operators.quantiles import compute_medians
from bounceback.operators.reshape import join_null_safe
from bounceback.sources.scratch import materialize_if_large


def _count_aggregates() -> list[Column]:
    return [F.count("*").alias("admissions"), F.sum(LABEL).alias("readmissions")]


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("admissions", "readmissions")]


def _readmission_rate() -> Column:
    return ratio_or_null("readmissions", "admissions").alias("readmission_rate")


def tallies_by_patient(
    admissions: DataFrame, patients: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``admissions`` and ``readmissions`` per known patient and UTC year, with ``age_band``.

    Aggregating before the join prevents skew from the placeholder patient.
    """
    return (
        label_readmissions(admissions)
        .groupBy("patient_id", utc_year("admit_time").alias("admit_year"), *by)
        .agg(*_count_aggregates())
        .join(patients.withColumnRenamed("id", "patient_id"), "patient_id")
        .withColumn("age_band", age_band(F.col("admit_year") - F.year("birthdate")))
    )


def overall_rate(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute the dataset's ``cohort_summary`` without building the dataset."""
    totals_df = (
        tallies_by_patient(admissions, patients).agg(*_summed_counts()).fillna(0)
    )
    return totals_df.select(
        F.col("admissions").alias("encounters"),
        "readmissions",
        (F.col("admissions") - F.col("readmissions")).alias("no_readmissions"),
        _readmission_rate(),
    )


def rates_by_reason(admissions: DataFrame) -> DataFrame:
    """Compute the rate and median days to readmission per exact admit reason, including null."""
    gap_days = F.when(
        F.col(LABEL) == 1, micros_between("discharge_time", "next_admit_time") / DAY
    )
    outcomes_df = materialize_if_large(
        label_readmissions(admissions).select(
            "admit_reason", "patient_id", LABEL, gap_days.alias("gap")
        )
    )
    totals_df = outcomes_df.groupBy("admit_reason").agg(
        *_count_aggregates(), F.count_distinct("patient_id").alias("patients")
    )
    median_gaps_df = compute_medians(outcomes_df, ["admit_reason"], "gap")
    return join_null_safe(totals_df, median_gaps_df, ["admit_reason"], "left").select(
        "admit_reason",
        "admissions",
        "patients",
        "readmissions",
        _readmission_rate(),
        F.col("median").alias("median_days_to_return"),
    )


def rates_by_demographics(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute rates for every combination of gender, race and age band, with all subtotals.

    ``rolled_up`` is the grouping id bitmask (gender 4, race 2, age band 1), which distinguishes a
    subtotal from a group whose value is null. Only age band can vary within a patient, so flagging
    each patient's first band gives exact distinct counts without passing ids through the cube.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("age_band")
    patient_bands_df = (
        tallies_by_patient(admissions, patients)
        .groupBy("patient_id", "gender", "race", "age_band")
        .agg(*_summed_counts())
        .withColumn("is_first_band", F.row_number().over(patient_window) == 1)
    )
    is_age_rollup = F.grouping("age_band") == 1
    patient_count = F.when(is_age_rollup, F.count_if("is_first_band")).otherwise(
        F.count("*")
    )
    group_cols = ("gender", "race", "age_band")
    return (
        patient_bands_df.cube(*group_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            patient_count.alias("patients"),
            *_summed_counts(),
        )
        .select(
            "rolled_up",
            *group_cols,
            "admissions",
            "patients",
            "readmissions",
            _readmission_rate(),
        )
    )


def monthly_trend(admissions: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute the monthly and trailing rates by UTC discharge month, including empty months."""
    monthly_df = materialize_if_large(
        label_readmissions(admissions)
        .groupBy(utc_month("discharge_time").alias("month"))
        .agg(*_count_aggregates())
        .dropna(subset="month")
    )
    month_range = F.sequence(
        F.min("month"), F.max("month"), F.make_ym_interval(months=F.lit(1))
    )
    calendar_df = monthly_df.agg(month_range.alias("span")).select(
        F.explode("span").alias("discharge_month")
    )
    is_current_month = F.col("lag") == 0
    trailing_df = (
        monthly_df.withColumn("lag", F.explode(F.lit(list(range(trailing_months)))))
        .groupBy(F.add_months("month", "lag").alias("discharge_month"))
        .agg(
            F.sum(F.when(is_current_month, F.col("admissions"))).alias("admissions"),
            F.sum(F.when(is_current_month, F.col("readmissions"))).alias(
                "readmissions"
            ),
            (F.sum("readmissions") / F.sum("admissions")).alias("trailing_rate"),
        )
    )
    return calendar_df.join(trailing_df, "discharge_month", "left").select(
        "discharge_month",
        zero_if_null("admissions").alias("discharges"),
        zero_if_null("readmissions").alias("readmissions"),
        _readmission_rate(),
        "trailing_rate",
    )


def observed_expected_ratios(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Compare each hospital's readmissions to those expected from its class, gender and age mix."""
    hospital_strata_df = materialize_if_large(
        tallies_by_patient(admissions, patients, ["organization", "encounter_class"])
        .groupBy(
            "organization",
            F.struct("encounter_class", "gender", "age_band").alias("stratum"),
        )
        .agg(*_summed_counts())
    )
    stratum_rates_df = (
        hospital_strata_df.groupBy("stratum")
        .agg(*_summed_counts())
        .select("stratum", _readmission_rate())
    )
    return (
        hospital_strata_df.join(stratum_rates_df, "stratum")
        .groupBy("organization")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.sum("readmissions").alias("observed"),
            F.sum(F.col("admissions") * F.col("readmission_rate")).alias("expected"),
        )
        .withColumn("ratio", ratio_or_null("observed", "expected"))
    )


def cost_by_payer(admissions: DataFrame) -> DataFrame:
    """Sum the cost of all stays and of return stays per payer and UTC admission year."""

    def sum_for_return_stays(amount_col: str) -> Column:
        return sum_cents_as_amount(F.when(F.col("is_return"), to_cents(amount_col)))

    return (
        flag_return_admissions(admissions)
        .dropna(subset="admit_time")
        .groupBy("payer", utc_year("admit_time").alias("admit_year"))
        .agg(
            F.count("*").alias("admissions"),
            F.count_if("is_return").alias("return_stays"),
            sum_cents_as_amount(to_cents("total_claim_cost")).alias("total_cost"),
            sum_for_return_stays("total_claim_cost").alias("return_cost"),
            sum_for_return_stays("payer_coverage").alias("return_coverage"),
        )
    )


def daily_activity(admissions: DataFrame) -> DataFrame:
    """Total admissions, discharges and admission cost per UTC day and class. Supports streaming."""
    events = F.array(
        F.struct(
            utc_date("admit_time").alias("activity_date"), F.lit(True).alias("arrives")
        ),
        F.struct(
            utc_date("discharge_time").alias("activity_date"),
            F.lit(False).alias("arrives"),
        ),
    )
    is_admit_event = F.col("arrives")
    return (
        admissions.select("encounter_class", "total_claim_cost", F.inline(events))
        .dropna(subset="activity_date")
        .groupBy("activity_date", "encounter_class")
        .agg(
            F.count_if(is_admit_event).alias("admissions"),
            F.count_if(~is_admit_event).alias("discharges"),
            sum_cents_as_amount(
                F.when(is_admit_event, to_cents("total_claim_cost"))
            ).alias("claim_cost"),
        )
    )
