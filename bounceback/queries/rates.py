"""Queries for readmission rates and costs by patient group, hospital and time period."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.operators import after_discharge, rates
from bounceback.operators.admissions import label_readmissions
from bounceback.operators.known_rates import compute_historical_rates
from bounceback.operators.patterns import mine_code_patterns
from bounceback.plans.dashboard import publish_overview
from bounceback.queries import inputs
from bounceback.sources.scratch import new_scratch_path
from bounceback.sources.tables import read_table


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row with cohort size, outcome counts, readmission rate and best ROC-AUC model."""
    return publish_overview(
        read_table(spark, data_dir, "patients"),
        read_table(spark, data_dir, "encounters"),
        inputs.cases(spark, data_dir),
        new_scratch_path(spark, "overview"),
    )


def readmission_rates_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate and median days to readmission per admission reason."""
    return rates.rates_by_reason(inputs.admissions(spark, data_dir))


def readmission_rates_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates over a cube of gender, race and age band, with all subtotals."""
    patients_df = read_table(spark, data_dir, "patients")
    return rates.rates_by_demographics(inputs.admissions(spark, data_dir), patients_df)


def monthly_readmission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate by discharge month, with a trailing 12-month rate."""
    return rates.monthly_trend(inputs.admissions(spark, data_dir))


def organization_readmission_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's observed-to-expected readmission ratio, adjusted for case mix."""
    patients_df = read_table(spark, data_dir, "patients")
    return rates.observed_expected_ratios(
        inputs.admissions(spark, data_dir), patients_df
    )


def readmission_cost_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cost of 30-day readmissions by payer and year."""
    return rates.cost_by_payer(inputs.admissions(spark, data_dir))


def readmission_incidence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative incidence of readmission over the 90 days after discharge.

    Death is a competing risk, and follow-up is right-censored at the end of the data.
    """
    encounters_df = read_table(spark, data_dir, "encounters")
    return after_discharge.incidence_curve(
        encounters_df, read_table(spark, data_dir, "patients")
    )


def readmission_rates_by_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission rates after day 7 with and without a first-week follow-up visit."""
    encounters_df = read_table(spark, data_dir, "encounters")
    return after_discharge.rates_by_follow_up(
        encounters_df, read_table(spark, data_dir, "patients")
    )


def clinical_code_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of conditions, medications and procedures, with readmission rates."""
    table_names = ("conditions", "medications", "clinical_procedures")
    clinical_dfs = {name: read_table(spark, data_dir, name) for name in table_names}
    return mine_code_patterns(
        label_readmissions(inputs.admissions(spark, data_dir)), clinical_dfs
    )


def known_rates_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time readmission rate features for each admission's reason and hospital."""
    return compute_historical_rates(inputs.admissions(spark, data_dir))


def readmission_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission counts and mean days to return by discharging and receiving hospital."""
    return after_discharge.readmission_flows(inputs.admissions(spark, data_dir))
