"""Incrementally update labels, alerts and look-back counts from out-of-order encounters.

A late record can affect arbitrarily old admissions, and a patient's history can be too large for a
single state store row. History is therefore stored in a ``LookupTable`` keyed by patient and
period. Each micro-batch is unioned with the stored visits in its surrounding time window, the batch
operators run on the result, and only admissions affected by a new record are upserted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL, LOOK_BACK_DAYS, READMISSION_DAYS
from bounceback.functions.numbers import as_flag, floor_div
from bounceback.functions.times import DAY
from bounceback.operators.admissions import (
    select_index_admissions,
    is_admission,
    label_readmissions,
    readmission_alerts,
)
from bounceback.operators.utilization import look_back
from bounceback.sources.keyed_table import KeyedTable
from bounceback.sources.scratch import staged
from bounceback.streaming.lookup import LookupTable
from bounceback.streaming.sinks import run_foreach_batch

# Encounter columns required by these jobs. Alerts also require ``organization``.
VISIT_COLUMNS = ("id", "patient", "encounterclass", "start_time")
STAY_COLUMNS = (*VISIT_COLUMNS, "stop_time")

# Visits are partitioned by start period. Those longer than one period use a sentinel value.
_PARTITION_PERIOD = 30 * DAY
_LONG_STAY_PERIOD = -(1 << 31)

_ID_COLUMNS = {KEY: "string", "patient_id": "string"}
_OUTPUT_SCHEMAS = {
    "labels": {**_ID_COLUMNS, "discharge_time": "timestamp", LABEL: "int"},
    "alerts": {
        **_ID_COLUMNS,
        "previous_encounter_id": "string",
        "hours_since_discharge": "double",
        "same_organization": "boolean",
    },
    "counts": {**_ID_COLUMNS, "encounters_prior_year": "bigint"},
}


def track_labels(
    encounters: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update labels, even if a readmission arrives before its index admission."""

    def compute_updates(stays: DataFrame) -> DataFrame:
        labelled_df = label_readmissions(
            select_index_admissions(stays), details=["is_new"]
        )
        return labelled_df.where(
            F.col("is_new") | ((F.col(LABEL) == 1) & F.col("next_is_new"))
        )

    stays = _select_admissions(encounters.select(*STAY_COLUMNS))
    return _run_incremental_updates(
        stays, compute_updates, READMISSION_DAYS, output_dir, "labels", every
    )


def track_alerts(
    encounters: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update ``readmission_alerts``. Late data may amend but never retract alerts."""

    def compute_updates(stays: DataFrame) -> DataFrame:
        alerts = readmission_alerts(select_index_admissions(stays), details=["is_new"])
        return alerts.where(F.col("is_new") | F.col("previous.is_new"))

    stays = _select_admissions(encounters.select(*STAY_COLUMNS, "organization"))
    return _run_incremental_updates(
        stays, compute_updates, READMISSION_DAYS, output_dir, "alerts", every
    )


def track_prior_utilization(
    encounters: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update ``encounters_prior_year`` per admission, including for late visits."""
    renames = {
        "patient": "patient_id",
        f"visits_{LOOK_BACK_DAYS}d": "encounters_prior_year",
    }

    def compute_updates(visits: DataFrame) -> DataFrame:
        measures = {"visits": F.lit(1), "new_visits": as_flag(F.col("is_new"))}
        counts_df = look_back(
            visits, measures, [LOOK_BACK_DAYS], keep=["patient", "is_new"]
        )
        changed_df = counts_df.where(
            F.col("is_new") | (F.col(f"new_visits_{LOOK_BACK_DAYS}d") > 0)
        )
        return changed_df.withColumnsRenamed(renames)

    start = F.unix_micros("start_time")
    visits = encounters.select(
        *VISIT_COLUMNS, start.alias("earliest"), start.alias("latest")
    )
    return _run_incremental_updates(
        visits, compute_updates, LOOK_BACK_DAYS, output_dir, "counts", every
    )


def _select_admissions(encounters: DataFrame) -> DataFrame:
    timestamps = F.unix_micros("start_time"), F.unix_micros("stop_time")
    bounds = {"earliest": F.least(*timestamps), "latest": F.greatest(*timestamps)}
    return encounters.where(is_admission()).withColumns(bounds)


def _run_incremental_updates(
    visits: DataFrame,
    compute_updates: Callable[[DataFrame], DataFrame],
    window_days: int,
    output_dir: str,
    name: str,
    every: str | None,
) -> DataFrame:
    """Run ``compute_updates`` on each micro-batch and its related history, and upsert the result.

    ``visits`` must have ``earliest`` and ``latest`` columns giving each visit's time range.
    """
    spark = visits.sparkSession
    earliest = F.col("earliest")
    is_long_stay = F.col("latest") - earliest > _PARTITION_PERIOD
    period = F.when(is_long_stay, _LONG_STAY_PERIOD).otherwise(
        floor_div(earliest, _PARTITION_PERIOD)
    )
    visits = visits.withColumn("period", period)
    history = LookupTable(
        spark, f"{output_dir}/history", dict(visits.dtypes), "patient", "period"
    )
    table = KeyedTable(spark, f"{output_dir}/{name}", _OUTPUT_SCHEMAS[name], [KEY])

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_visits = history.append(batch_df, batch_number)
        matched_visits = history.matching(
            _get_lookup_periods(new_visits, window_days * DAY), batch_number - 1
        )
        # ``compute_updates`` scans its input several times; stage it to avoid repeating the lookup.
        with staged(matched_visits) as existing_visits:
            combined_visits = new_visits.withColumn("is_new", F.lit(True)).unionByName(
                existing_visits.withColumn("is_new", F.lit(False))
            )
            table.merge(compute_updates(combined_visits), version=batch_number)

    run_foreach_batch(visits, process_batch, output_dir, every)
    return table.read()


def _get_lookup_periods(new_visits: DataFrame, window_micros: int) -> DataFrame:
    """Return the patient and period pairs to search for visits near a new visit's start or end.

    Periods are generated per visit, so a late record adds only its own few periods rather than the
    whole range between it and the rest of the batch.
    """

    def get_periods_around(timestamp: Column) -> Column:
        return F.sequence(
            floor_div(timestamp - window_micros, _PARTITION_PERIOD) - 1,
            floor_div(timestamp + window_micros, _PARTITION_PERIOD),
        )

    periods = F.array_union(
        get_periods_around(F.col("earliest")), get_periods_around(F.col("latest"))
    )
    return new_visits.select(
        "patient", F.explode(F.array_append(periods, _LONG_STAY_PERIOD)).alias("period")
    )
