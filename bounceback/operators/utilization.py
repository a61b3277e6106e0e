"""Point-in-time healthcare utilization, as of cutoffs before or after each admission."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import ADMISSION_CLASSES, KEY, LOOK_BACK_DAYS
from bounceback.functions.numbers import as_flag, to_cents, zero_if_null
from bounceback.functions.times import DAY, micros_between
from bounceback.operators.admissions import is_admission
from bounceback.operators.ordered import Aggregate, OrderedGroups, inclusive
from bounceback.operators.skew import HotKeys


class HistoryAggregates(NamedTuple):
    """The output of ``aggregate_history``, and the hot patient keys whose timelines were sliced."""

    rows: DataFrame
    hot_patients: HotKeys


def aggregate_history(
    encounters: DataFrame,
    moments: Mapping[str, Column],
    measures: Mapping[str, tuple[Aggregate, Column]],
    keep: Sequence[str] = (),
    classes: Sequence[str] = ADMISSION_CLASSES,
) -> HistoryAggregates:
    """For each admission, aggregate the patient's visits that start strictly before each cutoff.

    ``moments`` are cutoffs in epoch microseconds, derived from the admission's encounter.
    ``measures`` are sum, min or max aggregates of a per-visit value. The result has one row per
    admission, with its ``encounter_id``, the ``keep`` columns and a ``<measure>_before_<moment>``
    column for each combination, which is null if no visits match. Visits with a null start are
    ignored, and a null cutoff matches no visits.

    A range join or sliding window frame would be quadratic in a patient's visit count. Instead, one
    scan places all visits and cutoffs on a per-patient timeline, and the measures are computed as
    running aggregates over it.
    """
    # Each cutoff is tagged with its index. Visits get the highest tag, so they sort last on ties.
    tag, visit_tag = F.col("_mark"), len(moments)
    is_visit = tag == visit_tag
    all_tags = F.lit(list(range(visit_tag + 1)))
    tags = F.when(is_admission(classes), all_tags).otherwise(F.lit([visit_tag]))
    timestamps = [*moments.values(), F.unix_micros("start_time")]
    timeline = (
        encounters.withColumn("_mark", F.explode(tags))
        .where(~is_visit | F.col("start_time").isNotNull())
        .withColumns(
            {
                KEY: F.when(~is_visit, F.col("id")),
                "_at": F.coalesce(
                    *[F.when(tag == index, ts) for index, ts in enumerate(timestamps)]
                ),
                **{
                    f"_{name}": F.when(is_visit, value)
                    for name, (_, value) in measures.items()
                },
            }
        )
    )
    running_aggs = {
        f"_{name}": inclusive(agg_fn, f"_{name}")
        for name, (agg_fn, _) in measures.items()
    }
    pivot_exprs = [
        F.expr(
            f"max(if(_mark = {index}, _{measure}, null)) AS {measure}_before_{moment}"
        )
        for measure in measures
        for index, moment in enumerate(moments)
    ]
    patient_groups = OrderedGroups.of(
        timeline, ["patient"], ["_at", "_mark"], spread=["id"], one_pass=True
    )
    cutoff_rows = patient_groups.with_columns(**running_aggs).rows().where(~is_visit)
    return HistoryAggregates(
        cutoff_rows.groupBy(KEY, *keep).agg(*pivot_exprs), patient_groups.hot_keys()
    )


def days_before_admission(days: int) -> Column:
    """Return an ``aggregate_history`` cutoff ``days`` days before admission."""
    return F.unix_micros("start_time") - days * DAY


def days_after_discharge(days: int) -> Column:
    """Return an ``aggregate_history`` cutoff ``days`` days after discharge, boundary included."""
    return F.unix_micros("stop_time") + (days * DAY + 1)


def total_between(measure: str, since: str, until: str) -> Column:
    """Return the total of a summed ``aggregate_history`` measure in [since, until)."""
    return zero_if_null(f"{measure}_before_{until}") - zero_if_null(
        f"{measure}_before_{since}"
    )


def look_back(
    encounters: DataFrame,
    amounts: Mapping[str, Column],
    days: Sequence[int],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sum integer amounts over the patient's visits that start in [admission - days, admission).

    Returns one row per admission, with the ``keep`` columns, an ``<amount>_<days>d`` column for
    each amount and window, and ``last_visit``: the previous visit's start, even outside the windows.
    """
    moments = {
        f"{window_days}d": days_before_admission(window_days)
        for window_days in (0, *days)
    }
    measures = {name: (F.sum, amount) for name, amount in amounts.items()}
    measures["start"] = F.max, F.col("start_time")
    return aggregate_history(encounters, moments, measures, keep).rows.select(
        KEY,
        *keep,
        *[
            total_between(name, f"{window_days}d", "0d").alias(f"{name}_{window_days}d")
            for name in amounts
            for window_days in days
        ],
        F.col("start_before_0d").alias("last_visit"),
    )


def utilization_windows(
    encounters: DataFrame, days: Sequence[int] = (30, 90, LOOK_BACK_DAYS)
) -> DataFrame:
    """Compute visit counts per look-back window and days since the last visit.

    Emergency visits, inpatient visits and cost are computed for the longest window only.
    """
    amounts = {
        "encounters": F.lit(1),
        "emergency": as_flag(F.col("encounterclass") == "emergency"),
        "inpatient": as_flag(F.col("encounterclass") == "inpatient"),
        "cents": to_cents("total_claim_cost"),
    }
    max_days = max(days)
    return look_back(encounters, amounts, days, keep=["start_time"]).select(
        KEY,
        *[f"encounters_{window_days}d" for window_days in days],
        f"emergency_{max_days}d",
        f"inpatient_{max_days}d",
        (F.col(f"cents_{max_days}d") / 100).alias(f"cost_{max_days}d"),
        (micros_between("last_visit", "start_time") / DAY).alias("days_since_last"),
    )
