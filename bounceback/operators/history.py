"""Point-in-time patient history features, as of admission and discharge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LOOK_BACK_DAYS
from bounceback.functions.numbers import floor_div, safe_numeric, zero_if_null
from bounceback.functions.times import DAY, midnight_micros
from bounceback.operators.asof import asof_join
from bounceback.operators.ordered import exclusive, add_running_aggregates, inclusive
from bounceback.operators.skew import salted_join
from bounceback.sources.scratch import materialize_if_large

_ACTIVE_COUNT_COLUMNS = ("active_conditions", "active_medications")

# Sentinel end time for open-ended intervals, in microseconds.
_OPEN_END_MICROS = 2**63 - 1


def _build_active_intervals(
    df: DataFrame, kind: int, start: Column, end: Column
) -> DataFrame:
    """Return the half-open interval, in microseconds, during which each row with a code is active."""
    intervals = df.select(
        F.col("patient").alias("patient_id"),
        F.lit(kind).alias("kind"),
        "code",
        start.alias("opens"),
        F.coalesce(end, F.lit(_OPEN_END_MICROS)).alias("closes"),
    )
    return intervals.where("code IS NOT NULL AND opens < closes")


def _trim_overlaps(intervals: DataFrame) -> DataFrame:
    """Trim each interval to the part not covered by earlier ones for the same patient and code."""
    group_keys = ["patient_id", "kind", "code"]
    deduplicated_df = materialize_if_large(
        intervals.groupBy(*group_keys, "opens").agg(F.max("closes").alias("closes"))
    )
    return (
        add_running_aggregates(
            deduplicated_df,
            group_keys,
            ["opens"],
            covered_until=exclusive(F.max, "closes"),
        )
        .select(
            "patient_id",
            "kind",
            F.greatest("opens", "covered_until").alias("opens"),
            "closes",
        )
        .where("opens < closes")
    )


def count_active_history(
    admissions: DataFrame, conditions: DataFrame, medications: DataFrame
) -> DataFrame:
    """Count the distinct conditions and medications that were active at each admission.

    A condition is active from the day after its start through the day of its stop, and a
    medication strictly between its start and stop. With overlaps removed per code, the active count
    is a running sum of +1/-1 boundary events, which avoids joining admissions to history rows.
    """
    intervals = _build_active_intervals(
        conditions,
        0,
        midnight_micros("start_date") + DAY,
        midnight_micros("stop_date") + DAY,
    ).unionByName(
        _build_active_intervals(
            medications, 1, F.unix_micros("start_time") + 1, F.unix_micros("stop_time")
        )
    )
    boundary_events = (
        materialize_if_large(_trim_overlaps(intervals))
        .selectExpr(
            "patient_id", "kind", "stack(2, opens, 1, closes, -1) AS (at, switch)"
        )
        .where(F.col("at") < _OPEN_END_MICROS)
    )
    admission_events = admissions.select(
        KEY, "patient_id", F.unix_micros("admit_time").alias("at")
    )
    # Boundary events have a null encounter id, so they sort before an admission at the same time.
    running_counts = add_running_aggregates(
        boundary_events.unionByName(admission_events, allowMissingColumns=True),
        by=["patient_id"],
        order=["at", KEY],
        **{
            name: inclusive(F.sum, F.when(F.col("kind") == kind, F.col("switch")))
            for kind, name in enumerate(_ACTIVE_COUNT_COLUMNS)
        },
    )
    counts_at_admission = running_counts.where(F.col(KEY).isNotNull())
    return counts_at_admission.select(
        KEY, *[zero_if_null(name).alias(name) for name in _ACTIVE_COUNT_COLUMNS]
    )


def _get_codes_in_window(
    admissions: DataFrame, readings: DataFrame, window_micros: int
) -> DataFrame:
    """Pair each discharge with exactly the codes that have a reading in the window before it.

    Time is split into buckets the size of the window. Within a bucket, a code is visible from its
    first reading in that bucket, and also until the previous bucket's last reading expires.
    """
    obs_micros = F.unix_micros("obs_time")
    discharge_micros = F.unix_micros("discharge_time")
    lag = F.col("lag")
    visibility_df = (
        readings.withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(
            "patient_id",
            "code",
            (floor_div(obs_micros, window_micros) + lag).alias("period"),
        )
        .agg(
            F.min(F.when(lag == 0, obs_micros)).alias("visible_from"),
            F.max(F.when(lag == 1, obs_micros + window_micros)).alias("visible_until"),
        )
    )
    discharges = admissions.where(discharge_micros.isNotNull()).withColumn(
        "period", floor_div(discharge_micros, window_micros)
    )
    return (
        salted_join(discharges, visibility_df, ["patient_id", "period"], spread=[KEY])
        .where(
            (discharge_micros >= F.col("visible_from"))
            | (discharge_micros <= F.col("visible_until"))
        )
        .select(KEY, "patient_id", "code", "discharge_time")
    )


def get_latest_observations(
    admissions: DataFrame, observations: DataFrame, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Return the latest numeric reading per admission and code in the ``days`` up to discharge.

    Timestamp ties are broken by the greatest value. Readings after discharge are excluded.
    """
    readings = materialize_if_large(
        observations.withColumn("reading", safe_numeric("obs_value"))
        .dropna(subset=["code", "obs_time"])
        .groupBy(F.col("patient").alias("patient_id"), "code", "obs_time")
        .agg(F.max("reading").alias("reading"))
        .dropna(subset="reading")
    )
    latest_readings = asof_join(
        materialize_if_large(_get_codes_in_window(admissions, readings, days * DAY)),
        readings,
        by=["patient_id", "code"],
        row_at=F.unix_micros("discharge_time"),
        event_at=F.unix_micros("obs_time"),
        take={"obs_time": "obs_time", "reading": "reading"},
        spread=[KEY],
    )
    return latest_readings.select(KEY, "code", "obs_time", "reading")
