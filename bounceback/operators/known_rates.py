"""Point-in-time readmission rate features, using only labels known at the time of admission."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL, MIN_GROUP_SIZE, READMISSION_DAYS
from bounceback.functions.numbers import as_flag
from bounceback.functions.times import DAY
from bounceback.operators.admissions import label_readmissions
from bounceback.operators.ordered import add_running_aggregates, inclusive
from bounceback.sources.scratch import materialize_if_large

REASON_AND_HOSPITAL = {"reason": "admit_reason", "organization": "organization"}


def compute_historical_rates(
    admissions: DataFrame,
    group_cols: Mapping[str, str] = REASON_AND_HOSPITAL,
    days: int = READMISSION_DAYS,
    min_history: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the count and readmission rate of stays whose label matured before each admission.

    Both are computed ``overall`` and for each of ``group_cols``, treating null as its own group. A
    label matures at the end of its readmission window, or at admission if that is later. Each stay
    emits two events per group: a lookup at admission, and an update once its label has matured.
    """
    admit_time = F.unix_micros("admit_time")
    window_end = F.unix_micros("discharge_time") + days * DAY
    label_time = F.when(
        (admit_time + window_end).isNotNull(), F.greatest(admit_time, window_end)
    )
    stays_df = admissions.select(
        KEY, "patient_id", "admit_time", "discharge_time", *group_cols.values()
    )
    group_values = F.array(F.lit(None), *group_cols.values()).cast("array<string>")
    is_label_event = F.col("settles")
    events_df = (
        materialize_if_large(label_readmissions(stays_df, days))
        .withColumn("settles", F.explode(F.lit([False, True])))
        .withColumn("at", F.when(is_label_event, label_time).otherwise(admit_time))
        .where(~is_label_event | F.col("at").isNotNull())
        .select(
            KEY,
            LABEL,
            "at",
            is_label_event,
            F.posexplode(group_values).alias("group", "value"),
        )
    )
    cumulative_df = add_running_aggregates(
        events_df,
        ["group", "value"],
        ["at", "settles"],
        spread=[KEY],
        n=inclusive(F.sum, as_flag(is_label_event)),
        readmitted=inclusive(F.sum, as_flag(is_label_event) * F.col(LABEL)),
    )
    n = F.col("n")
    metrics = {"n": n, "rate": F.when(n >= min_history, F.try_divide("readmitted", n))}

    def pivot_metric(group_index: int, metric: Column) -> Column:
        return F.max(F.when(F.col("group") == group_index, metric))

    features = [
        pivot_metric(group_index, metric).alias(f"{group}_{name}")
        for group_index, group in enumerate(["overall", *group_cols])
        for name, metric in metrics.items()
    ]
    return cumulative_df.where(~is_label_event).groupBy(KEY).agg(*features)
