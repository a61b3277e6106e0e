"""Prioritize discharged patients for follow-up calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY
from bounceback.functions.times import utc_month
from bounceback.operators.ordered import add_running_aggregates, inclusive, whole
from bounceback.sources.scratch import materialize_if_large


def follow_up_worklist(scored: DataFrame, one_in: int = 10) -> DataFrame:
    """Return the top ``1 / one_in`` of patients by risk, per hospital and UTC discharge month.

    Risks are compared to nine decimal places, with ties broken by key. Each list is deduplicated by
    patient, keeping the highest-risk stay. List sizes are rounded up, so no list is empty.
    """
    group_cols = ["organization", "discharge_month"]
    highest_risk_stay = F.min(
        F.struct((-F.round("proba", 9)).alias("falling"), KEY, "proba")
    )
    patients = (
        scored.where(
            F.col("organization").isNotNull() & F.col("discharge_time").isNotNull()
        )
        .withColumn("discharge_month", utc_month("discharge_time"))
        .groupBy(*group_cols, "patient_id")
        .agg(highest_risk_stay.alias("stay"))
        .select(*group_cols, "patient_id", "stay.*")
    )
    ranked = add_running_aggregates(
        materialize_if_large(patients),
        group_cols,
        order=["falling", KEY],
        rank=inclusive(F.sum, F.lit(1)),
        size=whole(F.sum, F.lit(1)),
    )
    return ranked.where((F.col("rank") - 1) * one_in < F.col("size")).select(
        *group_cols,
        F.col("rank").cast("int").alias("risk_rank"),
        "patient_id",
        KEY,
        "proba"
    )
