"""Apply encounter inserts, updates and deletes, and compute the resulting dataset changes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL, LOOK_BACK_DAYS, READMISSION_DAYS
from bounceback.functions.numbers import floor_div
from bounceback.functions.times import DAY
from bounceback.operators.admissions import is_admission
from bounceback.operators.dataset import readmission_dataset
from bounceback.operators.reshape import union_all
from bounceback.operators.skew import HotKeys, salted_join
from bounceback.sources.records import PatientRecords
from bounceback.sources.schemas import DATASET, ENCOUNTER_BASE_COLUMNS
from bounceback.sources.scratch import materialize
from bounceback.sources.sizing import fits_broadcast, is_small

# Updates to an encounter are ordered by these columns; the greatest takes precedence.
PRECEDENCE_COLUMNS = ("changed_at", "update_id")

# The columns that determine which admissions an encounter version affects.
VERSION_COLUMNS = ("id", "patient", "encounterclass", "start_time", "stop_time")

# Nearby encounters are matched on time buckets of this size to avoid a range join.
_TIME_BUCKET_SIZE = 30 * DAY


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per encounter id, regardless of arrival order or duplicates."""
    value_columns = [name for name in ENCOUNTER_BASE_COLUMNS if name != "id"]
    latest = F.max(F.struct(*PRECEDENCE_COLUMNS, "is_deleted", *value_columns))
    return updates.groupBy("id").agg(latest.alias("winner")).select("id", "winner.*")


def to_base_versions(encounters: DataFrame) -> DataFrame:
    """Convert encounters to the ``get_latest_updates`` schema, with the lowest precedence."""
    return encounters.select(
        *ENCOUNTER_BASE_COLUMNS,
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(False).alias("is_deleted"),
    )


def filter_newer_updates(latest_updates: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Keep the updates in a batch that are newer than the stored version of their encounter."""
    applied_df = stored_df.where(F.col("update_id").isNotNull())
    current_df = applied_df.select(
        "id", F.struct(*PRECEDENCE_COLUMNS).alias("standing")
    )
    is_newer = F.col("standing").isNull() | (
        F.struct(*PRECEDENCE_COLUMNS) > F.col("standing")
    )
    return (
        latest_updates.join(current_df, "id", "left").where(is_newer).drop("standing")
    )


def apply_updates(
    encounters: DataFrame,
    latest_updates: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge the latest updates into the encounters as upserts and deletes.

    ``filter_fn`` is applied before the join, so the rows it drops are never shuffled by id.
    """
    unchanged_df = (
        filter_fn(encounters)
        .join(latest_updates, "id", "left_anti")
        .select(*ENCOUNTER_BASE_COLUMNS)
    )
    upserts_df = filter_fn(latest_updates.where(~F.col("is_deleted"))).select(
        *ENCOUNTER_BASE_COLUMNS
    )
    return unchanged_df.unionByName(upserts_df)


def compute_dataset_changes(
    stored_df: DataFrame,
    records: PatientRecords,
    latest_updates: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    """Return the dataset rows changed by ``latest_updates``, as ``old`` and ``new`` structs.

    ``versions`` holds the before and after versions of each newly corrected encounter in
    ``records``; ``stored_df`` must otherwise be up to date. Only those encounters are recomputed,
    along with the stored admissions whose look-back or horizon contains the start of a version.
    """
    start = F.col("start_time")
    stop = F.col("stop_time")
    admissions = stored_df.select(
        F.col(KEY).alias("id"),
        F.col("patient_id").alias("patient"),
        _dependency_buckets(F.col("admit_time"), F.col("discharge_time")).alias(
            "inputs"
        ),
    )
    changed_buckets = versions.groupBy("patient").agg(
        F.collect_set(_time_bucket(start)).alias("changed")
    )
    candidates_df = salted_join(admissions, changed_buckets, ["patient"], spread=["id"])
    affected_df = materialize(
        candidates_df.where(F.arrays_overlap("inputs", "changed"))
        .select(*admissions.columns)
        .union(
            versions.select(
                "id",
                "patient",
                F.when(is_admission(), _dependency_buckets(start, stop)),
            )
        )
    )

    affected_ids = affected_df.select(F.col("id").alias(KEY))
    required_buckets = affected_df.select(
        "patient", F.explode("inputs").alias("period")
    ).distinct()
    corrected_df = _get_corrected_in_buckets(
        required_buckets, records.encounters, latest_updates
    )
    recomputed_df = readmission_dataset(
        _restrict_records(materialize(corrected_df), affected_ids, records)
    )
    old_df = stored_df.join(affected_ids, KEY, "semi").select(
        KEY, F.struct(*DATASET).alias("old")
    )
    new_df = recomputed_df.join(affected_ids, KEY, "semi").select(
        KEY, F.struct(*DATASET).alias("new")
    )
    return old_df.join(new_df, KEY, "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def _time_bucket(time: Column, offset_days: int = 0) -> Column:
    """Return the time bucket of a timestamp plus an offset. Nulls map to bucket 0."""
    return F.coalesce(
        floor_div(F.unix_micros(time) + offset_days * DAY, _TIME_BUCKET_SIZE), F.lit(0)
    )


def _time_bucket_range(time: Column, from_days: int, to_days: int) -> Column:
    return F.sequence(_time_bucket(time, from_days), _time_bucket(time, to_days))


def _dependency_buckets(start: Column, stop: Column) -> Column:
    """Return the time buckets covering a stay's look-back window and readmission horizon."""
    return F.array_union(
        _time_bucket_range(start, -LOOK_BACK_DAYS, 0),
        _time_bucket_range(stop, 0, READMISSION_DAYS),
    )


def _get_corrected_in_buckets(
    required_buckets: DataFrame, encounters: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Return the corrected encounters that start in a required (``patient``, ``period``) bucket."""
    join_keys = ["patient", "period"]
    bucket = _time_bucket(F.col("start_time")).alias("period")
    # Detect hot keys on the inputs; sampling the corrected encounters would recompute their join.
    keys_df = union_all(
        df.select("patient", bucket) for df in (encounters, latest_updates)
    )
    hot_keys = HotKeys.of(keys_df, join_keys, one_pass=True)

    def filter_to_buckets(df: DataFrame) -> DataFrame:
        return salted_join(
            df.select("*", bucket),
            required_buckets,
            join_keys,
            ["id"],
            "semi",
            hot_keys,
        )

    return apply_updates(encounters, latest_updates, filter_to_buckets)


def _restrict_records(
    encounters: DataFrame, ids: DataFrame, records: PatientRecords
) -> PatientRecords:
    """Return ``records`` with its encounters replaced by ``encounters``.

    If ``ids`` fits in a broadcast, large clinical tables are pre-filtered to reduce the shuffle.
    """
    clinical_tables = [
        records.conditions,
        records.medications,
        records.clinical_procedures,
    ]
    if not all(map(is_small, clinical_tables)) and fits_broadcast(ids):
        broadcast_ids = F.broadcast(ids.toDF("encounter"))
        clinical_tables = [
            df.join(broadcast_ids, "encounter", "semi") for df in clinical_tables
        ]
    return PatientRecords(records.patients, encounters, *clinical_tables)


def describe_changes(changes: DataFrame) -> DataFrame:
    """Summarise ``compute_dataset_changes``: change type, old and new label and look-back count."""
    change_type = F.when(F.col("old").isNull(), "insert").when(
        F.col("new").isNull(), "delete"
    )
    return changes.select(
        KEY,
        change_type.otherwise("update").alias("change"),
        F.col(f"old.{LABEL}").alias("old_readmitted"),
        F.col(f"new.{LABEL}").alias("new_readmitted"),
        F.col("old.encounters_prior_year").alias("old_prior"),
        F.col("new.encounters_prior_year").alias("new_prior"),
    )
