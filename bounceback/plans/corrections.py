"""Apply corrections incrementally to the stored encounter and dataset tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY
from bounceback.operators.corrections import (
    VERSION_COLUMNS,
    to_base_versions,
    compute_dataset_changes,
    describe_changes,
    filter_newer_updates,
    get_latest_updates,
)
from bounceback.operators.dataset import readmission_dataset
from bounceback.operators.reshape import union_all
from bounceback.sources import folders
from bounceback.sources.batches import append_batch, read_batches
from bounceback.sources.keyed_table import KeyedTable
from bounceback.sources.records import PatientRecords
from bounceback.sources.schemas import DATASET, ENCOUNTER_UPDATES
from bounceback.sources.scratch import materialize, materialize_if_large


def get_or_create_encounter_table(encounters: DataFrame, path: str) -> KeyedTable:
    """Open the encounter table at ``path``, initializing it from ``encounters`` if it is new."""
    table = KeyedTable(encounters.sparkSession, path, ENCOUNTER_UPDATES, ["id"])
    table.create(to_base_versions(encounters))
    return table


def merge_updates(
    table: KeyedTable, updates: DataFrame, version: int | None = None
) -> None:
    """Merge a batch of upserts and deletes, writing only the changed rows.

    Each row records the update that produced it, and deleted encounters are kept as tombstones.
    Batches can therefore be replayed or arrive out of order: an older update never overwrites a
    newer one.
    """
    table.merge(
        filter_newer_updates(get_latest_updates(updates), table.read()), version=version
    )


def read_active_encounters(table: KeyedTable) -> DataFrame:
    """Return the non-deleted encounters, each with the ``update_id`` that produced it, if any."""
    return table.read().where(~F.col("is_deleted")).drop("is_deleted", "changed_at")


def get_or_create_dataset_table(records: PatientRecords, path: str) -> KeyedTable:
    """Open the dataset table at ``path``, building it from ``records`` if it is new."""
    table = KeyedTable(records.encounters.sparkSession, path, DATASET, [KEY])
    if table.version() is None:
        table.create(readmission_dataset(records))
    return table


def refresh_dataset(
    table: KeyedTable, records: PatientRecords, updates: DataFrame
) -> DataFrame:
    """Apply ``updates`` incrementally so the dataset matches a full rebuild; return the changes.

    ``records`` must be the original, uncorrected records. Each run appends its latest updates to a
    write-ahead log beside the dataset before modifying it. Batches can therefore arrive one at a
    time, be replayed or be out of order, and a run also completes the work of an interrupted one.
    """
    spark = table.spark
    log_path = f"{table.path}/updates"
    batch_dirs = [
        f"{log_path}/{name}" for name in folders.list_directory(spark, log_path)
    ]
    batch_id = 1 + sum(folders.is_committed(spark, path) for path in batch_dirs)
    batch_col = F.col("batch")
    prior_updates = read_batches(spark, log_path, ENCOUNTER_UPDATES).where(
        batch_col < batch_id
    )
    append_batch(
        filter_newer_updates(
            get_latest_updates(updates), get_latest_updates(prior_updates)
        ),
        log_path,
        batch_id,
    )

    update_log = read_batches(spark, log_path, ENCOUNTER_UPDATES)
    pending_ids = update_log.where(batch_col > table.version()).select("id")
    all_versions = union_all(
        df.select(*VERSION_COLUMNS) for df in (records.encounters, update_log)
    )
    affected_versions = all_versions.join(pending_ids, "id", "semi")
    latest_updates = (
        update_log
        if batch_id == 1
        else materialize_if_large(get_latest_updates(update_log))
    )
    changes = materialize(
        compute_dataset_changes(
            table.read(),
            records,
            latest_updates,
            materialize_if_large(affected_versions),
        )
    )
    changed_rows = changes.select(
        KEY, *[f"new.{name}" for name in DATASET if name != KEY]
    )
    table.merge(changed_rows, deleted=F.col("patient_id").isNull(), version=batch_id)
    return describe_changes(changes)
