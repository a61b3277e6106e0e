"""Streaming ingestion of raw encounter files and change data capture (CDC) updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.concurrency import run_concurrently
from bounceback.operators.ingest import (
    ERROR_TYPES,
    get_rejected_lines,
    validate_encounter_lines,
    summarize_files,
    get_valid_records,
)
from bounceback.plans.corrections import merge_updates, get_or_create_encounter_table
from bounceback.sources.batches import append_batch, read_batches
from bounceback.sources.keyed_table import KeyedTable
from bounceback.sources.lines import numbered_lines
from bounceback.sources.scratch import cached
from bounceback.streaming.sinks import run_foreach_batch

_AUDIT_LOG_SCHEMA = {
    "file_name": "string",
    "n_lines": "bigint",
    "n_loaded": "bigint",
    **{f"n_bad_{error_type}": "bigint" for error_type in ERROR_TYPES},
    "latest_start": "timestamp",
}


def ingest_file_stream(
    stream_df: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Load a ``read_text_stream`` source into the ``encounters`` and ``quarantine`` tables.

    Each file is loaded once, and its lines are validated against its own header. Returns the
    per-file audit log, which is stored in the ``ledger`` table.
    """
    spark = stream_df.sparkSession
    audit_log = KeyedTable(
        spark, f"{output_dir}/ledger", _AUDIT_LOG_SCHEMA, ["file_name"]
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with numbered_lines(batch_df) as lines_df, cached(
            validate_encounter_lines(lines_df)
        ) as validated_df:
            run_concurrently(
                spark,
                lambda: append_batch(
                    get_valid_records(validated_df),
                    f"{output_dir}/encounters",
                    batch_number,
                ),
                lambda: append_batch(
                    get_rejected_lines(validated_df),
                    f"{output_dir}/quarantine",
                    batch_number,
                ),
                lambda: audit_log.merge(
                    summarize_files(validated_df), version=batch_number
                ),
            )

    run_foreach_batch(stream_df, process_batch, output_dir, every)
    return audit_log.read()


def apply_cdc_stream(
    updates: DataFrame, encounters: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Apply a CDC stream of upserts and deletes to a stored copy of ``encounters``.

    Returns one row per updated id with its ``outcome``, distinct update count and latest update.
    Every received event is also appended to the ``deliveries`` table.
    """
    spark = updates.sparkSession
    log_path = f"{output_dir}/deliveries"
    table = get_or_create_encounter_table(encounters, f"{output_dir}/encounters")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        run_concurrently(
            spark,
            lambda: append_batch(batch_df, log_path, batch_number),
            lambda: merge_updates(table, batch_df, version=batch_number),
        )

    run_foreach_batch(updates, process_batch, output_dir, every)
    change_log = read_batches(spark, log_path, dict(updates.dtypes))
    update_counts = change_log.groupBy("id").agg(
        F.count_distinct("update_id").alias("n_updates")
    )
    original_ids = encounters.select("id", F.lit("replaced").alias("if_kept"))
    outcome = F.when(F.col("is_deleted"), "deleted").otherwise(
        F.nvl("if_kept", F.lit("inserted"))
    )
    return (
        table.read()
        .where(F.col("update_id").isNotNull())
        .join(update_counts, "id")
        .join(original_ids, "id", "left")
        .withColumn("outcome", outcome)
        .drop("if_kept")
    )
