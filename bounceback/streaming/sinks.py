"""Streaming sinks for idempotent micro-batch writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from bounceback.sources.keyed_table import KeyedTable


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its 1-based batch number.

    Progress is checkpointed in ``<output_dir>/checkpoint``. On restart, an interrupted batch is
    reprocessed with the same rows and batch number.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1))
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    agg_df: DataFrame,
    output_dir: str,
    table_name: str,
    key_cols: Sequence[str],
    every: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into ``table_name``, writing only the changed groups."""
    table = KeyedTable(
        agg_df.sparkSession, f"{output_dir}/{table_name}", dict(agg_df.dtypes), key_cols
    )

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        if batch_number > (table.version() or 0):
            table.merge(batch_df, version=batch_number)
        else:
            # This batch is already merged, but Spark only commits its state if it is consumed.
            batch_df.write.format("noop").mode("append").save()

    run_foreach_batch(agg_df, upsert_batch, output_dir, every)
    return table.read()
