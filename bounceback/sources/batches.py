"""Idempotent appends to a table partitioned by batch ID."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.sources import folders, schemas
from bounceback.sources.tables import overwrite_table, create_small_df


def append_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write ``df`` to partition ``batch=<batch_id>`` under ``path`` and return the written rows."""
    return overwrite_table(df, f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, columns: schemas.Columns) -> DataFrame:
    """Read all rows that ``append_batch`` wrote to ``path``, with the ``batch`` partition column."""
    columns = {**columns, "batch": "bigint"}
    if not folders.exists(spark, path):
        return create_small_df(spark, [], columns)
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path)
