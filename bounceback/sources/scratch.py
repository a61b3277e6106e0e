"""Materialize, checkpoint and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bounceback.sources import folders
from bounceback.sources.sizing import is_small

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    It also serves as the context's checkpoint folder, which MLlib needs to cut the lineage of
    long fits. Only a session on one machine may do without the setting.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="bounceback-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory. It is not cleaned up automatically."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession) -> str:
    """Return a path in a new temporary directory that is deleted on application exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    fs, hadoop_path = folders.resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{temp_dir}/data"


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Create a staging directory and delete it when the ``with`` block exits."""
    staging_dir = new_scratch_path(spark, "staging")
    fs, hadoop_path = folders.resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, truncating its lineage.

    Unlike a cached DataFrame, the result needs no ``unpersist``, supports column pruning on read,
    and can be counted from the Parquet footers alone.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a deterministic DataFrame for reuse, unless its input is small."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_if_large``, but clean up on exit so streaming jobs do not leak files."""
    if is_small(rows):
        yield rows
        return
    with staging_folder(rows.sparkSession) as staging_dir:
        rows.write.parquet(f"{staging_dir}/data")
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{staging_dir}/data")


def checkpoint_for_training(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame in Spark's internal row format for repeated full scans in training."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
