"""Reporting helpers for small outputs: logged summary tables and JSON model metrics."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bounceback.sources import folders, schemas
from bounceback.sources.csv_files import write_csv
from bounceback.sources.tables import collect_bounded

log = logging.getLogger("bounceback")

MAX_SUMMARY_ROWS = 100_000


def _collect_summary(df: DataFrame) -> pa.Table:
    return collect_bounded(df, MAX_SUMMARY_ROWS, "rows in a summary")


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame (e.g. one row per model) to avoid recomputing it."""
    return df.sparkSession.createDataFrame(_collect_summary(df)).coalesce(1)


def log_summary(df: DataFrame, title: str) -> pa.Table:
    """Log a small DataFrame and return it as an Arrow table."""
    summary = _collect_summary(df)
    log.info("%s\n%s", title, summary.to_pandas().to_string(index=False))
    return summary


def write_summary(df: DataFrame, path: str) -> None:
    """Log a small DataFrame and overwrite ``path`` with it as a single CSV part file."""
    write_csv(df.sparkSession.createDataFrame(log_summary(df, path)).coalesce(1), path)


def write_metrics(metrics_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines records of ``model``, ``roc_auc`` and ``pr_auc``."""
    output_df = metrics_df.select(*schemas.MODEL_METRICS)
    folders.safe_overwrite_writer(output_df, path).json(path, ignoreNullFields=False)


def read_metrics(spark: SparkSession, path: str, one_array: bool = False) -> DataFrame:
    """Read model metrics from JSON Lines, or from a single JSON array if ``one_array`` is set."""
    schema = schemas.to_ddl(schemas.MODEL_METRICS)
    return spark.read.json(path, schema=schema, multiLine=one_array, mode="FAILFAST")
